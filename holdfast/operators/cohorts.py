"""Filter, list and look up scored customers for retention teams."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.scores import AT_RISK, CRITICAL, segment
from holdfast.operators.joins import salted_join
from holdfast.operators.ordering import top_n_rows
from holdfast.schema import CONTRACTS, KEY, MONTH_TO_MONTH

SORT_COLUMNS = ("score", "tenure", "monthly_charges")


@dataclass(frozen=True)
class Cohort:
    """A customer filter on segment, contract and an inclusive tenure range. An empty list matches no customers."""

    segments: Sequence[str] = (AT_RISK.segment, CRITICAL.segment)
    contracts: Sequence[str] = CONTRACTS
    min_tenure: int = 0
    max_tenure: int = 72

    def select(self, scored_df: DataFrame) -> DataFrame:
        """Return the rows in the cohort, with a ``segment`` column added."""
        return scored_df.withColumn("segment", segment()).filter(
            F.col("segment").isin(list(self.segments))
            & F.col("contract").isin(list(self.contracts))
            & F.col("tenure").between(self.min_tenure, self.max_tenure)
        )


def cohort_kpis(cohort_df: DataFrame) -> DataFrame:
    return cohort_df.selectExpr(
        "count(*) AS customers",
        "100 * avg(score) AS mean_risk_pct",
        f"count_if(segment = '{CRITICAL.segment}') AS n_critical",
        f"count_if(contract = '{MONTH_TO_MONTH}') AS n_month_to_month",
    )


def cohort_listing(
    cohort_df: DataFrame,
    sort_by: str = "score",
    descending: bool = True,
    limit: int = 100,
) -> DataFrame:
    """Return a cohort's top ``limit`` rows, ranked in ``place``. Nulls sort last and ties are broken by customer ID."""
    if sort_by not in SORT_COLUMNS:
        raise ValueError(f"Cannot sort by {sort_by!r}; choose from {SORT_COLUMNS}")
    sort_order = F.desc_nulls_last if descending else F.asc_nulls_last
    return top_n_rows(cohort_df, [sort_order(sort_by), KEY], limit, "place")


def look_up_customers(requests_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Left join requests to customers and add a ``found`` flag. The join is salted to handle skewed keys."""
    joined_df = salted_join(
        requests_df,
        customers_df.withColumn("found", F.lit(True)),
        KEY,
        "request_id",
        "left",
    )
    return joined_df.fillna({"found": False})
