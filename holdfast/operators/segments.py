"""Current risk scores and customer risk segmentation."""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import constant
from holdfast.functions.scores import (
    STANDARD_BANDS,
    Band,
    band_index,
    is_probability,
    segment,
)
from holdfast.operators.ordering import (
    describe,
    top_n_rows,
    latest_per_key,
    with_row_number,
)
from holdfast.runtime import collect_bounded, truncate_lineage
from holdfast.schema import CONTRACTS, KEY, LABEL

type Schemes = Mapping[str, Sequence[Band]]

SCORE_ORDER = ("scored_at", "score_id")
PROFILE_MEASURES = {
    "tenure": "tenure",
    "monthly": "monthly_charges",
    "total": "total_charges",
}

_BAND_FIELDS = "band_id bigint, segment string, priority int, advice string"
_MAX_BANDS = 1_000


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the log rows with a non-null customer key and a score that is a valid probability."""
    return score_log.filter(is_probability() & F.col(KEY).isNotNull())


def current_scores(
    score_log: DataFrame, columns: Sequence[str] = ("score",)
) -> DataFrame:
    """Return ``columns`` from each customer's latest valid score record, across all models."""
    required_cols = dict.fromkeys([KEY, *SCORE_ORDER, *columns])
    return latest_per_key(
        filter_valid_scores(score_log).select(*required_cols), [KEY], SCORE_ORDER
    ).select(KEY, *columns)


def read_schemes(risk_bands: DataFrame) -> Schemes:
    """Collect a table of band definitions into a list of bands per scheme, in definition order."""
    definitions = sorted(
        collect_bounded(
            risk_bands.select("scheme", *Band._fields), _MAX_BANDS, "risk bands"
        )
    )
    return {
        scheme: [Band(*row[1:]) for row in rows]
        for scheme, rows in groupby(definitions, lambda row: row.scheme)
    }


def _explode_scheme_bands(schemes: Schemes) -> Column:
    """Return a generator column that emits each scheme's index and the position of the band matching the score."""
    positions = F.array([band_index(bands=bands) for bands in schemes.values()]).cast(
        "array<int>"
    )
    return F.posexplode(positions).alias("scheme_no", "position")


def _band_lookup_array(schemes: Schemes) -> Column:
    bands = [
        [{"scheme": scheme, **band._asdict()} for band in bands]
        for scheme, bands in schemes.items()
    ]
    return constant(bands, f"array<array<struct<scheme string, {_BAND_FIELDS}>>>")


def assign_bands(scored_df: DataFrame, schemes: Schemes) -> DataFrame:
    """Return one row per customer and scheme with the matching band, or null if none matches. Requires no join."""
    return (
        scored_df.select("*", _explode_scheme_bands(schemes))
        .withColumns(
            {
                "_bands": _band_lookup_array(schemes),
                "_names": constant(list(schemes), "array<string>"),
            }
        )
        .selectExpr(
            *scored_df.columns,
            "_names[scheme_no] AS scheme",
            "_bands[scheme_no][position] AS band",
        )
        .select(
            *scored_df.columns,
            "scheme",
            "band.band_id",
            "band.segment",
            "band.priority",
        )
    )


def band_sizes(
    scored_df: DataFrame, schemes: Schemes, totals: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the customer count, share, mean score and expected churners for every band, including empty ones.

    Expected churners are the sum of the scores, rounded down. Scores are summed as integer millionths so that the
    result does not depend on row order. ``totals`` maps output names to additional integer columns to sum.
    """
    sum_exprs = {
        "customers": F.expr("int(score IS NOT NULL)"),
        "score_sum": F.col("score"),
        "millionths": F.expr("floor(score * 1e6 + 0.5D)"),
        **(totals or {}),
    }
    band_totals = (
        scored_df.select("*", _explode_scheme_bands(schemes))
        .groupBy("scheme_no", "position")
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
    )
    lookup_expr = "get(filter(occupied, cell -> cell.scheme_no = scheme_no AND cell.position = position), 0)"
    return (
        band_totals.selectExpr(
            "collect_list(struct(*)) AS occupied",
            "sum(if(scheme_no = 0, customers, 0)) AS everyone",
        )
        .select(
            "*", F.posexplode(_band_lookup_array(schemes)).alias("scheme_no", "bands")
        )
        .selectExpr("*", "posexplode(bands) AS (position, band)")
        .selectExpr("band", "everyone", f"{lookup_expr} AS found")
        .selectExpr(
            *(
                f"band.{field}"
                for field in ("band_id", "scheme", "segment", "priority", "advice")
            ),
            "coalesce(found.customers, 0) AS customers",
            "coalesce(100D * found.customers / everyone, 0D) AS share_pct",
            "coalesce(found.score_sum / found.customers, 0D) AS mean_score",
            "coalesce(found.millionths div 1000000, 0) AS expected_churners",
            *(f"coalesce(found.{name}, 0) AS {name}" for name in totals or ()),
        )
    )


def segment_sizes(
    scored_df: DataFrame,
    bands: Sequence[Band] = STANDARD_BANDS,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute :func:`band_sizes` for a single scheme."""
    return band_sizes(scored_df, {"": bands}, totals).drop("band_id", "scheme")


def _unpivot_measures(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per customer and non-null measure. Band and measure are indexes for cheap aggregation."""
    values = ", ".join(f"double({name})" for name in columns)
    unpivoted_df = scored_df.select(
        band_index().alias("band"),
        F.expr(f"posexplode(array({values})) AS (measure, value)"),
    )
    return unpivoted_df.filter("value IS NOT NULL")


def _segment_name() -> Column:
    return constant([band.segment for band in STANDARD_BANDS], "array<string>")[
        F.col("band")
    ].alias("segment")


def segment_profile(
    scored_df: DataFrame, measures: Mapping[str, str] = PROFILE_MEASURES
) -> DataFrame:
    """Return each segment's size, score range, and mean and exact median of ``measures`` (output prefix -> column)."""
    columns = ["score", *measures.values()]
    stats_df = describe(
        _unpivot_measures(truncate_lineage(scored_df.select(*columns)), columns),
        ["band", "measure"],
        "value",
    )
    pivot_specs = [("n_values", 0, "customers"), ("mean", 0, "mean_score")]
    pivot_specs += [("lowest", 0, "min_score"), ("highest", 0, "max_score")]
    for measure, prefix in enumerate(measures, start=1):
        pivot_specs += [
            ("mean", measure, f"{prefix}_mean"),
            ("median", measure, f"{prefix}_median"),
        ]
    pivoted_df = stats_df.groupBy("band").agg(
        *(
            F.expr(f"max(if(measure = {measure}, {statistic}, NULL)) AS {name}")
            for statistic, measure, name in pivot_specs
        )
    )
    share = F.expr("100D * customers / sum(customers) OVER () AS share_pct")
    return pivoted_df.select(
        _segment_name(),
        "customers",
        share,
        *pivoted_df.drop("band", "customers").columns,
    )


def approx_segment_medians(
    scored_df: DataFrame,
    columns: Sequence[str] = tuple(PROFILE_MEASURES.values()),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate per-segment medians from mergeable sketches, with a relative rank error of at most ``1 / accuracy``."""
    return (
        _unpivot_measures(scored_df, columns)
        .groupBy("band", "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", 0.5, accuracy).alias("median_estimate"),
        )
        .select(
            _segment_name(),
            F.lit(list(columns))[F.col("measure")].alias("measure"),
            "n_values",
            "median_estimate",
        )
    )


def category_mix(scored_df: DataFrame, column: str = "contract") -> DataFrame:
    """Return each category's share of each segment, zero-filling missing combinations. Nulls are excluded."""
    counts = truncate_lineage(
        scored_df.dropna(subset=column)
        .groupBy(segment().alias("segment"), column)
        .count()
    )
    sizes = (
        counts.groupBy("segment")
        .agg(F.sum("count").alias("size"))
        .selectExpr("collect_list((segment, size))")
    )
    return (
        counts.groupBy(column)
        .agg(F.expr("map_from_entries(collect_list((segment, count))) AS by_segment"))
        .withColumn("sizes", sizes.scalar())
        .selectExpr(column, "by_segment", "inline_outer(sizes)")
        .selectExpr(
            "segment",
            column,
            "coalesce(by_segment[segment], 0) AS customers",
            "customers / size AS share",
        )
    )


def rank_by_risk(scored_df: DataFrame) -> DataFrame:
    """Add ``risk_rank``, starting at 1 for the highest score. Ties are broken by customer id."""
    return with_row_number(scored_df, [F.desc("score"), KEY], "risk_rank")


def top_risks(scored_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` rows of :func:`rank_by_risk` without a full sort."""
    return top_n_rows(scored_df, [F.desc("score"), KEY], limit, "risk_rank")


def executive_summary(customers: DataFrame) -> DataFrame:
    """Return one row of churn rates and segment sizes. Expects cleaned customers, with a null ``score`` if unscored."""
    contract_rates = [
        f"100 * avg(if(contract = '{name}', {LABEL}, NULL)) AS {term}_churn_pct"
        for term, name in zip(("monthly", "one_year", "two_year"), CONTRACTS)
    ]
    segment_counts = [
        f"count_if(band = {position}) AS n_{band.segment.lower().replace(' ', '_')}"
        for position, band in enumerate(STANDARD_BANDS)
    ]
    return customers.withColumn("band", band_index()).selectExpr(
        "count(*) AS customers",
        f"count_if({LABEL} = 1) AS churners",
        f"100 * avg({LABEL}) AS churn_rate_pct",
        *contract_rates,
        *segment_counts,
        "count_if(band IS NULL) AS n_unscored",
    )
