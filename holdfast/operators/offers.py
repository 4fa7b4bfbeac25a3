"""Measure the uplift of retention offers against control groups and select the best offer per segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import fraction_sort_key, to_decimal
from holdfast.functions.scores import segment
from holdfast.operators.economics import Costs
from holdfast.operators.ordering import with_previous_non_null
from holdfast.operators.segments import filter_valid_scores
from holdfast.schema import KEY

# Critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96
_HAS_OUTCOME = "coalesce(outcome IN ('stayed', 'left'), false)"


def get_first_contacts(contacts: DataFrame) -> DataFrame:
    """Deduplicate to the first contact per customer and offer, since later contacts are not randomized."""
    valid = contacts.filter(
        f"{KEY} IS NOT NULL AND offer IS NOT NULL AND is_control IN (0, 1)"
    )
    first_contact = F.min(
        F.struct("contacted_at", "contact_id", "is_control", "outcome")
    )
    return (
        valid.groupBy(KEY, "offer")
        .agg(first_contact.alias("first"))
        .select(KEY, "offer", "first.*")
    )


def uplifts(contacts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute uplift as the control churn rate minus the treated churn rate. Unknown outcomes count as ``pending``."""
    counts = contacts.groupBy(*by).agg(
        F.expr(f"count_if(NOT {_HAS_OUTCOME}) AS pending"),
        F.expr(f"count_if({_HAS_OUTCOME} AND is_control = 0) AS treated"),
        F.expr(f"count_if({_HAS_OUTCOME} AND is_control = 1) AS controls"),
        F.expr("count_if(outcome = 'left' AND is_control = 0) AS treated_left"),
        F.expr("count_if(outcome = 'left' AND is_control = 1) AS controls_left"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(treated_left, treated) AS treated_rate",
        "try_divide(controls_left, controls) AS control_rate",
        "control_rate - treated_rate AS uplift",
    )


def offer_outcomes(contacts: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Compute each offer's uplift, its 95% confidence interval, and savings at observed and assumed success rates."""
    variance = """try_divide(treated_rate * (1 - treated_rate), treated)
                  + try_divide(control_rate * (1 - control_rate), controls)"""
    offer_uplifts = uplifts(get_first_contacts(contacts), ["offer"])
    return costs.attach(offer_uplifts).selectExpr(
        *offer_uplifts.columns,
        f"uplift - {_Z_SCORE_95}D * sqrt({variance}) AS uplift_low",
        f"uplift + {_Z_SCORE_95}D * sqrt({variance}) AS uplift_high",
        "try_divide(uplift, control_rate) AS success_rate",
        "treated * (churn_cost * uplift - offer_cost) AS savings",
        "treated * (churn_cost * control_rate * success_pct / 100 - offer_cost) AS assumed_savings",
    )


def uplifts_by_segment(contacts: DataFrame, score_log: DataFrame) -> DataFrame:
    """Compute :func:`uplifts` per offer and risk segment as of the contact time, excluding customers not yet scored."""
    outcomes = (
        get_first_contacts(contacts)
        .filter(_HAS_OUTCOME)
        .withColumnRenamed("contacted_at", "at")
        .drop("contact_id")
    )
    scores = filter_valid_scores(score_log).selectExpr(
        KEY, "scored_at AS at", "score_id", "score"
    )
    events = scores.unionByName(outcomes, allowMissingColumns=True)
    scored = with_previous_non_null(
        events, KEY, ["at", F.asc_nulls_last("score_id")], score_then="score"
    )
    matched = scored.filter("offer IS NOT NULL AND score_then IS NOT NULL").withColumn(
        "segment", segment("score_then")
    )
    return uplifts(matched, ["segment", "offer"]).drop("pending")


def select_best_offers(
    segment_uplifts: DataFrame, costs: Costs = Costs(), min_group_size: int = 20
) -> DataFrame:
    """Select the offer with the highest uplift per segment and flag whether it is profitable.

    An offer is eligible only if its treated and control groups each have at least ``min_group_size`` customers.
    """
    treated = to_decimal(F.col("treated"))
    controls = to_decimal(F.col("controls"))
    numer = treated * F.col("controls_left") - controls * F.col("treated_left")
    denom = treated * controls
    rank_window = Window.partitionBy("segment").orderBy(
        fraction_sort_key(numer + denom, 2 * denom).desc(), "offer"
    )
    return (
        costs.attach(
            segment_uplifts.filter(
                F.least("treated", "controls") >= max(min_group_size, 1)
            )
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select(
            "segment",
            F.col("offer").alias("best_offer"),
            "uplift",
            F.expr("churn_cost * uplift - offer_cost AS expected_savings"),
            (F.col("churn_cost") * numer > F.col("offer_cost") * denom).alias(
                "contact"
            ),
        )
    )
