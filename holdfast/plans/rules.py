"""Rule-based scores, reasons and actions, and what-if analysis."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.scores import Scorer, segment
from holdfast.operators import interventions, rules
from holdfast.operators.cleaning import clean
from holdfast.operators.rules import BASIC_CARD, FULL_CARD
from holdfast.plans.inputs import load_cleaned_subscribers, load_stored_model
from holdfast.schema import INPUTS, KEY
from holdfast.sources.tables import read_subscribers, repartition_to_cores


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the full rule-based scorecard."""
    return FULL_CARD(load_cleaned_subscribers(spark, data_dir)).select(
        KEY, "score", segment().alias("segment")
    )


def rule_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic rule score, two risk reasons and five factor impacts for each customer."""
    scored_df = BASIC_CARD(load_cleaned_subscribers(spark, data_dir)).selectExpr(
        KEY, *INPUTS, "score AS basic_score"
    )
    return rules.with_impacts(rules.with_reasons(scored_df)).drop(*INPUTS)


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every retention action that applies to each customer."""
    return rules.recommended_actions(load_cleaned_subscribers(spark, data_dir))


def what_if_scenarios(
    spark: SparkSession, data_dir: str, scorer: Scorer = FULL_CARD
) -> DataFrame:
    """Rescore each customer with non-null tenure under seven contract, add-on and payment method scenarios."""
    customers_df = load_cleaned_subscribers(spark, data_dir).filter(
        "tenure IS NOT NULL"
    )
    return interventions.score_scenarios(customers_df, scorer).select(
        KEY, "scenario", "score", "new_score", "change_points"
    )


def best_intervention(
    spark: SparkSession, data_dir: str, scorer: Scorer = FULL_CARD
) -> DataFrame:
    """Select the offer with the largest score reduction for each customer with non-null tenure."""
    customers_df = load_cleaned_subscribers(spark, data_dir).filter(
        "tenure IS NOT NULL"
    )
    best_offers_df = interventions.best_interventions(customers_df, scorer)
    return best_offers_df.select(KEY, "score", "intervention", "new_score", "reduction")


def intervention_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and expected churn reduction by segment and offer, using the stored tree model."""
    customers_df = clean(repartition_to_cores(read_subscribers(spark, data_dir)))
    return interventions.intervention_mix(
        interventions.best_interventions(
            customers_df, load_stored_model(spark, data_dir)
        )
    )
