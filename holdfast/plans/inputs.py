"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.trees import TreeEnsemble
from holdfast.operators.cleaning import clean
from holdfast.operators.encoding import Preprocessing
from holdfast.operators.metrics import filter_evaluable_scores
from holdfast.operators.segments import current_scores
from holdfast.schema import KEY, SPLIT
from holdfast.sources.tables import read_subscribers, read_table

MODEL = ("model_name",)
MODEL_AND_SPLIT = ("model_name", SPLIT)


def load_cleaned_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_subscribers(spark, data_dir))


def load_encoded_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing on all subscribers and return them as a single encoded training set."""
    raw_df = read_subscribers(spark, data_dir)
    return Preprocessing.fit(raw_df).points(raw_df)


def load_scored_subscribers(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join cleaned subscribers to their latest ``score``. Use ``how='left'`` to keep unscored subscribers."""
    return load_cleaned_subscribers(spark, data_dir).join(
        current_scores(read_table(spark, data_dir, "score_log")), KEY, how
    )


def load_holdout_scores(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Load the holdout predictions that are valid for evaluation, optionally filtered to one split."""
    valid_scores = filter_evaluable_scores(
        read_table(spark, data_dir, "holdout_scores")
    )
    return valid_scores.filter(F.col(SPLIT) == split) if split else valid_scores


def load_stored_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return TreeEnsemble.from_table(read_table(spark, data_dir, "stored_trees"))
