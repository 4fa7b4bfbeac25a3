"""Encoding, splitting, sampling and rebalancing the customer table for training."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.jobs import preparation
from holdfast.operators import rebalancing, sampling, vocabulary
from holdfast.operators.cleaning import clean, with_label
from holdfast.operators.encoding import Preprocessing
from holdfast.operators.features import tenure_group
from holdfast.operators.neighbours import NeighbourSearch
from holdfast.operators.sampling import SplitShares
from holdfast.plans.inputs import load_cleaned_subscribers, load_encoded_subscribers
from holdfast.runtime import materialize_durable, new_scratch_path, temporary_results
from holdfast.schema import FEATURES, INPUTS, KEY, LABEL, SPLIT
from holdfast.sources.folders import latest_version_folder
from holdfast.sources.tables import read_subscribers, read_table


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an integer code to each value of every categorical feature."""
    return vocabulary.category_codes(
        load_cleaned_subscribers(spark, data_dir).withColumn(
            "tenure_group", tenure_group()
        )
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode every customer as 32 numeric features and save the fitted preprocessor."""
    raw_df = read_subscribers(spark, data_dir)
    preprocessor = preparation.fit_preprocessing(
        raw_df, output or new_scratch_path(spark, "preprocessing")
    )
    return preprocessor.encode(raw_df).select(KEY, LABEL, *FEATURES)


def encode_new_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the subscribers, save and reload it, then encode the deduplicated feed records."""
    output_dir = output or new_scratch_path(spark, "preprocessing")
    preparation.fit_preprocessing(read_subscribers(spark, data_dir), output_dir)
    feed_df = (
        read_table(spark, data_dir, "subscriber_feed")
        .select("update_id", KEY, *INPUTS)
        .distinct()
    )
    return Preprocessing.load(spark, latest_version_folder(spark, output_dir)).encode(
        feed_df
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    shares: SplitShares = SplitShares(),
    seed: int = DEFAULT_SEED,
    label: str = LABEL,
) -> DataFrame:
    """Assign customers to train, validation and test splits of exact size, stratified by label."""
    customers_df = clean(with_label(read_subscribers(spark, data_dir), label))
    return sampling.stratified_split(customers_df, shares, seed).select(
        KEY, LABEL, SPLIT
    )


def prepare_splits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shares: SplitShares = SplitShares(),
    seed: int = DEFAULT_SEED,
    label: str = LABEL,
) -> DataFrame:
    """Save the three splits as CSV files, read them back and report on the stratification."""
    raw_df = with_label(read_subscribers(spark, data_dir), label)
    return preparation.prepare_splits(
        raw_df, output or new_scratch_path(spark, "splits"), shares, seed
    )


def row_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` customers."""
    return sampling.sample_rows(read_subscribers(spark, data_dir), size, seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's ratio and balanced class weights; both give the two classes equal total weight."""
    labels_df = load_cleaned_subscribers(spark, data_dir).select(KEY, LABEL)
    counts = rebalancing.count_by_class(labels_df)
    return labels_df.withColumns(
        {
            f"{mode}_weight": rebalancing.row_weight(counts, mode)
            for mode in ("ratio", "balanced")
        }
    )


def undersample_majority(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Undersample the majority class to the minority class size and write the retained rows as a training set."""
    customers_df = load_cleaned_subscribers(spark, data_dir)
    flagged_df = rebalancing.mark_undersample(customers_df, seed)
    undersampled_df = flagged_df.filter("kept").drop("kept")
    preparation.write_training_set(
        customers_df, undersampled_df, output or new_scratch_path(spark, "undersampled")
    )
    return flagged_df.select(KEY, LABEL, "kept")


def minority_neighbours(
    spark: SparkSession, data_dir: str, search: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Find the five nearest neighbours of each minority class row within that class."""
    neighbours_df = rebalancing.minority_neighbours(
        load_encoded_subscribers(spark, data_dir), search
    )
    return neighbours_df.selectExpr(
        f"row_id AS {KEY}", "neighbour_no", "neighbour_id", "distance"
    )


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    search: NeighbourSearch = NeighbourSearch(),
) -> DataFrame:
    """Oversample the minority class with SMOTE and write the result as a training set."""
    encoded_df = load_encoded_subscribers(spark, data_dir)
    balanced_df = rebalancing.smote(encoded_df, search)
    return preparation.write_training_set(
        encoded_df, balanced_df, output or new_scratch_path(spark, "oversampled")
    )


def smote_tomek_resample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    search: NeighbourSearch = NeighbourSearch(),
) -> DataFrame:
    """Oversample with SMOTE, flag Tomek links and write the remaining rows as a training set."""
    with temporary_results(spark):
        encoded_df = load_encoded_subscribers(spark, data_dir)
        flagged_df = materialize_durable(
            rebalancing.mark_tomek_links(rebalancing.smote(encoded_df, search), search),
            "marked",
        )
        resampled_df = flagged_df.filter("NOT dropped").drop("dropped", "partner_id")
        preparation.write_training_set(
            encoded_df, resampled_df, output or new_scratch_path(spark, "resampled")
        )
    return flagged_df
