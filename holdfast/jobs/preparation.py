"""Build and save splits, preprocessing and training sets from a raw customer table."""

from pyspark.sql import DataFrame

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.operators.cleaning import clean
from holdfast.operators.encoding import Preprocessing
from holdfast.operators.features import engineer_features
from holdfast.operators.profiling import select_required_columns, split_report
from holdfast.operators.rebalancing import count_by_class
from holdfast.operators.sampling import SplitShares, stratified_split
from holdfast.runtime import write_table
from holdfast.sources.csv_files import read_splits, write_splits
from holdfast.sources.folders import new_version, write_json


def prepare_splits(
    raw_df: DataFrame,
    output: str,
    shares: SplitShares = SplitShares(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write train, val and test CSV files with engineered features, then read them back and return a split report."""
    split_df = stratified_split(
        engineer_features(clean(select_required_columns(raw_df))), shares, seed
    )
    with new_version(raw_df.sparkSession, output) as version_dir:
        write_splits(split_df, version_dir)
    return split_report(read_splits(raw_df.sparkSession, output))


def fit_preprocessing(raw_df: DataFrame, output: str) -> Preprocessing:
    """Fit the preprocessing on the full table and save it as a new version of ``output``."""
    preprocessing = Preprocessing.fit(raw_df)
    with new_version(raw_df.sparkSession, output) as version_dir:
        preprocessing.save(raw_df.sparkSession, version_dir)
    return preprocessing


def write_training_set(
    original_df: DataFrame, rebalanced_df: DataFrame, output: str
) -> DataFrame:
    """Write rebalanced rows as ``training_set``, with ``class_counts.json`` from before and after, and return them."""
    spark = original_df.sparkSession
    with new_version(spark, output) as version_dir:
        written_df = write_table(rebalanced_df, f"{version_dir}/training_set")
        class_counts = {
            "before": count_by_class(original_df),
            "after": count_by_class(written_df),
        }
        report = {
            phase: {"stayers": counts[0], "churners": counts[1]}
            for phase, counts in class_counts.items()
        }
        write_json(spark, f"{version_dir}/class_counts.json", report)
    return written_df
