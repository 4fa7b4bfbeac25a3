"""The encoded, split dataset used to train and evaluate models."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.operators.cleaning import clean, with_label
from holdfast.operators.encoding import Preprocessing
from holdfast.operators.profiling import select_required_columns
from holdfast.operators.rebalancing import count_by_class
from holdfast.operators.sampling import ClassSizes, SplitShares, stratified_split
from holdfast.runtime import truncate_lineage
from holdfast.schema import FEATURES, LABEL, SPLIT

VECTOR = "_vector"

# A fit makes hundreds of passes, and in each one every task shuffles statistics for every tree node.
# The shuffle costs more than the pass itself unless tasks are few and large, so the task count grows in tiers.
# Each pair is (rows per additional task, maximum tasks in that tier).
_TASK_STEPS = ((10_000, 4), (125_000, 12))
_MAX_ROWS_PER_TASK = 500_000

# Each fit caches its own copy of the rows, at a few hundred bytes per row. Rows that spill to disk are read again
# in every pass.
_CACHED_ROWS_PER_CORE = 2_000_000
_MAX_CONCURRENT_FITS = 8


def _training_task_count(n_rows: int) -> int:
    n_tasks = max(
        min(math.ceil(n_rows / rows_per_task), max_tasks)
        for rows_per_task, max_tasks in _TASK_STEPS
    )
    return n_tasks * math.ceil(n_rows / (n_tasks * _MAX_ROWS_PER_TASK))


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits of ``n_rows`` rows each can run concurrently without evicting each other's cached data."""
    cache_capacity = spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE
    return max(1, min(cache_capacity // max(n_rows, 1), _MAX_CONCURRENT_FITS))


def feature_vector() -> Column:
    return array_to_vector(F.col("features")).alias(
        VECTOR, metadata={"ml_attr": {"num_attrs": len(FEATURES)}}
    )


@dataclass(frozen=True)
class DatasetConfig(SplitShares):
    """The split fractions, the ``seed`` for splitting, rebalancing and fold assignment, and the label column."""

    seed: int = DEFAULT_SEED
    label: str = LABEL


@dataclass(frozen=True)
class Dataset:
    """One encoded row per customer with its ``split_name``, and the fitted preprocessing that produced the rows."""

    points: DataFrame
    preprocessing: Preprocessing
    seed: int

    @classmethod
    def prepare(
        cls, raw_df: DataFrame, config: DatasetConfig = DatasetConfig()
    ) -> Self:
        """Clean, split and encode a raw customer table. Numeric scaling is fitted on the train split only."""
        customers = stratified_split(
            clean(select_required_columns(with_label(raw_df, config.label))),
            config,
            config.seed,
        )
        preprocessing = Preprocessing.fit(customers, scale_on=F.col(SPLIT) == "train")
        return cls(preprocessing.points(customers, SPLIT), preprocessing, config.seed)

    @property
    def spark(self) -> SparkSession:
        return self.points.sparkSession

    def split(self, *names: str) -> DataFrame:
        return self.points.filter(F.col(SPLIT).isin(*names))


@dataclass(frozen=True)
class TrainingRows:
    """Training data prepared once for MLlib and reusable across fits."""

    rows: DataFrame
    sizes: ClassSizes

    @classmethod
    def of(cls, points: DataFrame) -> Self:
        """Partition and sort by row id only, so that seeded row sampling yields the same model on any cluster."""
        class_counts = count_by_class(points)
        n_rows = sum(class_counts.values())
        if not n_rows:
            raise ValueError("There are no rows to train on")
        partitioned_df = points.repartition(
            _training_task_count(n_rows), "row_id"
        ).sortWithinPartitions("row_id")
        # Declaring the class count in metadata saves MLlib a pass. With two classes, it assumes that label 1 occurs.
        label_attr = {"type": "nominal", "num_vals": 2 if class_counts[1] else 1}
        label = (
            F.col(LABEL).cast("double").alias(LABEL, metadata={"ml_attr": label_attr})
        )
        return cls(
            truncate_lineage(partitioned_df.select(label, feature_vector())),
            class_counts,
        )
