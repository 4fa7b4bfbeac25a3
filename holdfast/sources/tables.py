"""Batch and streaming readers for input tables, and writers for result tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import run_concurrently, write_table
from holdfast.sources.csv_files import read_customer_csv
from holdfast.sources.folders import exists, is_folder, new_version, require_path

# Caps the micro-batch size, which limits how much must be reprocessed after a restart.
BYTES_PER_BATCH = 256 * 2**30
# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer table of a data folder: ``subscribers.parquet``, or else ``subscribers.csv``."""
    csv_path = f"{data_dir}/subscribers.csv"
    if not exists(spark, table_path(data_dir, "subscribers")) and exists(
        spark, csv_path
    ):
        return read_customer_csv(spark, csv_path)
    return read_table(spark, data_dir, "subscribers")


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently with :func:`write_table`, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def publish(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables with :func:`write_tables` and commit them as one new version under ``output_dir``."""
    with new_version(next(iter(tables.values())).sparkSession, output_dir) as folder:
        return write_tables(folder, **tables)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a single file or the files arriving in a folder with an explicit schema, regardless of file age."""
    require_path(spark, path)
    pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    if not is_folder(spark, path):
        # The file source only accepts folders and glob patterns, so express a single file as a glob.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(maxFileAge=_MAX_FILE_AGE, **rate_limit, **options).load(
        pattern
    )
