"""Queries for ingesting, validating, cleaning and profiling customer records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import features, profiling
from holdfast.operators.cleaning import clean
from holdfast.plans.inputs import load_cleaned_subscribers
from holdfast.runtime import new_scratch_path
from holdfast.schema import EXPORT_SCHEMA
from holdfast.sources import exports
from holdfast.sources.tables import (
    publish,
    read_subscribers,
    read_table,
    stream_files,
    table_path,
)
from holdfast.streaming.ingest import ExportLoader


def ingest_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load CSV exports from the ``export_files`` table or ``csv_folder`` into a typed customer table."""
    loader = ExportLoader(spark, output or new_scratch_path(spark, "exports"))
    if csv_folder:
        loader.load_folder(csv_folder)
    else:
        loader.load_stream(
            stream_files(spark, table_path(data_dir, "export_files"), EXPORT_SCHEMA)
        )
    return loader.records()


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file's columns and row count."""
    return exports.validate_exports(read_table(spark, data_dir, "export_files"))


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that ingestion would quarantine, with reasons, so senders can fix them before loading."""
    lines = exports.parse_lines(
        exports.explode_export_lines(read_table(spark, data_dir, "export_files"))
    )
    return lines.filter(f"status = '{exports.QUARANTINED}'").select(
        "file_id", "file_name", "line_no", "reason", "line"
    )


def validate_subscribers(
    spark: SparkSession, data_dir: str, expected_rows: int | None = None
) -> DataFrame:
    """Validate the customer table's row count and columns."""
    return profiling.validate(read_subscribers(spark, data_dir), expected_rows)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing value count of each raw column."""
    return profiling.column_profile(read_subscribers(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of each raw label value and the overall churn rate."""
    return profiling.label_distribution(read_subscribers(spark, data_dir))


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the charge columns and encode the churn label as 0 or 1."""
    return load_cleaned_subscribers(spark, data_dir)


def cleaning_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cleaning statistics and write each column's data type before and after cleaning."""
    raw_df = read_subscribers(spark, data_dir)
    publish(
        output or new_scratch_path(spark, "cleaning"),
        column_changes=profiling.schema_changes(raw_df, clean(raw_df)),
    )
    return profiling.cleaning_report(raw_df)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the customer records and add the thirteen derived features."""
    return features.engineer_features(load_cleaned_subscribers(spark, data_dir))


def churn_by_dimension(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = profiling.CHURN_DIMENSIONS,
) -> DataFrame:
    """Return customer counts and churn rates grouped separately by each column in ``dimensions``."""
    customers = load_cleaned_subscribers(spark, data_dir).withColumn(
        "tenure_group", features.tenure_group()
    )
    return profiling.churn_by_dimension(customers, dimensions)
