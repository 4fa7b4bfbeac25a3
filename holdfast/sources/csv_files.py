"""Read and write customer tables and their dataset splits as CSV files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.numbers import parse_decimal, parse_integer
from holdfast.schema import SPLIT, SUBSCRIBER_TYPES
from holdfast.sources.folders import (
    latest_version_folder,
    read_json,
    require_path,
    write_json,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader needs a sentinel nullValue to distinguish them.
_NULL_SENTINEL = "\0null\0"

# Multiline CSV files are not splittable, so cap their size.
_ROWS_PER_FILE = 500_000


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name).lower()


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header into a raw customer table. Unparseable numbers become null.

    Column matching ignores case and separators, so ``customerID`` and ``Monthly Charges`` are both recognized.
    """
    require_path(spark, path)
    raw_df = spark.read.options(**_CSV_OPTIONS, enforceSchema=False).csv(path)
    canonical_names = {_normalize_column_name(name): name for name in SUBSCRIBER_TYPES}
    df = raw_df.toDF(
        *(
            canonical_names.get(_normalize_column_name(name), name)
            for name in raw_df.columns
        )
    )
    parsers = {"int": parse_integer, "double": parse_decimal}
    numeric_types = {
        name: dtype
        for name, dtype in SUBSCRIBER_TYPES.items()
        if dtype in parsers and name in df.columns
    }
    return df.withColumns(
        {name: parsers[dtype](F.col(name)) for name, dtype in numeric_types.items()}
    )


def write_splits(df: DataFrame, folder: str) -> None:
    """Write CSV files partitioned by split in one pass, along with the schema needed to restore their types."""
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.partitionBy(SPLIT).csv(f"{folder}/splits")
    write_json(df.sparkSession, f"{folder}/schema.json", df.schema.jsonValue())


def read_splits(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest committed splits under ``root``. Filtering on ``split_name`` prunes the other partitions."""
    folder = latest_version_folder(spark, root)
    schema = StructType.fromJson(read_json(spark, f"{folder}/schema.json"))
    reader = spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, nullValue=_NULL_SENTINEL
    )
    return reader.schema(schema).csv(f"{folder}/splits")
