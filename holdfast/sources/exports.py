"""Parse and validate CSV exports that may have reordered, extra or missing columns.

Each file has its own header, and malformed lines must be reported with their line number. Spark's CSV reader
supports neither, so files are split into lines and parsed with built-in string functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import constant
from holdfast.functions.numbers import parse_decimal, parse_integer
from holdfast.operators.joins import lookup_join
from holdfast.runtime import truncate_lineage, get_shuffle_partitions
from holdfast.schema import (
    KEY,
    LABEL,
    SUBSCRIBER_COLUMNS,
    SUBSCRIBER_SCHEMA,
    SUBSCRIBER_TYPES,
)

PARSED_SCHEMA = f"file_id bigint, file_name string, line_no int, {SUBSCRIBER_SCHEMA}, reason string, line string, status string"
HEADER = "header"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Possessive quantifiers keep the matching linear in the length of the line.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'"{_QUOTED_TEXT}"[^,]*+'
_QUOTED_PARTS = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
_NEXT_FIELD = rf"\G({_QUOTED_FIELD}|[^,]*+),"
_ALL_QUOTES_CLOSED = rf'\A(?:(?:{_QUOTED_FIELD}|(?!")[^,]*+),)*+\z'
_LINE_END = r"\r?\n"

_LARGE_BODY_BYTES = 2**20

_PARSERS = {"int": parse_integer, "double": parse_decimal, "string": lambda text: text}


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Most lines contain no quotes and only need a plain split."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, _QUOTED_PARTS, group) for group in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD)), unquote
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def _parse_header(first_line: Column) -> Column:
    header = F.regexp_replace(first_line, "\\A\ufeff", "")
    return F.when(header != "", _fields(header)).otherwise(F.array())


def _header_layout_columns() -> list[Column]:
    """Return the size of the header's ``names`` and each subscriber column's 1-based position (0 if absent)."""
    positions = ", ".join(
        f"int(array_position(names, '{name}'))" for name in SUBSCRIBER_COLUMNS
    )
    return [F.expr("size(names) AS width"), F.expr(f"array({positions}) AS positions")]


def _with_lines_and_header(exports_df: DataFrame) -> DataFrame:
    with_lines_df = exports_df.withColumn(
        "lines", F.split(F.coalesce("body", F.lit("")), _LINE_END)
    )
    return with_lines_df.withColumn("names", _parse_header(F.col("lines")[0]))


def validate_exports(exports_df: DataFrame) -> DataFrame:
    """Validate each file's header and expected row count. Failures are reported in the result, not raised."""
    expected_columns = constant(SUBSCRIBER_COLUMNS, "array<string>")
    header_diff_df = _with_lines_and_header(exports_df).withColumns(
        {
            "missing": F.array_except(expected_columns, "names"),
            "extra": F.array_except("names", expected_columns),
        }
    )
    return header_diff_df.selectExpr(
        "file_id",
        "bigint(size(array_remove(lines, '')) - int(lines[0] != '')) AS n_rows",
        "coalesce(n_rows = expected_rows, true) AS row_count_ok",
        "array_join(sort_array(missing), ',') AS missing_columns",
        "array_join(sort_array(extra), ',') AS extra_columns",
        f"array_contains(names, '{LABEL}') AS has_label",
        f"array_contains(names, '{KEY}') AS has_id",
        "row_count_ok AND size(missing) + size(extra) = 0 AS is_valid",
    )


def explode_export_lines(df: DataFrame) -> DataFrame:
    """Explode a table with one file per row into numbered lines, each with its file's header layout.

    Lines from large files are repartitioned across all tasks. Lines from smaller files are not shuffled.
    """

    def explode_lines(files_df: DataFrame) -> DataFrame:
        return (
            _with_lines_and_header(files_df)
            .select("file_id", "file_name", "lines", *_header_layout_columns())
            .selectExpr(
                "* EXCEPT (lines)", "posexplode_outer(lines) AS (position, line)"
            )
            .selectExpr("* EXCEPT (position)", "position + 1 AS line_no")
        )

    is_large = F.expr(f"coalesce(octet_length(body), 0) > {_LARGE_BODY_BYTES}")
    large_df = explode_lines(df.filter(is_large)).repartition(
        get_shuffle_partitions(df.sparkSession), "file_id", "line_no"
    )
    return explode_lines(df.filter(~is_large)).union(large_df)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each line of a text file scan."""
    metadata_exprs = (
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
    )
    return text_df.selectExpr(*metadata_exprs, "value")


def number_file_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines from :func:`with_file_metadata`, returning the same columns as :func:`explode_export_lines`.

    Supports files of any size: a line's number is its position in its block plus the line count of preceding blocks.
    """
    lines_df = truncate_lineage(
        text_df.select(
            F.struct("file_name", "block_start").alias("block"),
            F.monotonically_increasing_id().alias("slot"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    window = Window.partitionBy("block.file_name").orderBy("block.block_start")
    blocks_df = (
        lines_df.groupBy("block")
        .agg(
            F.expr("max(slot) AS last_slot"),
            F.expr("count(*) AS size"),
            F.expr("min_by(line, slot) AS first_line"),
        )
        .withColumns(
            {
                "last_line_no": F.sum("size").over(window),
                "header": F.first("first_line").over(window),
            }
        )
        .withColumn("names", _parse_header(F.col("header")))
        .select(
            "block",
            F.expr("last_line_no - last_slot AS shift"),
            *_header_layout_columns(),
        )
    )
    return lookup_join(lines_df, blocks_df, "block", "slot").selectExpr(
        "xxhash64(block.file_name) AS file_id",
        "block.file_name",
        "width",
        "positions",
        "line",
        "int(slot + shift) AS line_no",
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty lines into typed records and set their ``status`` to header, accepted or quarantined."""
    line = F.col("line")
    field_exprs = {
        name: F.expr(f"nullif(get(fields, positions[{index}] - 1), '')")
        for index, name in enumerate(SUBSCRIBER_COLUMNS)
    }
    reason = (
        F.when(
            line.contains('"') & ~F.concat(line, F.lit(",")).rlike(_ALL_QUOTES_CLOSED),
            "unclosed_quote",
        )
        .when(F.expr("size(fields) != width"), "wrong_field_count")
        .when(field_exprs[KEY].isNull(), "no_customer_id")
    )
    status = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(QUARANTINED)
    )
    return (
        lines_df.filter("line != '' OR line_no = 1")
        .withColumn("fields", _fields(line))
        .withColumns({**field_exprs, "reason": reason})
        .withColumn("status", status)
        .select(
            "file_id",
            "file_name",
            "line_no",
            *(
                _PARSERS[dtype](F.col(name)).alias(name)
                for name, dtype in SUBSCRIBER_TYPES.items()
            ),
            F.expr(f"if(status = '{QUARANTINED}', reason, NULL) AS reason"),
            F.expr(f"if(status = '{ACCEPTED}', NULL, line) AS line"),
            "status",
        )
    )
