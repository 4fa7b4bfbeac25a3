"""Row numbers, running totals, medians and lags over groups of any size.

A standard window processes each group in a single task. These operators range-partition the rows into partitions
of about equal size, compute within each one, and carry one summary row per partition forward to the next.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.literals import constant
from holdfast.runtime import truncate_lineage, get_shuffle_partitions

type SortOrder = Sequence[Column | str]

_RANGE = "_range"
_RANGES_PER_TASK = 4
_MAX_RANGES = 16_384


def top_n_rows(df: DataFrame, order: SortOrder, limit: int, rank_col: str) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. The limit is applied before the window."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(row_number.alias(rank_col), "*")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. With map-side aggregation, a hot key shuffles only one row per task."""
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    latest = df.groupBy(*key).agg(F.max(F.struct(*order, *other_cols)).alias("_latest"))
    return latest.select(
        *(name if name in key else f"_latest.{name}" for name in df.columns)
    )


def _sort_into_ranges(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort and add partition and row IDs. Range bounds are sampled, so the result is materialized to pin them."""
    id_cols = {_RANGE: F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
    return truncate_lineage(df.orderBy(*order).withColumns(id_cols))


def with_row_number(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a global row number, starting at 1. ``order`` must have no ties."""
    partitioned = _sort_into_ranges(df, order)
    range_stats = (
        partitioned.groupBy(_RANGE).agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets, n_preceding = {}, 0
    for range_id, first_row_id, n_rows in sorted(range_stats):
        offsets[range_id] = n_preceding + 1 - first_row_id
        n_preceding += n_rows
    offset = constant(
        [offsets.get(range_id, 0) for range_id in range(max(offsets, default=0) + 1)],
        "array<bigint>",
    )
    return partitioned.select(
        *df.columns, (F.col("_slot") + offset[F.col(_RANGE)]).alias(output_col)
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add a running total of each integer amount, including the current row. ``order`` must have no ties."""
    partitioned = _sort_into_ranges(df, order)
    sums = (
        partitioned.groupBy(_RANGE)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .collect()
    )
    window = (
        Window.partitionBy(_RANGE)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        by_range = {row[_RANGE]: row[name] for row in sums}
        offsets = accumulate(
            (by_range.get(range_id, 0) for range_id in range(max(by_range, default=0))),
            initial=0,
        )
        return constant(list(offsets), "array<bigint>")[F.col(_RANGE)] + F.sum(
            amounts[name]
        ).over(window)

    return partitioned.select(
        *df.columns, *(build_running_total(name).alias(name) for name in amounts)
    )


def with_lag(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` from the previous row with the same key, like ``lag``. A key may span multiple partitions."""
    partitioned = _sort_into_ranges(df, [key, *order]).drop("_slot")
    # Copy each range's last row into the next. Only the final range can be empty, as all others contain their bound.
    last_rows = latest_per_key(
        partitioned.select(_RANGE, key, *order, value_col), [_RANGE], [key, *order]
    )
    carryover = last_rows.withColumns(
        {_RANGE: F.col(_RANGE) + 1, "_carried": F.lit(True)}
    )
    previous = F.lag(value_col).over(Window.partitionBy(_RANGE, key).orderBy(*order))
    return (
        partitioned.unionByName(carryover, allowMissingColumns=True)
        .withColumn(output_col, previous)
        .filter(F.col("_carried").isNull())
        .select(*df.columns, output_col)
    )


def with_previous_non_null(
    df: DataFrame, key: str, order: SortOrder, **columns: str
) -> DataFrame:
    """Add each column's last non-null value from earlier rows with the same key. A key may span multiple partitions."""
    partitioned = _sort_into_ranges(df, [key, *order])
    non_null = {
        name: F.when(F.col(col).isNotNull(), F.struct(key, col))
        for name, col in columns.items()
    }

    def get_previous_non_null(col: Column | str, window: WindowSpec) -> Column:
        return F.last(col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # One row per range carries forward the last non-null value from all earlier ranges, along with its key.
    last_values = (
        F.max_by(col, F.when(col.isNotNull(), F.col("_slot"))).alias(name)
        for name, col in non_null.items()
    )
    initial_values = (
        get_previous_non_null(name, Window.orderBy(_RANGE)).alias(name)
        for name in columns
    )
    carryover = (
        partitioned.groupBy(_RANGE).agg(*last_values).select(_RANGE, *initial_values)
    )
    row_window = Window.partitionBy(_RANGE).orderBy("_slot")
    previous = {
        name: F.coalesce(get_previous_non_null(col, row_window), name)
        for name, col in non_null.items()
    }
    outputs = (
        F.expr(f"if({name}.{key} <=> {key}, {name}.{col}, NULL) AS {name}")
        for name, col in columns.items()
    )
    return (
        partitioned.join(F.broadcast(carryover), _RANGE)
        .withColumns(previous)
        .select(*df.columns, *outputs)
    )


def _quantile_edges(df: DataFrame, value_col: str) -> list[float]:
    """Return ascending quantile edges that split a column of finite numbers into a few ranges per shuffle partition."""
    n_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
    )
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    return sorted(
        set(
            df.select(value_col).approxQuantile(
                value_col, probabilities, 0.25 / n_ranges
            )
        )
    )


def with_search_position(
    df: DataFrame, value_col: str, edges: Column, max_edges: int, output_col: str
) -> DataFrame:
    """Add the number of elements in the ascending array ``edges`` that are at most ``value_col``.

    This is a binary search, unrolled into one projection per step so that it compiles to straight-line code.
    """
    steps, pos = [], "0"
    for bit in reversed(range(max_edges.bit_length())):
        probe = f"{pos} + {2**bit}"
        steps.append(
            f"if(get(_edges, {probe} - 1) <= {value_col}, {probe}, {pos}) AS _found_{bit}"
        )
        pos = f"_found_{bit}"
    return (
        df.withColumn("_edges", edges)
        .selectExpr("*", *steps)
        .select(*df.columns, F.expr(pos).alias(output_col))
    )


def running_counts(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    counts: Mapping[str, Column],
    *,
    descending: bool = False,
) -> DataFrame:
    """Aggregate ``counts`` per group and distinct value, with running totals ordered by ``value_col``.

    For each count ``c`` the result also has ``running_c``, which includes the current row, and the group's
    ``total_c``. ``df`` is scanned twice, first for the range edges, and ``value_col`` must be finite.
    """
    value_counts = df.groupBy(*by, value_col).agg(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    edges = _quantile_edges(df, value_col)
    partitioned = with_search_position(
        value_counts, value_col, constant(edges, "array<double>"), len(edges), _RANGE
    )
    direction = F.desc_nulls_first if descending else F.asc_nulls_first

    # Each range starts with an offset row, null in ``value_col``, that holds the counts of all earlier ranges.
    range_window = Window.partitionBy(*by).orderBy(direction(_RANGE))
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_rows = (
        partitioned.groupBy(*by, _RANGE)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .select(
            *by,
            _RANGE,
            *(F.sum(name).over(all_ranges).alias(f"total_{name}") for name in counts),
            *(F.sum(name).over(preceding_ranges).alias(name) for name in counts),
        )
    )

    row_window = (
        Window.partitionBy(*by, _RANGE)
        .orderBy(direction(value_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.unionByName(offset_rows, allowMissingColumns=True)
        .select(
            *value_counts.columns,
            *(F.sum(name).over(row_window).alias(f"running_{name}") for name in counts),
            *(
                F.max(f"total_{name}").over(row_window).alias(f"total_{name}")
                for name in counts
            ),
        )
        .filter(F.col(value_col).isNotNull())
    )


def describe(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``n_values``, ``mean``, ``lowest``, ``highest`` and exact ``median``, ignoring nulls."""
    value_counts = running_counts(
        df.filter(F.col(value_col).isNotNull()), by, value_col, {"n": F.count("*")}
    )
    is_median_row = "2 * running_n >= total_n AND 2 * (running_n - n) <= total_n"
    return value_counts.groupBy(*by).agg(
        F.expr("sum(n) AS n_values"),
        F.expr(f"sum(double({value_col}) * n) / sum(n) AS mean"),
        F.expr(f"min({value_col}) AS lowest"),
        F.expr(f"max({value_col}) AS highest"),
        F.expr(f"avg(if({is_median_row}, {value_col}, NULL)) AS median"),
    )
