"""Isotonic recalibration of scores (Zadrozny and Elkan 2002), fitted for all groups of a scored table at once.

The pool adjacent violators algorithm gives the same result regardless of merge order. Each task therefore pools its
own range partition of the sorted scores, and a final step merges the few remaining blocks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import join_group_values
from holdfast.operators.ordering import with_search_position
from holdfast.runtime import truncate_lineage


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge sorted blocks until the churn rate is strictly increasing within each group."""
    group_ids = (
        blocks["group_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    churners = blocks["churners"].to_numpy()
    size = blocks["size"].to_numpy()
    offsets = np.arange(blocks.num_rows)
    while True:
        is_boundary = (np.diff(churners / size) > 0) | (
            np.diff(group_ids[offsets]) != 0
        )
        if is_boundary.all():
            break
        starts = np.flatnonzero(np.r_[True, is_boundary])
        offsets, churners, size = (
            offsets[starts],
            np.add.reduceat(churners, starts),
            np.add.reduceat(size, starts),
        )
    pooled = {
        "high": blocks["high"].take(np.r_[offsets[1:], blocks.num_rows] - 1),
        "churners": churners,
        "size": size,
    }
    return pa.table(
        {name: blocks[name].take(offsets) for name in blocks.column_names} | pooled,
        schema=blocks.schema,
    )


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pooled = []
    for batch in batches:
        pooled = _pool_adjacent_violators(
            pa.Table.from_batches([*pooled, batch])
        ).to_batches()
    yield from pooled


def fit_isotonic(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit least-squares monotone curves, returning one row per group with ascending ``knots`` and their ``levels``."""
    blocks_df = (
        scored.groupBy(*by, "score")
        .agg(F.expr("sum(churned) AS churners"), F.expr("count(*) AS size"))
        .select(
            *by,
            F.to_json(F.struct(*by)).alias("group_key"),
            "score",
            "churners",
            "size"
        )
        .selectExpr("* EXCEPT (score)", "score AS low", "score AS high")
    )
    pooled_df = (
        blocks_df.repartitionByRange("group_key", "low")
        .sortWithinPartitions("group_key", "low")
        .mapInArrow(_pool_partition, blocks_df.schema)
        .groupBy("group_key")
        .applyInArrow(
            lambda blocks: _pool_adjacent_violators(blocks.sort_by("low")),
            blocks_df.schema,
        )
    )
    return truncate_lineage(
        pooled_df.selectExpr(
            *by,
            "churners / size AS level",
            "explode(array_distinct(array(low, high))) AS knot"
        )
        .groupBy(*by)
        .agg(F.expr("sort_array(collect_list((knot, level))) AS points"))
        .filter("size(points) > 0")
        .selectExpr(*by, "points.knot AS knots", "points.level AS levels")
    )


def apply_isotonic_calibration(rows: DataFrame, max_knots: int) -> DataFrame:
    """Replace ``knots`` and ``levels`` with ``calibrated``, linearly interpolated between knots and clamped outside."""
    interpolated_df = with_search_position(
        rows, "score", F.col("knots"), max_knots, "_passed"
    ).selectExpr(
        "*",
        "greatest(_passed - 1, 0) AS _left",
        "least(_passed, size(knots) - 1) AS _right",
        "coalesce(try_divide(score - knots[_left], knots[_right] - knots[_left]), 0D) AS _along",
        "least(levels[_left] + _along * (levels[_right] - levels[_left]), levels[_right]) AS calibrated",
    )
    return interpolated_df.select(*rows.drop("knots", "levels").columns, "calibrated")


def apply_isotonic(
    rows: DataFrame, curves: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Append a ``calibrated`` column. Rows whose group has no fitted curve are dropped."""
    max_knots, total_knots = curves.selectExpr(
        "coalesce(max(size(knots)), 0)", "coalesce(sum(size(knots)), 0)"
    ).first()
    return apply_isotonic_calibration(
        join_group_values(rows, curves, by, size=total_knots), max_knots
    )
