"""Range-partitioned operators match a global sort, including on skewed keys and values."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.operators import joins
from holdfast.operators.ordering import (
    describe,
    latest_per_key,
    running_counts,
    with_previous_non_null,
    with_lag,
    with_row_number,
    with_running_totals,
)
from tests.builders import make_df

pytestmark = pytest.mark.usefixtures("many_ranges")

_rng = random.Random(3)
ROWS = [
    (
        row_id,
        _rng.choice(["hot"] * 6 + ["b", "c", None]),
        _rng.choice([0.5, _rng.random(), -_rng.random()]),
    )
    for row_id in range(900)
]


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, "id int, key string, value double").repartition(5)


def test_row_numbers_follow_sort_order_across_partitions(rows):
    numbered_df = with_row_number(rows, [F.desc("value"), "id"], "place")
    expected = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert {row.id: row.place for row in numbered_df.collect()} == {
        row[0]: n for n, row in enumerate(expected, start=1)
    }
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(ROWS) / 3
    )


def test_running_counts_accumulate_across_partitions(rows):
    actual = running_counts(
        rows, ["key"], "value", {"n": F.count("*")}, descending=True
    ).collect()
    assert len(actual) == len({row[1:] for row in ROWS})
    for row in actual:
        values = [value for _, key, value in ROWS if key == row.key]
        assert (row.n, row.running_n, row.total_n) == (
            values.count(row.value),
            sum(value >= row.value for value in values),
            len(values),
        )


def test_medians_are_exact(spark):
    groups = {"one": [3.0], "even": [1.0, 2.0, 4.0, 9.0], "tied": [1.0, 5.0, 5.0, 7.0]}
    groups["halves"] = [0.0] * 50 + [1.0] * 50
    groups["many"] = [value for _, _, value in ROWS if value != 0.5]
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    actual = describe(
        make_df(spark, [*records, ("nulls", None)], "key string, value double"),
        ["key"],
        "value",
    ).collect()
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert {row.key: row.median for row in actual} == expected


def test_running_totals_accumulate_across_partitions(rows):
    actual = with_running_totals(
        rows, ["id"], so_far=F.col("id"), place=F.lit(1)
    ).collect()
    assert {(row.id, row.so_far, row.place) for row in actual} == {
        (n, n * (n + 1) // 2, n + 1) for n in range(900)
    }


def test_previous_non_null_propagates_across_all_null_partitions(rows):
    last_by_key, expected = {}, {}
    for row_id, key, value in ROWS:
        expected[row_id] = last_by_key.get(key)
        last_by_key |= {key: value} if row_id < 30 else {}
    sparse_df = rows.withColumn("value", F.when(F.col("id") < 30, F.col("value")))
    assert (
        dict(
            with_previous_non_null(sparse_df, "key", ["id"], known="value")
            .select("id", "known")
            .collect()
        )
        == expected
    )


def test_lag_crosses_partition_boundaries_but_not_keys(rows):
    last_by_key, expected = {}, {}
    for row_id, key, value in ROWS:
        expected[row_id], last_by_key[key] = last_by_key.get(key), value
    actual = with_lag(rows, "key", ["id"], "value", "previous").collect()
    assert sorted((row.id, row.previous) for row in actual) == list(expected.items())


def test_latest_per_key_preserves_all_columns(rows):
    latest_rows = {row[1]: row for row in ROWS}
    assert set(map(tuple, latest_per_key(rows, ["key"], ["id"]).collect())) == set(
        latest_rows.values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("b", 2), ("absent", 3), (None, 4)], "key string, label int"
    )
    joined_df = joins.salted_join(rows, lookup_df, "key", "id", how)
    assert Counter(joined_df.collect()) == Counter(
        rows.join(lookup_df, "key", how).collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    lookup_df = make_df(spark, [("hot", 1)], "key string, label int").hint("merge")
    partition_counts = (
        joins.salted_join(rows, lookup_df, "key", "id")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_counts) > 1


def test_lookup_table_over_broadcast_limit_joins_without_broadcast_hint(
    rows, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    joined_df = joins.join_group_values(
        rows, rows.groupBy("key").agg(F.count("*").alias("size")), ["key"]
    )
    group_sizes = Counter(key for _, key, _ in ROWS)
    assert "broadcast" not in joined_df._jdf.queryExecution().analyzed().toString()
    assert sorted((row.id, row.size) for row in joined_df.collect()) == [
        (row_id, group_sizes[key]) for row_id, key, _ in ROWS
    ]
