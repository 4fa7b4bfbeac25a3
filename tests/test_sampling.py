from collections import Counter

import pytest

from holdfast.operators import sampling
from holdfast.operators.rebalancing import mark_undersample
from holdfast.operators.sampling import (
    SplitShares,
    sample_rows,
    stratified_folds,
    stratified_split,
)
from holdfast.plans import preparation
from holdfast.sources.tables import read_subscribers


def make_labelled_df(spark, num_rows, num_churners, partitions=3):
    return spark.range(num_rows, numPartitions=partitions).selectExpr(
        "format_string('c%06d', id) AS customer_id",
        f"int(id < {num_churners}) AS churn",
        "id",
    )


@pytest.mark.parametrize(
    ("size", "churners", "expected"),
    [
        (7_043, 1_869, [(4_930, 1_308), (1_056, 280), (1_057, 281)]),
        (100, 20, [(70, 14), (15, 3), (15, 3)]),
        (90, 45, [(62, 31), (14, 7), (14, 7)]),
        (10, 0, [(7, 0), (1, 0), (2, 0)]),
        (2, 1, [(1, 1), (0, 0), (1, 0)]),
        (1, 1, [(0, 0), (0, 0), (1, 1)]),
        (0, 0, [(0, 0), (0, 0), (0, 0)]),
    ],
)
def test_split_sizes_are_exact(spark, size, churners, expected):
    rows = stratified_split(make_labelled_df(spark, size, churners)).collect()
    labels = [
        [row.churn for row in rows if row.split_name == name]
        for name in ("train", "val", "test")
    ]
    assert [(len(split), sum(split)) for split in labels] == expected


def test_split_depends_on_seed_but_not_on_partitioning_or_bucket_size(
    spark, monkeypatch
):
    df = make_labelled_df(spark, 6_000, 1_500)
    baseline = set(stratified_split(df).collect())
    assert set(stratified_split(df, seed=7).collect()) != baseline
    monkeypatch.setattr(sampling, "_SORTABLE_BUCKET", 1)
    assert set(stratified_split(df.repartition(7)).collect()) == baseline


def test_split_is_independent_of_id_order(spark):
    train_df = stratified_split(make_labelled_df(spark, 6_000, 0)).filter(
        "split_name = 'train'"
    )
    assert train_df.selectExpr("avg(id)").first()[0] == pytest.approx(3_000, abs=60)


@pytest.mark.parametrize("shares", [(0.7, 0.2, 0.2), (1.2, -0.1, -0.1)])
def test_shares_must_sum_to_one(shares):
    with pytest.raises(ValueError, match="sum to 1"):
        SplitShares(*shares)


def test_split_with_custom_shares(spark):
    rows = stratified_split(
        make_labelled_df(spark, 100, 50), SplitShares(0.8, 0.0, 0.2)
    ).collect()
    assert Counter(row.split_name for row in rows) == {"train": 80, "test": 20}


def test_split_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        stratified_split(
            make_labelled_df(spark, 9, 3).selectExpr(
                "customer_id", "int(id % 3) AS churn"
            )
        )


def test_folds_are_balanced_within_each_class(spark):
    counts = Counter(
        (row.churn, row.fold)
        for row in stratified_folds(make_labelled_df(spark, 103, 28), 5).collect()
    )
    assert sorted(counts[1, fold] for fold in range(5)) == [5, 5, 6, 6, 6]
    assert [counts[0, fold] for fold in range(5)] == [15] * 5


@pytest.mark.parametrize(("churners", "kept"), [(30, 30), (85, 15), (50, 50), (0, 0)])
def test_undersampling_balances_classes(spark, churners, kept):
    counts = Counter(
        row.churn
        for row in mark_undersample(make_labelled_df(spark, 100, churners))
        .filter("kept")
        .collect()
    )
    assert (counts[0], counts[1]) == (kept, kept)


def test_sample_has_exact_size_and_is_deterministic(spark):
    sample = sample_rows(make_labelled_df(spark, 2_000, 500), 500).collect()
    assert sorted(row.draw_no for row in sample) == list(range(1, 501))
    assert len({row.customer_id for row in sample}) == 500
    assert sum(row.churn for row in sample) == pytest.approx(125, abs=30)
    assert set(
        sample_rows(make_labelled_df(spark, 2_000, 500, partitions=8), 500).collect()
    ) == set(sample)
    assert sample_rows(make_labelled_df(spark, 7, 2), 500).count() == 7


def test_row_sample_returns_500_unmodified_customer_records(spark, medium_dir):
    sample_df = preparation.row_sample(spark, medium_dir)
    assert sorted(row.draw_no for row in sample_df.collect()) == list(range(1, 501))
    assert (
        sample_df.drop("draw_no")
        .exceptAll(read_subscribers(spark, medium_dir))
        .isEmpty()
    )
