"""Check nearest-neighbour search and oversampling against a brute-force reference."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from holdfast.operators.rebalancing import minority_neighbours, rebalance, smote
from holdfast.plans import preparation
from tests.builders import POINT_SCHEMA, collect_by_key, make_df, points


def pairwise_distances(matrix):
    distances = np.array([np.linalg.norm(matrix - row, axis=1) for row in matrix])
    np.fill_diagonal(distances, np.inf)
    return distances


def group_neighbours_by_point(neighbours_df):
    neighbours_by_point = {}
    for row in sorted(neighbours_df.collect(), key=lambda row: row.neighbour_no):
        neighbours_by_point.setdefault(int(row.row_id[1:]), []).append(
            (int(row.neighbour_id[1:]), row.distance)
        )
    return neighbours_by_point


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([1, 1, 1, 0, 0, 0], 6), ([1, 1, 1, 0, 0], 2), ([1, 0, 0], 0), ([0], 0)],
)
def test_neighbour_count_is_limited_by_minority_class_size(spark, labels, expected):
    assert (
        minority_neighbours(points(spark, np.eye(len(labels)), labels)).count()
        == expected
    )


@pytest.mark.parametrize("labels", [[1, 0, 0, 0], [1, 1, 0, 0], [0, 0], []])
def test_smote_adds_no_rows_with_balanced_classes_or_under_two_minority_rows(
    spark, labels
):
    assert smote(points(spark, np.eye(len(labels)), labels)).count() == len(labels)


def test_smote_avoids_id_collisions_and_is_deterministic(spark):
    rows = [(f"synthetic-{n}", int(n > 1), [float(n)]) for n in range(30)]
    first_run = smote(make_df(spark, rows, POINT_SCHEMA)).collect()
    assert len({row.row_id for row in first_run}) == 56
    assert Counter(row.churn for row in first_run) == {0: 28, 1: 28}
    assert sorted(
        smote(make_df(spark, rows[::-1], POINT_SCHEMA).repartition(3)).collect()
    ) == sorted(first_run)


def test_smote_tomek_matches_brute_force_on_sample_data(spark, small_dir, tmp_path):
    rows = collect_by_key(
        preparation.smote_tomek_resample(spark, small_dir, str(tmp_path)), "row_id"
    )
    counts = Counter((row.churn, row.synthetic) for row in rows.values())
    assert counts[0, False] == counts[1, False] + counts[1, True]

    minority_features = np.array(
        [row.features for row in rows.values() if row.churn == 1 and not row.synthetic]
    )
    synthetic_rows = [row for row in rows.values() if row.synthetic]
    for row in synthetic_rows:
        parent = rows[row.parent_id]
        neighbour = rows[row.neighbour_id]
        start = np.array(parent.features)
        end = np.array(neighbour.features)
        assert parent != neighbour and (
            parent.churn,
            neighbour.churn,
            neighbour.synthetic,
        ) == (1, 1, False)
        np.testing.assert_allclose(row.features, start + row.fraction * (end - start))
        assert (
            np.linalg.norm(end - start)
            <= np.sort(np.linalg.norm(minority_features - start, axis=1))[5] + 1e-9
        )
    assert np.mean([row.fraction for row in synthetic_rows]) == pytest.approx(
        0.5, abs=0.07
    )

    ids = sorted(rows)
    nearest = dict(
        zip(
            ids,
            np.take(
                ids,
                pairwise_distances(np.array([rows[i].features for i in ids])).argmin(
                    axis=1
                ),
            ),
        )
    )
    tomek_links = {
        i: j
        for i, j in nearest.items()
        if nearest[j] == i and rows[i].churn != rows[j].churn
    }
    assert (
        tomek_links
        and {i: row.partner_id for i, row in rows.items() if row.dropped} == tomek_links
    )

    resampled_counts = json.loads(
        (tmp_path / "version=1" / "class_counts.json").read_text()
    )["after"]
    assert (
        resampled_counts["stayers"]
        == resampled_counts["churners"]
        == (len(rows) - len(tomek_links)) / 2
    )


def test_undersampling_writes_selected_customers_with_all_columns(
    spark, odd_dir, tmp_path
):
    sampled_df = preparation.undersample_majority(spark, odd_dir, str(tmp_path)).filter(
        "kept"
    )
    written_df = spark.read.parquet(str(tmp_path / "version=1" / "training_set"))
    assert len(written_df.columns) == 21
    assert collect_by_key(written_df).keys() == collect_by_key(sampled_df).keys()


def test_rebalance_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="Unknown strategy"):
        rebalance(make_df(spark, [], POINT_SCHEMA), "guesswork")
