"""Test Shapley values against brute-force enumeration, and permutation importance against its expected value."""

import itertools
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.explain import any_model_shapley
from holdfast.explain.any_model_shapley import shapley_values
from holdfast.explain.permutation import _with_donor_rows, permutation_importance
from holdfast.functions.scores import logistic
from holdfast.models.trees import Node
from holdfast.operators.rules import BASIC_CARD
from holdfast.plans import rules
from holdfast.plans.inputs import load_cleaned_subscribers, load_stored_model
from holdfast.runtime import ensure_checkpoint_dir
from tests.builders import collect_by_key, make_df, make_leaf_node

FEATURE_NAMES = ("a", "b", "c", "kind", "unused")
SCHEMA = "customer_id int, a double, b double, c int, kind string, unused int"


def make_random_rows(n_rows):
    choice = random.Random(2).choice
    values = (0.0, 1.0, 2.5, 4.0, -3.0, None)
    return [
        (
            n,
            choice(values),
            choice(values),
            choice((0, 1, 3)),
            choice(("x", "y", "", None)),
            n,
        )
        for n in range(n_rows)
    ]


def make_random_tree(rng, max_depth):
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        nodes.append(make_leaf_node(rng.uniform(-1, 1), rng.randint(1, 30)))
        if remaining_depth and (node_index == 0 or rng.random() < 0.85):
            feature = rng.choice(FEATURE_NAMES[:4])
            yes_child = build_subtree(remaining_depth - 1)
            no_child = build_subtree(remaining_depth - 1)
            split = (
                (None, rng.choice(["x", "", "z"]))
                if feature == "kind"
                else (rng.randint(-8, 9) / 2, None)
            )
            nodes[node_index] = Node(
                feature,
                *split,
                yes_child,
                no_child,
                None,
                nodes[yes_child].cover + nodes[no_child].cover,
            )
        return node_index

    build_subtree(max_depth)
    return nodes


def expected_value(nodes, coalition, node_index=0):
    node = nodes[node_index]
    if node.feature is None:
        return node.leaf_value
    if node.feature not in coalition:
        children = (node.yes_child, node.no_child)
        return (
            sum(
                nodes[child].cover * expected_value(nodes, coalition, child)
                for child in children
            )
            / node.cover
        )
    value = coalition[node.feature]
    matches_split = value is not None and (
        value < node.threshold if node.category is None else value == node.category
    )
    return expected_value(
        nodes, coalition, node.yes_child if matches_split else node.no_child
    )


def brute_force_shapley_values(features, value_fn):
    """Return each feature's mean marginal contribution over all feature permutations."""
    coalitions = (
        frozenset(names)
        for size in range(len(features) + 1)
        for names in itertools.combinations(features, size)
    )
    coalition_values = {
        names: value_fn({name: features[name] for name in names})
        for names in coalitions
    }
    contributions = dict.fromkeys(features, 0.0)
    for order in itertools.permutations(features):
        for i, name in enumerate(order):
            contributions[name] += (
                coalition_values[frozenset(order[: i + 1])]
                - coalition_values[frozenset(order[:i])]
            )
    return [
        contribution / math.factorial(len(features))
        for contribution in contributions.values()
    ]


def test_missing_input_column_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="gender"):
        load_stored_model(spark, odd_dir)(
            load_cleaned_subscribers(spark, odd_dir).drop("gender")
        )


def test_model_agnostic_shapley_values_match_brute_force(spark):
    def scorer(df):
        return df.withColumn(
            "score",
            F.expr("tanh(coalesce(a, 9) * coalesce(b, 0) * c + if(kind = 'x', c, -1))"),
        )

    def score_record(a, b, c, kind, unused):
        return math.tanh(
            (9 if a is None else a) * (b or 0) * c + (c if kind == "x" else -1)
        )

    records = [dict(zip(FEATURE_NAMES, row[1:])) for row in make_random_rows(30)]

    def evaluate_coalition(coalition):
        return np.mean(
            [score_record(**background | coalition) for background in records[:10]]
        )

    explanations = shapley_values(
        make_df(spark, make_random_rows(30), SCHEMA),
        scorer,
        FEATURE_NAMES,
        background_size=10,
    ).collect()
    assert len(explanations) == 30
    for row in explanations:
        assert row.phi == pytest.approx(
            brute_force_shapley_values(records[row.customer_id], evaluate_coalition),
            abs=1e-12,
        )
        assert row.base_value == pytest.approx(evaluate_coalition({}))


def test_exact_shapley_does_not_checkpoint_customer_coalition_pairs(spark):
    names = [f"x{n}" for n in range(8)]
    matrix = np.random.default_rng(5).normal(size=(400, 8))
    schema = ", ".join(["customer_id int", *(f"{name} double" for name in names)])
    features_df = make_df(
        spark, [(n, *row) for n, row in enumerate(matrix.tolist())], schema
    )
    checkpoint_dir = Path(ensure_checkpoint_dir(spark))
    feature_sum = F.expr(" + ".join(names))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    explanations_df = shapley_values(
        features_df,
        lambda df: df.withColumn("score", feature_sum),
        names,
        background_size=4,
    )
    phi = [row.phi for row in sorted(explanations_df.collect())]
    np.testing.assert_allclose(phi, matrix - matrix[:4].mean(axis=0), atol=1e-12)
    assert (
        sum(
            file.stat().st_size
            for file in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        < 10 * matrix.nbytes
    )


def test_sampled_shapley_values_approximate_exact_values(spark, odd_dir, monkeypatch):
    customers_df = load_cleaned_subscribers(spark, odd_dir).where("tenure IS NOT NULL")

    def explain():
        return np.array(
            [
                row.phi
                for row in sorted(
                    shapley_values(
                        customers_df, BASIC_CARD, BASIC_CARD.inputs
                    ).collect()
                )
            ]
        )

    exact = explain()
    monkeypatch.setattr(any_model_shapley, "EXACT_FEATURES", 0)
    sampled = explain()
    np.testing.assert_allclose(sampled, exact, atol=0.005)
    np.testing.assert_allclose(sampled.sum(axis=1), exact.sum(axis=1), atol=1e-12)


def test_shapley_values_are_within_tolerance_for_twelve_feature_nonlinear_model(spark):
    names = [f"x{n}" for n in range(12)]
    matrix = np.random.default_rng(0).normal(scale=0.8, size=(110, 12))
    terms = [(0, 1, 2), (3, 4), (5, 6, 7, 8), (9,), (10, 11, 0)]
    margin = " + ".join(" * ".join(names[n] for n in term) for term in terms)
    schema = ", ".join(["customer_id int", *(f"{name} double" for name in names)])
    features_df = make_df(
        spark, [(n, *row) for n, row in enumerate(matrix.tolist())], schema
    )
    explanations = collect_by_key(
        shapley_values(
            features_df,
            lambda df: df.withColumn("score", logistic(F.expr(margin))),
            names,
        )
    )

    masks = np.arange(2**12)
    in_coalition = masks[:, None] >> np.arange(12) & 1
    weights = np.array(
        [1 / (12 * math.comb(11, min(size, 11))) for size in in_coalition.sum(axis=1)]
    )
    for customer_id in range(0, 110, 3):
        masked_inputs = np.where(
            in_coalition[:, None], matrix[customer_id], matrix[:100]
        )
        coalition_values = (
            1
            / (
                1
                + np.exp(-sum(masked_inputs[..., term].prod(axis=2) for term in terms))
            )
        ).mean(axis=1)
        exact = [
            (weights * (coalition_values[masks | 1 << bit] - coalition_values)).sum()
            for bit in range(12)
        ]
        row = explanations[customer_id]
        assert row.phi == pytest.approx(exact, abs=0.005) and 0 < row.error <= 0.005
        assert sum(row.phi) == pytest.approx(row.score - row.base_value, abs=1e-9)


def test_each_repeat_is_a_permutation_of_all_rows(spark):
    pairs = _with_donor_rows(
        make_df(spark, make_random_rows(700), SCHEMA), 700, 3, 1, "customer_id"
    ).collect()
    assert sorted(pair.own.customer_id for pair in pairs) == list(range(700))
    for repeat in range(3):
        assert sorted(pair.donors[repeat].customer_id for pair in pairs) == list(
            range(700)
        )


def test_permutation_importance_approximates_expected_value_and_is_deterministic(spark):
    def scorer(df):
        return df.withColumn("score", F.expr("if(a > 1 OR kind = 'x', 0.9D, 0.1D)"))

    n_rows = 2_000
    label = F.expr("if(a > 1 OR (kind = 'x' AND c > 0), 1, 0)")
    labeled_df = make_df(spark, make_random_rows(n_rows), SCHEMA).withColumn(
        "churn", label
    )
    pdf = labeled_df.toPandas()
    is_high_a = (pdf.a > 1).to_numpy()
    is_kind_x = (pdf.kind == "x").to_numpy()
    churn = pdf.churn.to_numpy()
    baseline = np.mean((is_high_a | is_kind_x) == churn)
    actual = collect_by_key(
        permutation_importance(labeled_df, scorer, FEATURE_NAMES), "feature"
    )
    for name, fixed, permuted in (
        ("a", is_kind_x, is_high_a),
        ("kind", is_high_a, is_kind_x),
    ):
        expected = baseline - np.mean((fixed[:, None] | permuted) == churn[:, None])
        assert actual[name].importance == pytest.approx(expected, abs=n_rows**-0.5)
        assert 0 < actual[name].importance_std < 2 * n_rows**-0.5
    assert tuple(actual["unused"]) == ("unused", pytest.approx(baseline), 0.0, 0.0)
    assert (
        collect_by_key(
            permutation_importance(labeled_df.repartition(7), scorer, FEATURE_NAMES),
            "feature",
        )
        == actual
    )
