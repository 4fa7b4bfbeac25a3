"""Test metrics, calibration and estimates against hand-computed values, reference solvers and exact results."""

import numpy as np
import pytest

from holdfast.models.isotonic import apply_isotonic, fit_isotonic
from holdfast.models.sigmoid import apply_sigmoid, fit_sigmoid
from holdfast.operators.metrics import approx_ranking_metrics, evaluate
from holdfast.plans import evaluation, risk, tracking
from holdfast.plans.inputs import MODEL, load_holdout_scores
from holdfast.plans.inputs_sql import ISSUED_SCORES, SCORED
from tests.builders import collect_by_key, make_df, make_scored_df
from tests.sql_comparison import run_sql


def make_edge_case_model_scores():
    rng = np.random.default_rng(5)
    scores = rng.random(1_500)
    labels = rng.random(1_500) < scores**2
    return {
        "smooth": (scores, labels),
        "coarse": (scores.round(1), labels),
        "crowded": (0.3 + scores * 1e-7, labels),
        "backwards": (1 - scores, labels),
        "separable": (scores, scores > 0.6),
        "constant": (np.full(40, 0.25), labels[:40]),
        "stayers": (scores[:40], np.zeros(40)),
        "single": (scores[:1], [1]),
    }


def pool_adjacent_violators(scores, labels):
    unique_scores, blocks = np.unique(scores), []
    for score in unique_scores:
        score_labels = np.asarray(labels)[scores == score]
        blocks.append(np.array([score_labels.sum(), len(score_labels), 1]))
        while (
            len(blocks) > 1
            and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]
        ):
            blocks.append(blocks.pop() + blocks.pop())
    return unique_scores, np.repeat(
        [block[0] / block[1] for block in blocks], [int(block[2]) for block in blocks]
    )


def test_metrics_match_hand_computed_values(spark):
    row = evaluate(
        make_scored_df(spark, model=([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1]))
    ).first()
    assert (row.tp, row.fp, row.fn, row.tn, row.roc_auc) == (1, 0, 1, 2, 0.75)
    assert (row.pr_auc, row.f1, row.f1_macro) == pytest.approx(
        (5 / 6, 2 / 3, (2 / 3 + 4 / 5) / 2)
    )
    assert row.log_loss == pytest.approx(-np.log([0.9, 0.6, 0.35, 0.8]).mean())


def test_sigmoid_fit_has_zero_cross_entropy_gradient(spark):
    model_scores = make_edge_case_model_scores()
    scored_df = make_scored_df(spark, **model_scores)
    calibrated_pdf = apply_sigmoid(
        scored_df, fit_sigmoid(scored_df, MODEL), MODEL
    ).toPandas()
    assert set(calibrated_pdf.model_name) == set(model_scores)
    for _, group in calibrated_pdf.groupby("model_name"):
        churners = group.churned.sum()
        targets = np.where(
            group.churned == 1,
            (churners + 1) / (churners + 2),
            1 / (len(group) - churners + 2),
        )
        residuals = group.calibrated - targets
        scaled_scores = (group.score - group.score.min()) / (np.ptp(group.score) or 1)
        assert [residuals.mean(), (residuals * scaled_scores).mean()] == pytest.approx(
            [0, 0], abs=1e-8
        )


@pytest.mark.usefixtures("many_ranges")
def test_isotonic_fit_matches_sequential_pool_adjacent_violators(spark):
    model_scores = make_edge_case_model_scores()
    curves_df = fit_isotonic(make_scored_df(spark, **model_scores), MODEL)
    score_grid = np.r_[np.linspace(0, 1, 301), 0.3 + np.linspace(0, 1e-7, 50)]
    grid_df = make_scored_df(
        spark,
        **dict.fromkeys(
            [*model_scores, "unknown"], (score_grid, np.zeros(len(score_grid)))
        ),
    )
    calibrated_pdf = apply_isotonic(grid_df, curves_df, MODEL).toPandas()
    assert len(calibrated_pdf) == len(model_scores) * len(score_grid)
    for name, group in calibrated_pdf.groupby("model_name"):
        expected = np.interp(group.score, *pool_adjacent_violators(*model_scores[name]))
        np.testing.assert_allclose(group.calibrated, expected, atol=1e-9, err_msg=name)


@pytest.mark.parametrize(
    ("fit", "apply"), [(fit_sigmoid, apply_sigmoid), (fit_isotonic, apply_isotonic)]
)
def test_calibrates_single_model_without_grouping_columns(spark, fit, apply):
    scored_df = make_df(spark, [(0.4, 0), (0.4, 1)], "score double, churned int")
    assert [
        row.calibrated for row in apply(scored_df, fit(scored_df)).collect()
    ] == pytest.approx([0.5, 0.5])


@pytest.mark.parametrize(
    "query", [evaluation.calibrate_sigmoid, evaluation.calibrate_isotonic]
)
def test_calibrates_distinct_test_scores_for_models_with_validation_data(
    spark, odd_dir, empty_dir, query
):
    test_rows = (
        load_holdout_scores(spark, odd_dir, "test")
        .where("model_name != 'churners'")
        .collect()
    )
    actual = query(spark, odd_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        {(row.model_name, row.customer_id, row.score) for row in test_rows}
    )
    assert all(0 <= row.calibrated <= 1 for row in actual)
    assert query(spark, empty_dir).isEmpty()


def test_calibration_comparison_matches_recomputed_brier_and_ece(spark, small_dir):
    metrics_by_model = collect_by_key(
        evaluation.calibration_comparison(spark, small_dir), "model_name"
    )
    test_pdf = (
        load_holdout_scores(spark, small_dir, "test")
        .toPandas()
        .merge(evaluation.calibrate_sigmoid(spark, small_dir).toPandas())
    )
    assert set(metrics_by_model) == set(test_pdf.model_name)
    for name, group in test_pdf.groupby("model_name"):
        for stage, scores in (("before", group.score), ("after", group.calibrated)):
            errors = group.churned - scores
            ece = errors.groupby(
                np.searchsorted(np.arange(1, 10) / 10, scores)
            ).sum().abs().sum() / len(group)
            assert metrics_by_model[name][f"brier_{stage}"] == pytest.approx(
                (errors**2).mean()
            )
            assert metrics_by_model[name][f"ece_{stage}"] == pytest.approx(ece)


def test_approx_ranking_metrics_are_within_tolerance_across_distributions(spark):
    scored_df = make_scored_df(spark, **make_edge_case_model_scores())
    exact_metrics = collect_by_key(evaluate(scored_df, MODEL), "model_name")
    estimates = approx_ranking_metrics(scored_df, MODEL, bins=2_000).collect()
    assert sorted(row.model_name for row in estimates) == sorted(exact_metrics)
    for row in estimates:
        expected = exact_metrics[row.model_name]
        assert (row.n_rows, row.churners) == (
            expected.n_rows,
            expected.tp + expected.fn,
        )
        assert row.roc_auc_estimate == pytest.approx(expected.roc_auc, abs=0.001)
        assert row.pr_auc_estimate == pytest.approx(expected.pr_auc, abs=0.005)


def test_approx_medians_are_within_rank_tolerance(spark, medium_dir):
    customers_pdf = run_sql(SCORED, medium_dir).to_pandas()
    estimates = risk.approx_segment_medians(spark, medium_dir).collect()
    assert len(estimates) == 12
    for row in estimates:
        values = customers_pdf.loc[
            customers_pdf.segment == row.segment, row.measure
        ].dropna()
        assert row.n_values == len(values)
        assert (
            max(
                (values < row.median_estimate).mean(),
                (values > row.median_estimate).mean(),
            )
            <= 0.501
        )


def test_approx_weekly_profile_is_within_tolerance(spark, medium_dir, odd_dir):
    for data_dir in (medium_dir, odd_dir):
        weekly_groups = dict(
            list(
                run_sql(ISSUED_SCORES, data_dir)
                .to_pandas()
                .groupby(["model_name", "week_start"])
            )
        )
        estimates = tracking.approx_weekly_score_profile(spark, data_dir).collect()
        assert len(estimates) == len(weekly_groups)
        for row in estimates:
            group = weekly_groups[row.model_name, row.week_start]
            assert row.n_scores == len(group)
            assert row.customers_estimate == pytest.approx(
                group.customer_id.nunique(), rel=0.05, abs=2
            )
            for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
                assert (group.score < estimate).mean() <= quantile + 0.01
                assert (group.score > estimate).mean() <= 1 - quantile + 0.01


def test_sigmoid_fit_scales_to_thousands_of_groups(spark):
    samples_expr = (
        "inline(array((0.1D, 0), (0.3D, 1), (0.6D, 0), (0.9D, 1))) AS (score, churned)"
    )
    curves_pdf = fit_sigmoid(
        spark.range(2_500).selectExpr("id", samples_expr), ["id"]
    ).toPandas()
    (ungrouped_curve,) = fit_sigmoid(spark.range(1).selectExpr(samples_expr)).collect()
    assert len(curves_pdf) == 2_500 and ungrouped_curve.slope > 0
    np.testing.assert_allclose(curves_pdf.slope, ungrouped_curve.slope)
