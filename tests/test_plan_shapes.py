"""Tests for physical plan properties that matter at scale but go unnoticed on small inputs."""

import re

import pytest

from holdfast.operators import features, monitoring
from holdfast.operators.cleaning import clean
from holdfast.operators.encoding import Preprocessing, feature_array
from holdfast.operators.rules import FULL_CARD
from holdfast.plans.catalog import QUERIES
from holdfast.plans.customers_sql import INGEST_EXPORTS
from holdfast.plans.inputs import load_cleaned_subscribers
from holdfast.plans.tracking_sql import MONTHLY_PERFORMANCE_CHECK
from holdfast.schema import SUBSCRIBER_SCHEMA
from holdfast.sources import exports
from holdfast.sources.tables import read_subscribers, stream_files, table_path
from tests.sql_comparison import assert_same_rows, run_sql

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def explain(capsys):
    def get_query_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan


@pytest.mark.parametrize(
    "name",
    ["feature_matrix", "stratified_split", "what_if_scenarios", "best_intervention"],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, small_dir, explain, name
):
    assert not re.search("Exchange|Python", explain(QUERIES[name](spark, small_dir)))


@pytest.mark.parametrize(
    "name",
    [
        "risk_ranking",
        "roc_curve",
        "category_codes",
        "custom_risk_segments",
        "threshold_by_cost_plan",
    ],
)
def test_sort_and_grid_queries_avoid_single_partition_and_cross_joins(
    spark, small_dir, explain, name
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian", explain(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize("name", ["intervention_mix_by_segment"])
def test_plan_has_single_python_eval_node(spark, small_dir, explain, name):
    assert explain(QUERIES[name](spark, small_dir), "simple").count("EvalPython") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan = explain(QUERIES["cohort_kpis"](spark, small_dir))
    assert "struct<customer_id:string,tenure:int,contract:string>" in plan
    assert "LessThanOrEqual(tenure,72)" in plan and "LessThanOrEqual(score,1.0)" in plan


def test_widest_projections_stay_under_jit_method_size_limit(spark, small_dir, explain):
    raw_df = read_subscribers(spark, small_dir)
    encoded_df = (
        Preprocessing.fit(raw_df)
        .encode(raw_df)
        .select("customer_id", "churn", feature_array())
    )
    for df in (encoded_df, QUERIES["best_intervention"](spark, small_dir)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < COMPILED_METHOD_BYTES


def test_streaming_cleaning_encoding_and_rule_scoring_match_batch(
    spark, odd_dir, tmp_path
):
    raw_df = read_subscribers(spark, odd_dir)
    preprocessor = Preprocessing.fit(raw_df)
    stream_df = preprocessor.encode(
        FULL_CARD(
            clean(
                stream_files(
                    spark, table_path(odd_dir, "subscribers"), SUBSCRIBER_SCHEMA
                )
            )
        )
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).toArrow(),
        preprocessor.encode(FULL_CARD(raw_df)).toArrow(),
    )


def test_median_charge_is_unchanged_on_high_cardinality_path(
    spark, small_dir, monkeypatch
):
    customers_df = load_cleaned_subscribers(spark, small_dir)
    expected = features.median_monthly_charge(customers_df)
    monkeypatch.setattr(features, "_PRICES_PER_TASK", 5)
    assert features.median_monthly_charge(customers_df) == expected


def test_monthly_check_partition_count_scales_with_row_count(
    spark, small_dir, explain, monkeypatch
):
    monkeypatch.setattr(monitoring, "_ROWS_PER_TASK", 100)
    row_count = sum(
        spark.read.parquet(table_path(small_dir, name)).count()
        for name in ("score_log", "subscribers")
    )
    checks_df = QUERIES["monthly_performance_check"](spark, small_dir)
    exchanges = re.findall(
        r"hashpartitioning\(customer_id#[^)]*, (\d+)\), (\w+)", explain(checks_df)
    )
    assert [
        int(count) for count, origin in exchanges if origin == "REPARTITION_BY_NUM"
    ] == [-(-row_count // 100)] * 2
    assert_same_rows(checks_df.toArrow(), run_sql(MONTHLY_PERFORMANCE_CHECK, small_dir))


def test_large_export_file_ingestion_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(exports, "_LARGE_BODY_BYTES", 100)
    assert_same_rows(
        QUERIES["ingest_exports"](spark, odd_dir).toArrow(),
        run_sql(INGEST_EXPORTS, odd_dir),
    )
