"""Streaming jobs converge to the batch result despite out-of-order data, duplicates and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from holdfast.plans import customers, customers_sql, updates, updates_sql
from holdfast.plans.catalog import QUERIES
from holdfast.schema import SCORE_LOG_SCHEMA
from holdfast.sources import folders
from holdfast.sources.tables import read_table, stream_files
from holdfast.streaming.feed import CustomerTable
from holdfast.streaming.ingest import ExportLoader
from holdfast.streaming.score_log import CriticalAlerts, CurrentRisk, WeeklySegments
from tests.builders import collect_by_key, make_df, make_score_log_record, write_parquet
from tests.sql_comparison import assert_same_rows, run_sql


def backdate(path):
    """Set a file's timestamps to 30 days ago to simulate a backfill or a timestamp-preserving copy."""
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


def corrupt_table_files(table_dir):
    """Corrupt a table's Parquet files so that any job that reads them fails."""
    files = list(table_dir.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not to be read")


def inject_failure_before_commit(monkeypatch, table_name):
    """Inject a failure after a table's data files are written but before its commit marker is created."""
    original_mark = folders.mark

    def failing_mark(spark, folder, marker):
        if f"/{table_name}/" in folder and marker == "_COMPLETE":
            raise InterruptedError("stopped for the test")
        return original_mark(spark, folder, marker)

    monkeypatch.setattr(folders, "mark", failing_mark)


@pytest.mark.parametrize(
    ("name", "source", "last_written", "statement"),
    [
        ("ingest_exports", "export_files", "lines", customers_sql.INGEST_EXPORTS),
        (
            "merge_subscriber_feed",
            "subscriber_feed",
            "customers",
            updates_sql.MERGE_SUBSCRIBER_FEED,
        ),
        (
            "stream_score_feed",
            "subscriber_feed",
            "scores",
            updates_sql.STREAM_SCORE_FEED,
        ),
        (
            "stream_current_risk",
            "score_log",
            "current_risk",
            updates_sql.STREAM_CURRENT_RISK,
        ),
        (
            "stream_weekly_segments",
            "score_log",
            "weekly",
            updates_sql.STREAM_WEEKLY_SEGMENTS,
        ),
        (
            "stream_critical_alerts",
            "score_log",
            "alerts",
            updates_sql.STREAM_CRITICAL_ALERTS,
        ),
    ],
    ids=lambda value: value if value in QUERIES else "",
)
def test_stream_matches_sql_with_late_data_duplicates_and_restarts(
    spark, odd_dir, tmp_path, name, source, last_written, statement
):
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    input_dir = data_dir / f"{source}.parquet"
    input_dir.mkdir(parents=True)
    for static_table in ("subscribers", "stored_trees"):
        pq.write_table(
            pq.read_table(f"{odd_dir}/{static_table}.parquet"),
            data_dir / f"{static_table}.parquet",
        )
    source_table = pq.read_table(f"{odd_dir}/{source}.parquet")
    arrival_order = random.Random(6).sample(
        range(source_table.num_rows), source_table.num_rows
    )

    pq.write_table(source_table.take(arrival_order[0::3]), input_dir / "first.parquet")
    QUERIES[name](spark, str(data_dir), store_dir)
    pq.write_table(
        source_table.take(arrival_order[1::3] + arrival_order[0::6]),
        input_dir / "second.parquet",
    )
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="for the test"
    ):
        inject_failure_before_commit(monkeypatch, last_written)
        QUERIES[name](spark, str(data_dir), store_dir)
    pq.write_table(
        source_table.take(arrival_order[2::3] + arrival_order[1::6]),
        input_dir / "third.parquet",
    )
    backdate(input_dir / "third.parquet")
    assert_same_rows(
        QUERIES[name](spark, str(data_dir), store_dir).toArrow(),
        run_sql(statement, odd_dir),
    )


def test_late_scores_retract_update_and_restore_alerts(spark, tmp_path):
    job = CriticalAlerts(spark, str(tmp_path))

    def process_batch(*scores):
        job.process(
            make_df(
                spark,
                [
                    make_score_log_record(hour, "c", score, hour)
                    for hour, score in scores
                ],
                SCORE_LOG_SCHEMA,
            )
        )
        return {row.score_id: row.previous_score for row in job.result().collect()}

    assert process_batch((1, 0.1), (9, 0.9)) == {9: 0.1}
    assert process_batch((5, 0.8)) == {5: 0.1}
    assert process_batch((7, 0.3), (3, 0.2)) == {5: 0.2, 9: 0.3}


@pytest.mark.parametrize(
    ("kind", "history"),
    [
        (CurrentRisk, "current_risk/version=1"),
        (CriticalAlerts, "scores/version=1"),
        (WeeklySegments, "ledger/version=1/shelf=2025-01-06"),
    ],
)
def test_micro_batch_does_not_read_unrelated_history(spark, tmp_path, kind, history):
    job = kind(spark, str(tmp_path))
    job.process(
        make_df(
            spark,
            [
                make_score_log_record(1, "c", 0.3, 0),
                make_score_log_record(2, "c", 0.1, 1),
            ],
            SCORE_LOG_SCHEMA,
        )
    )
    corrupt_table_files(tmp_path / history)
    late_record = make_score_log_record(4, None, 0.1, 2, delay=2_000)
    job.process(
        make_df(
            spark,
            [make_score_log_record(3, "c", 0.9, 2_000), late_record],
            SCORE_LOG_SCHEMA,
        )
    )
    if kind is CriticalAlerts:
        assert [
            (row.score_id, row.previous_score) for row in job.result().collect()
        ] == [(3, 0.1)]
    if kind is WeeklySegments:
        assert job.result().filter("segment = 'Safe'").select(
            "n_scores", "n_late"
        ).collect() == [(2, 1)]


def test_stream_leaves_no_files_in_session_checkpoint_dir(spark, odd_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = {path for path in checkpoint_dir.rglob("*") if path.is_file()}
    updates.stream_critical_alerts(spark, odd_dir, str(tmp_path))
    assert {
        path for path in checkpoint_dir.rglob("*") if path.is_file()
    } <= files_before


def test_loads_backdated_file_with_uppercase_extension(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    loader = ExportLoader(spark, str(tmp_path / "store"))
    input_dir.mkdir()
    (input_dir / "first.csv").write_text("customer_id\na\n")
    loader.load_folder(str(input_dir))
    (input_dir / "second.CSV").write_text("customer_id\nb\n")
    backdate(input_dir / "second.CSV")
    loader.load_folder(str(input_dir))
    assert collect_by_key(loader.records()).keys() == {"a", "b"}


def test_running_query_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = CurrentRisk(spark, str(tmp_path / "store"))
    write_parquet(
        input_dir / "first.parquet",
        [make_score_log_record(1, "c", 0.1, 1)],
        SCORE_LOG_SCHEMA,
    )
    query = job.start(
        stream_files(spark, str(input_dir), SCORE_LOG_SCHEMA), every="1 second"
    )
    try:
        query.processAllAvailable()
        make_df(
            spark, [make_score_log_record(2, "c", 0.9, 2)], SCORE_LOG_SCHEMA
        ).write.parquet(str(input_dir), mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.segment for row in job.result().collect()] == ["Critical"]


def test_records_with_null_id_are_quarantined_once(spark, odd_dir, tmp_path):
    job = CustomerTable(spark, str(tmp_path))
    feed_df = spark.read.parquet(f"{odd_dir}/subscriber_feed.parquet")
    job.process(feed_df)
    first_result = job.result().toArrow()
    job.process(feed_df)
    assert_same_rows(job.result().toArrow(), first_result)
    null_id_records = run_sql(
        "SELECT DISTINCT * FROM subscriber_feed WHERE customer_id IS NULL", odd_dir
    )
    assert_same_rows(job.quarantine.read().toArrow(), null_id_records)


def test_folder_ingestion_matches_table_ingestion_when_files_span_partitions(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "inbox" / "branch"
    store_dir = str(tmp_path / "store")
    input_dir.mkdir(parents=True)
    for export in pq.read_table(f"{odd_dir}/export_files.parquet").to_pylist():
        (input_dir / export["file_name"]).write_bytes((export["body"] or "").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        for _ in range(2):
            records_df = customers.ingest_exports(
                spark, odd_dir, store_dir, csv_folder=str(input_dir.parent)
            )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected_accepted = run_sql(customers_sql.INGEST_EXPORTS, odd_dir).drop(["file_id"])
    assert_same_rows(records_df.drop("file_id").toArrow(), expected_accepted)
    expected_rejected = run_sql(customers_sql.REJECTED_EXPORT_LINES, odd_dir).drop(
        ["file_id", "file_name"]
    )
    assert set(expected_rejected["reason"].to_pylist()) == {
        "unclosed_quote",
        "wrong_field_count",
        "no_customer_id",
    }
    assert_same_rows(
        ExportLoader(spark, store_dir)
        .quarantine()
        .drop("file_id", "file_name")
        .toArrow(),
        expected_rejected,
    )


def test_load_folder_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ExportLoader(spark, str(tmp_path)).load_folder(str(tmp_path / "absent"))
