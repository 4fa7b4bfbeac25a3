import csv
import itertools
from contextvars import copy_context
from types import SimpleNamespace

import pytest

from holdfast.jobs.preparation import prepare_splits
from holdfast.operators.features import engineer_features
from holdfast.operators.sampling import stratified_split
from holdfast.plans.inputs import load_cleaned_subscribers
from holdfast.runtime import (
    collect_bounded,
    truncate_lineage,
    materialize_durable,
    new_scratch_path,
    temporary_results,
)
from holdfast.sources import stored_tables
from holdfast.sources.csv_files import read_customer_csv, read_splits
from holdfast.sources.exports import explode_export_lines, parse_lines
from holdfast.sources.folders import (
    exists,
    latest_version_folder,
    new_version,
    safe_subfolder,
    versions,
)
from holdfast.sources.stored_tables import AppendTable, KeyedTable
from holdfast.sources.tables import read_subscribers
from tests.builders import collect_by_key, make_df


def test_splits_round_trip_and_are_overwritten_on_rerun(spark, odd_dir, tmp_path):
    raw_df = read_subscribers(spark, odd_dir)
    output_dir = str(tmp_path)
    prepare_splits(raw_df.limit(10), output_dir)
    prepare_splits(raw_df, output_dir)
    expected_df = stratified_split(
        engineer_features(load_cleaned_subscribers(spark, odd_dir))
    )
    actual_df = read_splits(spark, output_dir)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_customer_csv_headers_are_normalised(spark, tmp_path):
    lines = [
        "customerID,StreamingTV,tenure,TotalCharges,Note",
        'a,Yes,3, ,"x,y"',
        "b,,?,4,",
    ]
    (tmp_path / "subscribers.csv").write_text("\n".join(lines))
    df = read_subscribers(spark, str(tmp_path))
    assert df.columns == [
        "customer_id",
        "streaming_tv",
        "tenure",
        "total_charges",
        "Note",
    ]
    assert list(map(tuple, df.collect())) == [
        ("a", "Yes", 3, " ", "x,y"),
        ("b", None, None, "4", None),
    ]
    with pytest.raises(FileNotFoundError):
        read_customer_csv(spark, str(tmp_path / "absent.csv"))


def test_export_line_parsing_matches_stdlib_csv(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    body = "\n".join(["customer_id,gender", *lines])
    files_df = make_df(
        spark, [(1, "all.csv", body)], "file_id bigint, file_name string, body string"
    )
    parsed = collect_by_key(parse_lines(explode_export_lines(files_df)), "line_no")
    for line_no, line in enumerate(lines, start=2):
        # With an unclosed quote, csv.reader reads the next line as part of the same record.
        fields, *remaining_records = csv.reader([line, "next"])
        row = parsed[line_no]
        if not remaining_records:
            assert row.reason == "unclosed_quote", line
        elif len(fields) != 2:
            assert row.reason == "wrong_field_count", line
        else:
            assert [row.customer_id or "", row.gender or ""] == fields, line


def test_uncommitted_version_is_ignored(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        latest_version_folder(spark, root)
    with new_version(spark, root) as first_version_dir:
        pass
    with pytest.raises(InterruptedError), new_version(spark, root):
        raise InterruptedError
    assert latest_version_folder(spark, root) == first_version_dir
    with new_version(spark, root):
        pass
    assert versions(spark, root) == [1, 3]


@pytest.mark.parametrize("name", ["../elsewhere", "a/b", "all*", "_hidden", ""])
def test_safe_subfolder_rejects_unsafe_names(name):
    with pytest.raises(ValueError, match="must begin"):
        safe_subfolder("store", name)


def test_upsert_and_compaction_keep_latest_row_per_key(spark, tmp_path):
    schema = "id int, clock int, note string"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], newer_by=["clock"])
    expected = {}
    assert table.read().collect() == []
    batches = [[(1, 5, "a"), (2, 1, "b"), (2, 2, None)], [(1, 4, "late"), (3, 1, "c")]]
    batches += [[(3, 2, "d")], [], [(1, 6, "e")]]
    for batch in batches + batches[:2]:
        table.upsert(make_df(spark, batch, schema))
        for row in batch:
            expected[row[0]] = max(
                expected.get(row[0], row), row, key=lambda candidate: candidate[1]
            )
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.values())
    table.compact()
    snapshot_df = spark.read.parquet(latest_version_folder(spark, str(tmp_path)))
    assert sorted(map(tuple, snapshot_df.collect())) == sorted(expected.values())


def test_small_appends_are_compacted_without_rewriting_large_first_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MERGE_AT", 3)
    table = AppendTable(spark, str(tmp_path), "id bigint, kind bigint", "kind")
    for start, stop in [(-50_000, 0), *((n, n + 1) for n in range(6))]:
        table.append(spark.range(start, stop).selectExpr("id", "pmod(id, 2) AS kind"))
    assert len(table.parts()) == 2 and min(table.parts()) == 1
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        50_006,
        50_006,
    )
    assert table.read([1]).count() == 25_003


def test_overlapping_temporary_results_scopes_restore_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    scopes = [(copy_context(), temporary_results(spark)) for _ in range(2)]
    for context, scope in scopes:
        context.run(scope.__enter__)
    values_after_exit = []
    for context, scope in scopes:
        context.run(scope.__exit__, None, None, None)
        values_after_exit.append(spark.conf.get(conf_key))
    assert values_after_exit == ["true", original_value]


def test_temporary_results_are_deleted_and_durable_results_are_retained(spark):
    with temporary_results(spark):
        temp_df = truncate_lineage(spark.range(3))
        durable_df = materialize_durable(temp_df.filter("id > 0"), "trial")
    assert durable_df.count() == 2
    assert not any(exists(spark, file) for file in temp_df.inputFiles())


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=mock_context, conf={}), "trial")


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 settings"):
        collect_bounded(spark.range(4), 3, "settings")
