"""Integration tests for the reports and corpus pipeline on sample tables."""

import hashlib
import random
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm import queries, queries_sql
from holdfast.llm.tokenization import read_tokenizer
from holdfast.runtime import write_table
from tests.llm import test_licenses, test_repeated_passages
from tests.llm.corpora import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
)
from tests.sql_comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def sample(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "contamination_report", "near_duplicate_groups"]
)
def test_report_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), medium_dir)
    assert_same_rows(getattr(queries, name)(spark, medium_dir).toArrow(), expected)


def test_license_report(spark, small_dir, sample):
    expected = []
    for doc_id, text in sample:
        n_words, labels, score, phrase_labels, positions = (
            test_licenses.brute_force_license_matches(text, 0.9)
        )
        match_stats = (
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        )
        expected.append(
            (
                doc_id,
                n_words,
                *match_stats,
                ",".join(phrase_labels),
                ",".join(labels),
                score,
            )
        )
    assert sorted(queries.license_report(spark, small_dir).collect()) == expected


def test_repeated_passage_report(spark, small_dir, sample):
    assert sorted(queries.repeated_passage_report(spark, small_dir).collect()) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in test_repeated_passages.brute_force_repeated_passages(
            sample, 200
        )
    ]


def test_token_reports(spark, small_dir, sample):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in sample
    ]
    assert sorted(queries.write_and_index_token_files(spark, small_dir).collect()) == [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for (doc_id, _), token_ids, start in zip(
            sample, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]
    counts = sorted(queries.token_count_report(spark, small_dir).collect())
    assert [row[2:] for row in counts] == [
        (len(token_ids) - 1, len(token_ids) - 1 > 512) for token_ids in encoded_docs
    ]


def test_source_mix(spark, medium_dir):
    mix_pdf = queries.source_mix(spark, medium_dir).toPandas()
    by_source = mix_pdf.groupby("source")
    assert (
        mix_pdf.taken <= 3 * mix_pdf["size"]
    ).all() and by_source.target.max().sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max()
    ).all()


def test_language_and_toxicity_accuracy_on_holdout(spark, medium_dir):
    labels_pdf = run_sql(
        "SELECT doc_id, lang, toxic FROM documents LEFT JOIN labels USING (doc_id)",
        medium_dir,
    ).to_pandas()
    languages_pdf = (
        queries.predicted_languages(spark, medium_dir).toPandas().merge(labels_pdf)
    )
    assert list(languages_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in languages_pdf.doc_id
    ]
    assert languages_pdf.query("held_out").eval("lang == lang_pred").mean() > 0.97
    toxicity_pdf = (
        queries.toxicity_scores(spark, medium_dir).toPandas().merge(labels_pdf).dropna()
    )
    assert toxicity_pdf.query("held_out").eval("toxic == predicted").mean() > 0.92


def write_pipeline_tables(spark, data_dir, rows, labels, items):
    documents(spark, rows, "source").write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(12)
    # 'zorblax' is a synthetic toxic term.
    base_rows = [
        (doc_id, make_random_text(rng, 200) + " zorblax" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    benchmark_text = make_random_text(rng, 30)
    injected_rows = [
        (300, base_rows[1][1]),
        (301, apply_random_edits(rng, base_rows[2][1], 1)),
        (302, f"{make_random_text(rng, 99)} {benchmark_text}"),
    ]
    rows = [
        (*row, rng.choice(["a", "b", None]))
        for row in base_rows + injected_rows + make_edge_case_rows(rng, 5_000)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(150)]
    data_dir = write_pipeline_tables(
        spark, tmp_path, rows, labels, [(1, benchmark_text), (2, None)]
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_table(stage(spark, stage_dfs[-1], data_dir), str(tmp_path / name))
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    input_ids, non_toxic_ids, deduplicated_ids, clean_ids, mixed_ids, written_ids = (
        to_multiset(df.select("doc_id").collect()) for df in stage_dfs
    )
    assert input_ids - non_toxic_ids == to_multiset(
        [doc_id] for doc_id in range(0, 200, 4)
    )
    assert non_toxic_ids - deduplicated_ids == to_multiset([[300], [301], [9_006]])
    assert deduplicated_ids - clean_ids == to_multiset([[302]])
    assert (
        set(mixed_ids) < set(clean_ids)
        and mixed_ids - clean_ids
        and written_ids == mixed_ids
    )


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_pipeline_tables(spark, tmp_path, [], [], [])
    )
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
