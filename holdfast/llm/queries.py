"""Queries that run each operator on the full tables in a data directory and return a compact per-row report.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import find_contamination
from holdfast.llm.language_id import fit_languages, identify_languages
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.mixing import plan_mix
from holdfast.llm.near_duplicates import group_near_duplicates
from holdfast.llm.repeated_passages import remove_repeated_passages
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from holdfast.llm.vector_search import quantize, top_inner_products
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import read_table

END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 512


def held_out() -> Column:
    """Flag documents in the 25% holdout split. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4)
        .eqNullSafe(2)
        .alias("held_out")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, with vectors quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of exact license phrase matches."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrase_places)) AS n_base",
        "bigint(array_min(phrase_places)) AS first_word",
        "bigint(array_max(phrase_places)) AS last_word",
        "array_join(phrase_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split's labels and predict each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out(), "score", predicted)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document as repeated 200-byte passages, and a digest of the remainder."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix with source weights 5, 2, 1 and at most three epochs."""
    return plan_mix(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(starts) AS taken",
        "source",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the training split and predict each document's language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out(), F.col("language").alias("lang_pred"), "score"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def write_and_verify_tokens(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files for ``docs``, read them back, and report each document's offset, length and checksum."""
    spark = docs.sparkSession
    token_dir = write_token_files(
        docs, output or new_scratch_path(spark, "tokens"), end_id=END_OF_DOCUMENT
    )
    stored_tokens = read_token_files(spark, token_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def write_and_index_token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids and return an index of the files' contents."""
    return write_and_verify_tokens(read_table(spark, data_dir, "documents"), output)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count at a Jaccard threshold of 0.85 on 4-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), words=4, similarity=0.85
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 512-token context window."""
    token_counts = count_tokens(read_table(spark, data_dir, "documents"))
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
