"""Corpus preparation pipeline: toxicity filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage consumes the previous stage's output. All but the last preserve the schema of ``documents``, including extra
columns, and empty input gives empty output. Texts are evaluated without truncation. Null and empty texts pass the three
filters but are excluded from the mix because they have no words. Rows with a null id or source get no special handling.
Deduplication keeps one copy of each duplicate row and the smallest id in each group of near-duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.mixing import mix_sources
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.queries import write_and_verify_tokens
from holdfast.llm.toxicity import drop_toxic, fit_toxicity
from holdfast.runtime import truncate_lineage, materialize_durable, temporary_results
from holdfast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears 0 to 3 times in the output."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files to shared storage and return each row's location, length and checksum."""
    return write_and_verify_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (name, last_stage) = STAGES
    with temporary_results(spark):
        for _, stage in intermediate_stages:
            docs = truncate_lineage(stage(spark, docs, sf_dir))
        return materialize_durable(last_stage(spark, docs, sf_dir), name)
