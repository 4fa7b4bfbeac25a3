"""Write a corpus as grammar-compressed token ids, and read it back by document or token range.

A corpus is a folder containing ``manifest.json`` and a ``shards`` Parquet table. Each row is one shard: its document
ids and lengths, and the four arrays of its :class:`~holdfast.llm.pair_grammar.Grammar`. A shard's ``offset`` is
relative to its partition (``part``); the manifest records each partition's start offset in the token stream.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import fields
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import constant
from holdfast.llm.arrays import binary_array, list_array, lengths_to_offsets
from holdfast.llm.batches import broadcast_with_worker_cache, slice_batches
from holdfast.llm.documents import sanitize_text
from holdfast.llm.pair_grammar import Grammar, compress
from holdfast.llm.tokenization import Encoder, read_tokenizer
from holdfast.runtime import get_task_count
from holdfast.sources.folders import new_version, read_json, write_json

_GRAMMAR_COLUMNS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_COLUMNS)
)
# Shards are large and already compressed, so skip Parquet compression and limit row groups to a few shards.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# Python task startup costs more than decompressing a small file, so coalesce small files into fewer tasks.
_TOKENS_PER_READ_TASK = 2**24


def write_token_files(
    docs: DataFrame,
    output: str,
    *,
    end_id: int,
    tokenizer: str | None = None,
    shard_bytes: int = 4 * 2**20,
) -> str:
    """Tokenize each document in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each run creates a new version under ``output`` and returns its folder. ``tokenizer`` is the path to a
    ``tokenizers`` file. Each shard holds about ``shard_bytes`` of text. Null or empty text encodes to just ``end_id``.
    Null document ids sort last, and rows with a duplicate ``doc_id`` are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_with_worker_cache(
        spark, Encoder, read_tokenizer(tokenizer), end_id
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = np.array([TaskContext.get().partitionId()], np.int32)
        token_offset = 0
        for batch in slice_batches(batches, shard_bytes):
            ids, lengths = get_encoder()(batch["text"])
            shard = {
                "part": partition_id,
                "offset": [token_offset],
                "n_tokens": [len(ids)],
            }
            shard |= {
                "doc_ids": list_array(batch["doc_id"], np.array([0, len(batch)])),
                "doc_lengths": [lengths],
            }
            yield pa.record_batch(
                shard
                | {name: [data] for name, data in compress(ids).to_bytes().items()}
            )
            token_offset += len(ids)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    sorted_texts = texts.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    with new_version(spark, output) as folder:
        sorted_texts.mapInArrow(encode_partition, _SHARD_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{folder}/shards")
        sizes = dict(
            _read_shards(spark, folder).groupBy("part").sum("n_tokens").collect()
        )
        part_starts = accumulate(
            (sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)), initial=0
        )
        write_json(
            spark,
            f"{folder}/manifest.json",
            {"end_id": end_id, "part_starts": list(part_starts)},
        )
    return folder


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _read_shards_with_offsets(
    spark: SparkSession, folder: str, start: int = 0, stop: float = np.inf
) -> DataFrame:
    """Read shards from the partitions overlapping a token range, adding each shard's global ``start`` offset."""
    part_starts = read_json(spark, f"{folder}/manifest.json")["part_starts"]
    part_filter = F.col("part").between(
        bisect_right(part_starts, start) - 1, bisect_left(part_starts, stop) - 1
    )
    global_offset = constant(part_starts, "array<bigint>")[F.col("part")] + F.col(
        "offset"
    )
    n_tasks = get_task_count(spark, part_starts[-1], _TOKENS_PER_READ_TASK)
    return (
        _read_shards(spark, folder)
        .filter(part_filter)
        .withColumn("start", global_offset)
        .coalesce(n_tasks)
    )


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            yield shard, Grammar.from_bytes(
                *(shard[name].as_buffer() for name in _GRAMMAR_COLUMNS)
            )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and token ``ids``.

    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``packed`` is true.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            lengths = shard["doc_lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            ids = grammar.extract(0, offsets[-1])
            ids = (
                binary_array(ids, 4 * offsets)
                if packed
                else list_array(ids.astype(np.int32), offsets)
            )
            starts = shard["start"].as_py() + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )

    ids_type = "binary" if packed else "array<int>"
    return _read_shards_with_offsets(spark, folder).mapInArrow(
        decode_documents,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            shard_start = shard["start"].as_py()
            ids = grammar.extract(
                max(0, start - shard_start),
                min(shard["n_tokens"].as_py(), stop - shard_start),
            )
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": [ids.astype(np.int32)]}
            )

    overlaps_range = f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    return (
        _read_shards_with_offsets(spark, folder, start, stop)
        .filter(overlaps_range)
        .mapInArrow(decode_range, "start bigint, ids array<int>")
    )
