"""Exact token counts from a byte-level tokenizer compiled into two deterministic transducers.

The first pre-tokenizes a text into pieces using a prefix scan over per-chunk state transition maps. The second counts
the tokens in each piece. It resets to its initial state at every piece boundary, so a piece's map reduces to a count,
each distinct piece is processed only once, and the maps compose as a cumulative sum.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import PieceCache, broadcast_with_worker_cache, make_text_udf
from holdfast.llm.documents import sanitize_text
from holdfast.llm.merge_transducer import MergeTransducer
from holdfast.llm.piece_splitter import PieceSplitter
from holdfast.llm.tokenization import (
    byte_merges,
    is_plain_byte_level,
    read_tokenizer,
    special_ids,
)

_SLICE_BYTES = 4 * 2**20


class TokenCounter:
    def __init__(self, merges: list[tuple[bytes, bytes]], special_tokens: list[bytes]):
        self._splitter = PieceSplitter(special_tokens)
        transducer = MergeTransducer(merges)
        self._counts = PieceCache(
            lambda pieces: pa.array(
                map(transducer.count, pieces.to_numpy(zero_copy_only=False)), pa.int32()
            )
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        split = self._splitter.split(texts)
        # A NUL placeholder counts as one token: correct for special tokens, but the end-of-text one must be subtracted.
        cumulative_counts = np.cumsum(self._counts(split.pieces), dtype=np.int64)
        return pa.array(np.diff(cumulative_counts[split.ends], prepend=0) - 1)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per document; both counts are 0 for null or empty text.

    ``tokenizer`` is the path to a byte-level BPE ``tokenizers`` file. Counts match the library's output without added
    special tokens, truncation or padding. A special token that appears in the text counts as one token.
    """
    config = json.loads(read_tokenizer(tokenizer))
    if not is_plain_byte_level(config):
        raise ValueError(
            "Only byte-level BPE tokenizers with the standard split pattern can be compiled"
        )
    get_counter = broadcast_with_worker_cache(
        docs.sparkSession, TokenCounter, byte_merges(config), list(special_ids(config))
    )
    count_udf = make_text_udf(
        lambda texts: get_counter()(texts), "bigint", _SLICE_BYTES
    )
    return docs.select("doc_id", sanitize_text()).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    )
