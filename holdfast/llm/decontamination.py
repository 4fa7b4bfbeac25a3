"""Detect benchmark contamination in documents with an Aho-Corasick automaton and a single scan of each text.

A document word is a hit if it lies in a window of consecutive words (an n-gram) that also occurs in a benchmark item.
The automaton indexes the normalised items as non-overlapping half-window seeds, since every window contains a full
seed. This keeps the indexed text no larger than the benchmark, whereas indexing every window would be many times
larger. Each seed match is extended word by word and counts only if it reaches a full window.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import takewhile

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdfast.llm.batches import broadcast_with_worker_cache, make_text_udf
from holdfast.llm.documents import keyed_rows, sanitize_text

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SCAN_SCHEMA = "n_words bigint, passages array<struct<first_word int, end_word int, start int, end int, item_id string>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document: it has at least one hit, and hits make up at least ``min_share`` of its words.

    ``fields`` are the benchmark's text columns, such as a question and an answer; each is matched separately. A field
    shorter than ``window`` words is treated as one window. An automaton uses about 60 bytes per byte of benchmark text,
    so a benchmark larger than ``automaton_bytes`` is sharded across several automata, each with its own corpus scan.
    """

    window: int = 13
    min_share: float = 0.05
    fields: Sequence[str] = ("text",)
    automaton_bytes: int = 4 * 2**20


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISE).split()


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so only whole words match. Decodes one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    return sum(takewhile(bool, map(bytes.__eq__, left, right)))


class _ContaminationScanner:
    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window = window
        self.ids = [item[0] for item in items]
        self.words = [_tokenize(item[1]) for item in items]
        seeds = defaultdict(list)
        for item_idx, words in enumerate(self.words):
            size = (window + 1) // 2 if len(words) > window else max(1, len(words))
            for pos in range(0, len(words) - size + 1, size):
                seeds[_join_words(words[pos : pos + size])].append(
                    (item_idx, pos, size)
                )
        self.automaton = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self.automaton.add_word(seed, occurrences)
        self.automaton.make_automaton()

    def _windows(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the item index, start word and end word of each seed match that extends to a full window."""
        normalised, cursor, end = _join_words(words), 0, 0
        for match_end, occurrences in (
            self.automaton.iter(normalised) if len(self.automaton) else ()
        ):
            end += normalised.count(" ", cursor, match_end)
            cursor = match_end
            for item_idx, pos, size in occurrences:
                item, start = self.words[item_idx], end - size
                n_needed = min(self.window, len(item)) - size
                doc_before = words[max(0, start - n_needed) : start]
                item_before = item[max(0, pos - n_needed) : pos]
                n_before = _common_prefix_length(doc_before[::-1], item_before[::-1])
                n_after = _common_prefix_length(
                    words[end : end + n_needed],
                    item[pos + size : pos + size + n_needed],
                )
                if n_before + n_after >= n_needed:
                    yield item_idx, start - n_before, end + n_after

    def scan(self, text: str) -> dict:
        words, runs = _tokenize(text), []
        for item_idx, start, end in sorted(self._windows(words)):
            if runs and runs[-1][0] == item_idx and start <= runs[-1][2]:
                runs[-1][2] = max(runs[-1][2], end)
            else:
                runs.append([item_idx, start, end])
        spans = [word.span() for word in _WORD.finditer(text)] if runs else []
        passages = [
            (start, end, spans[start][0], spans[end - 1][1], self.ids[idx])
            for idx, start, end in runs
        ]
        return {"n_words": len(words), "passages": passages}


def _build_scan_columns(benchmark: DataFrame, rule: ContaminationRule) -> list[Column]:
    """Build one column that scans ``row.text`` per benchmark shard. Only oversized benchmarks have multiple shards."""
    spark = benchmark.sparkSession
    texts = F.explode(F.array(*(sanitize_text(field) for field in rule.fields)))
    items = benchmark.select(
        F.col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    n_shards = max(
        1,
        math.ceil(
            (items.select(F.sum(F.octet_length("text"))).first()[0] or 0)
            / rule.automaton_bytes
        ),
    )
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def build_shard_scan(shard: int) -> Column:
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).collect()
        get_scanner = broadcast_with_worker_cache(
            spark, _ContaminationScanner, [tuple(row) for row in rows], rule.window
        )
        scan = make_text_udf(
            lambda batch: pa.array(
                map(get_scanner().scan, batch.to_pylist()), arrow_type
            ),
            _SCAN_SCHEMA,
        )
        return scan(sanitize_text("row.text"))

    return [build_shard_scan(shard) for shard in range(n_shards)]


def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    keyed_docs = keyed_rows(docs)
    scan_col, *other_scan_cols = _build_scan_columns(benchmark, rule)
    scanned = keyed_docs.select("*", scan_col.alias("scan")).select(
        "key", "row", "scan.*"
    )
    for scan_col in other_scan_cols:
        matches = keyed_docs.select(
            "key", F.explode(scan_col["passages"]).alias("passage")
        )
        shard_passages = matches.groupBy("key").agg(
            F.collect_set("passage").alias("more")
        )
        scanned = scanned.join(shard_passages, "key", "left").selectExpr(
            "key",
            "row",
            "n_words",
            "concat(passages, coalesce(more, array())) AS passages",
        )
    hit_count_sql = """aggregate(sort_array(passages), struct(0L AS words, 0 AS reach), (so_far, p) -> struct(
        so_far.words + greatest(0, p.end_word - greatest(p.first_word, so_far.reach)) AS words,
        greatest(p.end_word, so_far.reach) AS reach)).words"""
    n_hit = F.col("n_hit")
    min_share = Fraction(str(rule.min_share))
    return scanned.withColumn("n_hit", F.expr(hit_count_sql)).withColumn(
        "contaminated",
        (n_hit > 0)
        & (n_hit * min_share.denominator >= F.col("n_words") * min_share.numerator),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Check each document against a ``benchmark`` containing ``item_id`` and the rule's text fields.

    Only A to Z are lower-cased, and words are split on non-alphanumeric ASCII characters. Returns ``doc_id``,
    ``n_words``, ``n_hit``, ``contaminated``, the matched ``item_ids`` sorted as strings, and ``passages``: the runs
    of matched words per item, with ``start`` and ``end`` as character offsets in the original text.

    Null or empty documents have no words and are never flagged; null or empty items match nothing. Duplicate item
    IDs are listed once, and an item with a null ID contributes hits but is omitted from ``item_ids``.
    """
    return _flag_contaminated(docs, benchmark, rule).selectExpr(
        "row.doc_id",
        "n_words",
        "n_hit",
        "contaminated",
        "sort_array(array_distinct(array_compact(passages.item_id))) AS item_ids",
        "sort_array(passages) AS passages",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated."""
    return (
        _flag_contaminated(docs, benchmark, rule)
        .where("NOT contaminated")
        .select("row.*")
    )
