"""License detection as an exact set-containment join of text blocks and templates, using only DataFrame functions.

Each text is split into overlapping blocks so that any template-length passage fits within one block. A block matches
a template if it contains enough of the template's distinct words. The words on both sides are sorted by ascending
document frequency, so a matching pair must share a word in both prefixes (prefix filter), early enough to still reach
the required overlap (positional filter). Only these candidate pairs are verified, with no false negatives.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import constant, constant_table
from holdfast.llm.documents import sanitize_text
from holdfast.llm.license_notices import NOTICES, PHRASES
from holdfast.runtime import truncate_lineage, materialize_durable, temporary_results

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Cap the size of the template index because it is broadcast.
MAX_TEMPLATE_WORDS = 20_000

_UNKNOWN_WORD_CODE = 0


class _Template(NamedTuple):
    label: str
    words: list[str]
    needed: int
    is_phrase: bool


def _build_template(
    label: str, text: str, threshold: float, is_phrase: bool
) -> _Template:
    words = re.findall(
        WORD,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )
    if not words:
        raise ValueError(f"A template of {label} has no words")
    return _Template(
        label, words, math.ceil(Fraction(str(threshold)) * len(set(words))), is_phrase
    )


def _word_codes(vocabulary: list[str]) -> Column:
    """Encode the text's words as 1-based ``vocabulary`` indices, with 0 for out-of-vocabulary words."""
    lowercase_text = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    vocab_col = constant(vocabulary, "array<string>")
    return F.transform(
        F.regexp_extract_all(lowercase_text, F.lit(WORD), 0),
        lambda word: F.when(
            word.isin(vocabulary), F.array_position(vocab_col, word).cast("int")
        ).otherwise(_UNKNOWN_WORD_CODE),
    )


def _frequency_ranks(encoded_df: DataFrame, vocab_size: int) -> list[int]:
    """Return the rank of each word code by ascending document frequency."""
    codes_df = encoded_df.select(F.explode(F.array_distinct("codes")).alias("code"))
    doc_frequencies = dict(codes_df.groupBy("code").count().collect())
    codes_by_frequency = sorted(
        range(vocab_size + 1), key=lambda code: doc_frequencies.get(code, 0)
    )
    return sorted(range(vocab_size + 1), key=codes_by_frequency.__getitem__)


def _prefix_index(
    templates: list[_Template], codes: Mapping[str, int], ranks: list[int]
) -> list[dict]:
    """Build an inverted index with one entry per prefix token of each template."""
    entries = []
    for template in templates:
        word_codes = [codes[word] for word in template.words]
        tokens = sorted({ranks[code] for code in word_codes})
        common_fields = {
            "label": template.label,
            "needed": template.needed,
            "template": tokens,
        }
        for i in range(len(tokens) - template.needed + 1):
            entries.append(
                {
                    "token": tokens[i],
                    "phrase": word_codes if template.is_phrase else None,
                    **common_fields,
                }
            )
    return entries


def _matching_blocks(
    encoded_df: DataFrame, templates: list[_Template], vocabulary: list[str]
) -> DataFrame:
    """Return one row per block-template match, with ``row_no``, ``label``, ``containment`` and phrase ``places``."""
    ranks = _frequency_ranks(encoded_df, len(vocabulary))
    index_df = constant_table(
        encoded_df.sparkSession,
        _prefix_index(
            templates,
            {word: code for code, word in enumerate(vocabulary, start=1)},
            ranks,
        ),
        "token int, label string, needed int, template array<int>, phrase array<int>",
    )
    stride = max(len(template.words) for template in templates)
    min_overlap = min(template.needed for template in templates)
    rank_lookup = constant(ranks, "array<int>")
    tokens = F.transform(
        F.array_distinct(F.array_remove("block", _UNKNOWN_WORD_CODE)),
        lambda code: rank_lookup[code],
    )
    prefixes_df = (
        encoded_df.selectExpr(
            "row_no", "codes", f"explode(sequence(0, size(codes), {stride})) AS start"
        )
        .selectExpr(
            "row_no", "start", f"slice(codes, start + 1, {2 * stride - 1}) AS block"
        )
        .withColumn("tokens", F.sort_array(tokens))
        # Length filter: a block with too few template words has an empty prefix.
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, greatest(0, size(tokens) - {min_overlap - 1}))) AS (at, token)",
        )
    )
    # Blocks overlap, so only count a phrase if it starts in the first half of the block.
    positions_expr = f"filter(sequence(start, start + {stride - 1}), i -> slice(block, i - start + 1, size(phrase)) = phrase)"
    return (
        prefixes_df.join(F.broadcast(index_df), "token")
        .filter("size(tokens) - at >= needed")
        .withColumn("common", F.array_intersect("tokens", "template"))
        .filter("size(common) >= needed AND array_min(common) = token")
        .selectExpr(
            "row_no",
            "label",
            "size(common) / size(template) AS containment",
            f"if(phrase IS NULL, NULL, {positions_expr}) AS places",
        )
        .filter("places IS NULL OR size(places) > 0")
    )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Detect the licenses mentioned in each document. ``notices`` and ``phrases`` are (label, text) pairs.

    A notice matches when a block contains at least a ``threshold`` fraction of its distinct words, in any order.
    Phrases use the same join but must also match word for word. Only A-Z are lowercased, and words are delimited by
    non-alphanumeric ASCII characters.

    Returns ``doc_id``, ``n_words``, the sorted ``labels`` of all matches, their maximum containment as ``score``, the
    sorted ``phrase_labels``, and ``phrase_places``, the 0-based word offsets where phrases start. Unmatched documents,
    including null or empty ones, get empty arrays and a score of 0. Duplicate rows each produce an output row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    templates = [_build_template(*notice, threshold, False) for notice in notices]
    templates += [_build_template(*phrase, 1, True) for phrase in phrases]
    if not 0 < sum(len(template.words) for template in templates) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Expected templates of 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    vocabulary = sorted({word for template in templates for word in template.words})
    with temporary_results(docs.sparkSession):
        row_no = F.monotonically_increasing_id().alias("row_no")
        encoded_df = docs.select(
            row_no, "doc_id", _word_codes(vocabulary).alias("codes")
        )
        encoded_df = truncate_lineage(
            encoded_df.withColumn("n_words", F.size("codes").cast("bigint"))
        )
        matches_df = (
            _matching_blocks(encoded_df, templates, vocabulary)
            .groupBy("row_no")
            .agg(
                F.expr("sort_array(collect_set(label)) AS labels"),
                F.expr("max(containment) AS score"),
                F.expr(
                    "sort_array(collect_set(if(places IS NULL, NULL, label))) AS phrase_labels"
                ),
                F.expr("sort_array(flatten(collect_list(places))) AS phrase_places"),
            )
        )
        result_df = encoded_df.join(matches_df, "row_no", "left").selectExpr(
            "doc_id",
            "n_words",
            "coalesce(labels, array()) AS labels",
            "coalesce(score, 0) AS score",
            "coalesce(phrase_labels, array()) AS phrase_labels",
            "coalesce(phrase_places, array()) AS phrase_places",
        )
        return materialize_durable(result_df, "license-scan")
