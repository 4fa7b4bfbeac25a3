"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its longest n-grams found in the model. A text is assigned the language with the highest mean word
score (Jauhiainen, Lindén and Jauhiainen, 2016). Words are lowercased runs of letters and combining marks.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    binary_array,
    character_classes,
    flat_bytes,
    lengths_to_offsets,
    segment_ids,
    ragged_range,
    struct_array,
    find_true_runs,
)
from holdfast.llm.batches import (
    broadcast_with_worker_cache,
    slice_batches,
    make_text_udf,
)
from holdfast.llm.documents import sanitize_text
from holdfast.operators.joins import broadcast_if_small
from holdfast.runtime import truncate_lineage, temporary_results

UNDETERMINED = "und"
# Cap the model size because it is broadcast.
MAX_MODEL_ENTRIES = 8_000_000

_WHOLE_WORD = 0
_SLICE_BYTES = 4 * 2**20
# Longer runs of letters, as in scripts without spaces, are represented only by their n-grams.
_LONGEST_WORD = 40


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words and return each word's text index, its vocabulary index, and the vocabulary."""
    utf8, offsets = flat_bytes(pc.utf8_lower(texts))
    in_word = character_classes(
        utf8, lambda char: unicodedata.category(char)[0] in "LM"
    ).view(bool)
    starts, stops = find_true_runs(in_word, offsets)
    encoded = (
        binary_array(utf8[in_word], lengths_to_offsets(stops - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return (
        segment_ids(np.diff(np.searchsorted(starts, offsets))),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _extract_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, pa.Array]:
    """Return each character n-gram's word index and the n-grams. For ``size`` > 1, pad words with a space each side."""
    if size > 1:
        words = pc.binary_join_element_wise("", words, "", " ")
    utf8, _ = flat_bytes(words)
    char_offsets = np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))
    word_lengths = pc.utf8_length(words).to_numpy()
    counts = (word_lengths - size + 1).clip(min=0)
    char_starts = ragged_range(lengths_to_offsets(word_lengths)[:-1], counts)
    starts = char_offsets[char_starts]
    widths = char_offsets[char_starts + size] - starts
    return segment_ids(counts), binary_array(
        utf8[ragged_range(starts, widths)], lengths_to_offsets(widths)
    ).view(pa.string())


class _FeatureTable:
    """Sparse lookup table from the features of one size to their per-language scores."""

    def __init__(self, entries: pa.Table, n_languages: int):
        entries = entries.sort_by("feature")
        encoded = (
            entries["feature"].combine_chunks().cast(pa.string()).dictionary_encode()
        )
        self.features = encoded.dictionary
        self.offsets = lengths_to_offsets(np.bincount(encoded.indices))
        self.languages = entries["language"].to_numpy()
        self.evidence = entries["evidence"].to_numpy()
        self.n_languages = n_languages

    def mean_evidence(
        self, word_ids: np.ndarray, features: pa.Array, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words with a feature in this table, and those words' mean scores per language."""
        feature_ids = pc.index_in(features, self.features).fill_null(-1).to_numpy()
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        sizes = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = ragged_range(self.offsets[feature_ids], sizes)
        bins = np.repeat(word_ids, sizes) * self.n_languages + self.languages[entries]
        sums = np.bincount(
            bins, self.evidence[entries], n_words * self.n_languages
        ).reshape(-1, self.n_languages)
        match_counts = np.bincount(word_ids, minlength=n_words)
        return (
            match_counts > 0,
            sums[match_counts > 0] / match_counts[match_counts > 0, None],
        )


class _LanguageIdentifier:
    def __init__(self, languages: list[str], entries: pa.Table):
        self.languages = pa.array(languages, pa.string())
        sizes = sorted(
            set(pc.unique(entries["size"]).to_pylist()) - {_WHOLE_WORD}, reverse=True
        )
        self.backoff = {
            size: _FeatureTable(
                entries.filter(pc.equal(entries["size"], size)), len(languages)
            )
            for size in (_WHOLE_WORD, *sizes)
        }

    def _word_evidence(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unmatched_ids = np.arange(len(words))
        for size, feature_table in self.backoff.items():
            pending = words.take(unmatched_ids)
            word_ids, features = (
                (np.arange(len(pending)), pending)
                if size == _WHOLE_WORD
                else _extract_ngrams(pending, size)
            )
            is_matched, means = feature_table.mean_evidence(
                word_ids, features, len(pending)
            )
            scores[unmatched_ids[is_matched]] = means
            unmatched_ids = unmatched_ids[~is_matched]
            if not len(unmatched_ids):
                break
        return scores

    def __call__(self, texts: pa.Array) -> pa.Array:
        text_ids, word_ids, words = _tokenize(texts)
        scores_by_language = np.ascontiguousarray(self._word_evidence(words).T)
        sums = np.array(
            [
                np.bincount(text_ids, scores[word_ids], len(texts))
                for scores in scores_by_language
            ]
        )
        means = sums / np.bincount(text_ids, minlength=len(texts)).clip(min=1)
        confidence = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        return struct_array(
            language=self.languages.take(means.argmax(axis=0)), score=confidence
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model, with ``languages`` sorted by descending training word count.

    Each row of ``entries`` has an n-gram ``size`` (0 for a whole word), a ``feature``, a ``language`` index and an
    ``evidence`` score: the log ratio of the feature's frequency in that language to the default for unseen features.
    """

    languages: list[str]
    entries: pa.Table


def _word_counts(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            text_ids, word_ids, words = _tokenize(batch["text"])
            encoded_langs = batch["lang"].dictionary_encode()
            keys = (
                encoded_langs.indices.to_numpy()[text_ids].astype(np.int64) << 32
                | word_ids
            )
            keys, counts = np.unique(keys, return_counts=True)
            word = words.take(keys & (2**32 - 1)).cast(batch["lang"].type)
            yield pa.record_batch(
                {
                    "lang": encoded_langs.dictionary.take(keys >> 32),
                    "word": word,
                    "n": counts,
                }
            )

    labeled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text()
    )
    partial_counts_df = labeled_df.mapInArrow(
        count_words, "lang string, word string, n bigint"
    )
    return partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _feature_counts(word_counts_df: DataFrame, max_ngram: int) -> DataFrame:
    ngram_counts_df = (
        word_counts_df.selectExpr("*", f"explode(sequence(1, {max_ngram})) AS size")
        .withColumn("word", F.expr("if(size > 1, concat(' ', word, ' '), word)"))
        .filter("length(word) >= size")
        .selectExpr("*", "explode(sequence(1, length(word) - size + 1)) AS start")
        .groupBy("lang", "size", F.expr("substring(word, start, size) AS feature"))
        .agg(F.sum("n").alias("n"))
    )
    return ngram_counts_df.union(
        word_counts_df.selectExpr("lang", str(_WHOLE_WORD), "word", "n")
    )


def fit_languages(
    docs: DataFrame, *, max_ngram: int = 4, min_frequency: float = 1e-6
) -> LanguageModel:
    """Fit a model on word and n-gram counts from the full text of every row with a ``lang``, including duplicates.

    A feature is kept for a language if its relative frequency among that language's words, or n-grams of the same
    size, is at least ``min_frequency``. This bounds the model by the number of languages, regardless of corpus size.
    """
    with temporary_results(docs.sparkSession):
        counts_df = truncate_lineage(
            _feature_counts(truncate_lineage(_word_counts(docs)), max_ngram)
        )
        totals_df = truncate_lineage(
            counts_df.groupBy("lang", "size").agg(F.sum("n").alias("total"))
        )
        frequency = F.col("n") / F.col("total")
        entries_df = truncate_lineage(
            counts_df.join(broadcast_if_small(totals_df), ["lang", "size"])
            .filter(
                (frequency >= min_frequency) & (F.length("feature") <= _LONGEST_WORD)
            )
            .select(
                "lang",
                "size",
                "feature",
                F.log(10 * frequency / min_frequency).cast("float").alias("evidence"),
            )
        )
        if entries_df.count() + totals_df.count() > MAX_MODEL_ENTRIES:
            raise ValueError(
                f"The model would exceed {MAX_MODEL_ENTRIES} entries; raise min_frequency"
            )
        table = entries_df.toArrow()
        word_totals = (
            totals_df.filter(F.col("size") == _WHOLE_WORD)
            .select(-F.col("total"), "lang")
            .collect()
        )
    languages = [language for _, language in sorted(word_totals)]
    language_ids = pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
    return LanguageModel(
        languages, table.drop_columns("lang").append_column("language", language_ids)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the full text's most likely ``language``, and its normalized per-word likelihood ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties, such as for a script not seen in training, resolve to the language with the most training words.
    """
    prediction = F.struct(
        F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
    )
    if model.languages:
        get_identifier = broadcast_with_worker_cache(
            docs.sparkSession, _LanguageIdentifier, model.languages, model.entries
        )
        identify_udf = make_text_udf(
            lambda texts: get_identifier()(texts),
            "language string, score double",
            _SLICE_BYTES,
        )
        prediction = F.when(
            F.col("text").rlike(r"\p{L}"), identify_udf(sanitize_text())
        ).otherwise(prediction)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")
