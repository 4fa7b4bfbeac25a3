"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Features indicate the presence of hashed n-grams in the lowercased text, so an insult has the same weight regardless
of document length. Each feature is scaled by its log-likelihood ratio between toxic and clean documents, so n-grams
that naive Bayes finds informative are regularised less (Wang and Manning, 2012).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    HASH_MULTIPLIER,
    code_points,
    distinct,
    flat_bytes,
    list_array,
    segment_ids,
)
from holdfast.llm.batches import (
    broadcast_with_worker_cache,
    slice_batches,
    make_text_udf,
)
from holdfast.llm.documents import sanitize_text
from holdfast.operators.joins import broadcast_if_small
from holdfast.runtime import truncate_lineage, temporary_results

THRESHOLD = 0.3

_HASH_BITS = 22
_SLICE_BYTES = 2**18
_FIT_ROWS_PER_TASK = 20_000


def _distinct_ngram_hashes(
    texts: pa.Array, sizes: Sequence[int], hash_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash) pairs, optionally filtered by ``hash_mask``."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    padded = pc.binary_join_element_wise("", lowercased, "", " ")
    points = code_points(flat_bytes(padded)[0])
    text_idx = segment_ids(pc.utf8_length(padded).to_numpy())
    rolling_hash = np.zeros(len(points) + 1, np.uint64)
    pair_chunks = []
    for size in range(1, max(sizes) + 1):
        rolling_hash = (rolling_hash[:-1] + points[size - 1 :]) * HASH_MULTIPLIER
        if size in sizes:
            hashes = (rolling_hash >> (64 - _HASH_BITS)).view(np.int64)
            within_text = text_idx[: len(hashes)] == text_idx[size - 1 :]
            positions = np.flatnonzero(
                within_text if hash_mask is None else within_text & hash_mask[hashes]
            )
            pair_chunks.append(text_idx[positions] << _HASH_BITS | hashes[positions])
    pairs = distinct(np.concatenate(pair_chunks))
    return pairs >> _HASH_BITS, pairs & (2**_HASH_BITS - 1)


def _build_hash_mask(hashes: np.ndarray) -> np.ndarray:
    mask = np.zeros(2**_HASH_BITS, bool)
    mask[hashes] = True
    return mask


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted n-gram ``hashes``: log-odds are ``intercept`` plus the matching ``weights``."""

    sizes: tuple[int, ...]
    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def probability(self, spark: SparkSession) -> Column:
        """Return the probability that ``text`` is toxic. Null or empty text is scored as having no known n-grams."""
        get_hash_mask = broadcast_with_worker_cache(
            spark, _build_hash_mask, self.hashes
        )

        def compute_log_odds(texts: pa.Array) -> pa.Array:
            text_idx, hashes = _distinct_ngram_hashes(
                texts, self.sizes, get_hash_mask()
            )
            weight_sums = np.bincount(
                text_idx, self.weights[np.searchsorted(self.hashes, hashes)], len(texts)
            )
            return pa.array(weight_sums + self.intercept)

        return 1 / (
            1
            + F.exp(
                -make_text_udf(compute_log_odds, "double", _SLICE_BYTES)(
                    sanitize_text()
                )
            )
        )


def _ngram_counts(examples: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the document frequency of each n-gram ``hash`` in the ``clean`` and ``toxic`` classes."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * 2**_HASH_BITS, np.int32)
        for batch in slice_batches(batches, _SLICE_BYTES):
            text_idx, hashes = _distinct_ngram_hashes(batch["text"], sizes)
            np.add.at(
                counts, 2 * hashes + batch["label"].to_numpy()[text_idx], np.int32(1)
            )
        clean, toxic = counts[::2], counts[1::2]
        seen = np.flatnonzero(clean + toxic)
        yield from pa.table(
            {"hash": seen, "clean": clean[seen], "toxic": toxic[seen]}
        ).to_batches(2**16)

    partial_counts = examples.mapInArrow(
        count_ngrams, "hash bigint, clean int, toxic int"
    )
    return partial_counts.groupBy("hash").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _log_count_ratios(
    counts: DataFrame, n_clean: int, n_toxic: int, max_features: int
) -> tuple[np.ndarray, ...]:
    """Select the top hashes by chi-squared score and return them with their smoothed log-count ratios."""
    clean = F.col("clean").cast("double")
    toxic = F.col("toxic").cast("double")
    chi_squared = (toxic * n_clean - clean * n_toxic) ** 2 / (
        (clean + toxic) * (n_clean + n_toxic + 1 - clean - toxic)
    )
    ratio = F.log((toxic + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))
    top_features = (
        counts.orderBy(chi_squared.desc(), "hash")
        .limit(max_features)
        .select("hash", ratio.alias("ratio"))
    )
    table = top_features.toArrow().sort_by("hash")
    return table["hash"].to_numpy(), table["ratio"].to_numpy()


def _scaled_features(
    examples: DataFrame, sizes: Sequence[int], hashes: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and sparse ``features``.

    The partition count depends only on the number of examples, which keeps training reproducible.
    """
    get_hash_mask = broadcast_with_worker_cache(
        examples.sparkSession, _build_hash_mask, hashes
    )

    def extract_ngrams(texts: pa.Array) -> pa.Array:
        text_idx, matched_hashes = _distinct_ngram_hashes(texts, sizes, get_hash_mask())
        return list_array(
            matched_hashes, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    ngrams = make_text_udf(extract_ngrams, "array<bigint>", _SLICE_BYTES)("text")
    rows = examples.select("doc_id", "label", ngrams.alias("ngrams"))
    rows = rows.repartition(
        math.ceil(examples.count() / _FIT_ROWS_PER_TASK), "doc_id"
    ).sortWithinPartitions("doc_id")
    string_ngrams = truncate_lineage(rows).withColumn(
        "ngrams", F.col("ngrams").cast("array<string>")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(value) for value in hashes], "ngrams", "presence"
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(ratios), inputCol="presence", outputCol="features"
    )
    return scaler.transform(vectorizer.transform(string_ngrams))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sizes: Sequence[int] = (3, 4, 5),
    max_examples: int = 200_000,
    max_features: int = 4_096,
    penalty: float = 2.0,
    seed: int = 42,
) -> ToxicityModel:
    """Train on the full text of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_examples`` labelled documents are sampled by hashing their ids with ``seed``. The model selects up to
    ``max_features`` n-grams of the given ``sizes``. ``penalty`` is the elastic net weight relative to the summed loss.

    Null ids and other label values are ignored. Duplicate ids are merged into one example, which takes the
    lexicographically greatest text and is toxic if any of its labels is 1. If either class is missing, the model
    predicts the smoothed toxic class prior for every text, which is 0.1 when there are no examples.
    """
    spark, sizes = docs.sparkSession, tuple(sizes)
    valid_labels = (
        labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("double").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    with temporary_results(spark):
        sample = truncate_lineage(
            valid_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
                max_examples
            )
        )
        labelled = docs.select("doc_id", sanitize_text()).join(
            broadcast_if_small(sample), "doc_id"
        )
        examples = truncate_lineage(
            labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )
        n_clean, n_toxic = examples.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        hashes, ratios = _log_count_ratios(
            _ngram_counts(examples, sizes), n_clean, n_toxic, max_features
        )
        if not (n_clean and n_toxic and len(hashes)):
            return ToxicityModel(
                sizes,
                hashes[:0],
                ratios[:0],
                math.log((n_toxic + 0.1) / (n_clean + 0.9)),
            )
        # Standardising the features would undo the log-count ratio scaling.
        estimator = LogisticRegression(
            regParam=penalty / (n_clean + n_toxic),
            elasticNetParam=0.5,
            standardization=False,
            maxIter=60,
            tol=1e-5,
        )
        lr_model = estimator.fit(_scaled_features(examples, sizes, hashes, ratios))
    weights = lr_model.coefficients.toArray() * ratios
    return ToxicityModel(
        sizes, hashes[weights != 0], weights[weights != 0], lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each row."""
    return docs.select("doc_id", model.probability(docs.sparkSession).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``."""
    return docs.filter(model.probability(docs.sparkSession) < threshold)
