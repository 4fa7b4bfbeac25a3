"""Ordinal encoding of categorical text features, with codes assigned in code point order."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import constant, constant_table
from holdfast.operators.joins import get_salt_count, salted_join
from holdfast.operators.ordering import with_row_number
from holdfast.runtime import truncate_lineage
from holdfast.schema import TEXT_FEATURES

NULL_CATEGORY = "nan"

# Maximum number of categories, across all features, to inline as map literals. Larger vocabularies are joined.
INLINE_CATEGORIES = 1_024
# Broadcast threshold for a single feature's code table.
BROADCAST_BYTES = 16 * 2**20

_BYTES_PER_ENTRY = 64
_CODE_FIELDS = "feature string, code int, category string"


def _category(name: str) -> str:
    return f"coalesce(string({name}), '{NULL_CATEGORY}')"


def _category_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {_category(name)}" for name in features)
    unpivoted_df = rows.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, category)"
    )
    return unpivoted_df.groupBy("feature", "category").agg(
        F.count("*").alias("customers")
    )


def category_codes(
    rows: DataFrame, features: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Return each feature's categories with their ``code`` (index in code point order) and ``customers`` count."""
    numbered_df = with_row_number(
        _category_counts(rows, features), ["feature", "category"], "position"
    )
    # One row per feature, so this is safe to broadcast.
    feature_offsets = numbered_df.groupBy("feature").agg(
        F.min("position").alias("start")
    )
    return numbered_df.join(F.broadcast(feature_offsets), "feature").selectExpr(
        "feature", "category", "int(position - start) AS code", "customers"
    )


@dataclass(frozen=True)
class InlineVocabulary:
    """A small vocabulary that encodes with map literals. Unseen categories get the next unused code."""

    categories: Mapping[str, Sequence[str]]

    def encode(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({name: self._code(name) for name in TEXT_FEATURES})

    def _code(self, name: str) -> Column:
        codes = {
            category: code
            for code, category in enumerate(self.categories.get(name, ()))
        }
        return F.coalesce(
            constant(codes, "map<string, int>")[F.expr(_category(name))],
            F.lit(len(codes)),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        entries = (
            {"feature": feature, "code": code, "category": category}
            for feature, categories in self.categories.items()
            for code, category in enumerate(categories)
        )
        return constant_table(spark, entries, _CODE_FIELDS)


class _JoinedFeature(NamedTuple):
    name: str
    size: int
    is_small: bool
    hot: Sequence[int]


@dataclass(frozen=True)
class JoinedVocabulary:
    """A vocabulary too large to collect to the driver, for example when a column contains unexpected free text.

    High-cardinality features are encoded with joins, and the rest with map literals. The join strategy is chosen
    from the fitted counts, so encoding triggers no Spark job and also supports streaming.
    """

    codes: DataFrame
    inline: InlineVocabulary
    joined: Sequence[_JoinedFeature]

    @classmethod
    def of(cls, codes: DataFrame) -> Self:
        estimated_bytes = F.sum(F.octet_length("category") + _BYTES_PER_ENTRY)
        feature_stats = (
            codes.groupBy("feature")
            .agg(F.count("*"), estimated_bytes, F.sum("customers"))
            .collect()
        )
        large_features = sorted(
            row
            for row in feature_stats
            if row[1] > INLINE_CATEGORIES // len(TEXT_FEATURES)
        )
        skew_threshold = max(
            n_customers for *_, n_customers in feature_stats
        ) / get_salt_count(codes.sparkSession)
        hot_keys = (
            codes.filter(F.col("customers") > skew_threshold)
            .select("feature", F.xxhash64("category"))
            .collect()
        )
        joined_features = [
            _JoinedFeature(
                name,
                size,
                n_bytes <= BROADCAST_BYTES,
                [key for feature, key in hot_keys if feature == name],
            )
            for name, size, n_bytes, _ in large_features
        ]
        return cls(
            codes,
            _try_inline_vocabulary(
                codes.filter(~F.col("feature").isin([row[0] for row in large_features]))
            ),
            joined_features,
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        encoded_df = rows
        for name, _, can_broadcast, hot_keys in self.joined:
            codes = self.codes.filter(F.col("feature") == name).selectExpr(
                "category AS _category", f"code AS _{name}"
            )
            keyed_df = encoded_df.withColumn("_category", F.expr(_category(name)))
            if can_broadcast:
                encoded_df = keyed_df.join(F.broadcast(codes), "_category", "left")
            else:
                encoded_df = salted_join(
                    keyed_df,
                    codes,
                    "_category",
                    F.struct(*rows.columns),
                    "left",
                    hot_keys,
                )
        code_exprs = {
            name: F.coalesce(f"_{name}", F.lit(size)) for name, size, *_ in self.joined
        }
        return (
            self.inline.encode(encoded_df).withColumns(code_exprs).select(*rows.columns)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        return self.codes


type Vocabulary = InlineVocabulary | JoinedVocabulary


def _try_inline_vocabulary(categories: DataFrame) -> InlineVocabulary | None:
    category_rows = (
        categories.select("feature", "category").limit(INLINE_CATEGORIES + 1).collect()
    )
    if len(category_rows) > INLINE_CATEGORIES:
        return None
    by_feature = defaultdict(list)
    for feature, category in sorted(category_rows):
        by_feature[feature].append(category)
    return InlineVocabulary(dict(by_feature))


def fit_vocabulary(rows: DataFrame) -> Vocabulary:
    return _try_inline_vocabulary(
        _category_counts(rows, TEXT_FEATURES)
    ) or JoinedVocabulary.of(truncate_lineage(category_codes(rows)))


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a code table saved as Parquet."""
    codes = spark.read.schema(f"{_CODE_FIELDS}, customers bigint").parquet(path)
    return _try_inline_vocabulary(codes) or JoinedVocabulary.of(codes)
