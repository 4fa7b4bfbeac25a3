"""Class imbalance handling for training sets: class weights, undersampling and synthetic oversampling.

The resampling operators take a ``points`` DataFrame with a unique ``row_id``, a 0/1 label and a ``features`` array.
SMOTE follows Chawla et al. (2002), and Tomek link removal follows Tomek (1976).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, seeded_choice, seeded_fraction
from holdfast.operators.joins import broadcast_if_small, salted_join
from holdfast.operators.neighbours import NeighbourSearch
from holdfast.operators.ordering import with_row_number
from holdfast.operators.sampling import CLASSES, ClassSizes, StratifiedSampler
from holdfast.runtime import truncate_lineage, materialize_result, get_task_count
from holdfast.schema import KEY, LABEL

SMOTE_NEIGHBOURS = 5
WEIGHTINGS = ("none", "ratio", "balanced")

_SYNTHETIC_PREFIX = "synthetic"
_DRAWS_PER_TASK = 5_000_000


def count_by_class(df: DataFrame) -> ClassSizes:
    return dict(
        zip(
            CLASSES,
            df.selectExpr(
                *(f"count_if({LABEL} = {label})" for label in CLASSES)
            ).first(),
        )
    )


def minority_class(sizes: ClassSizes) -> int:
    """Return the minority class label, or 1 (churned) on a tie."""
    return 1 if sizes[1] <= sizes[0] else 0


def class_weights(sizes: ClassSizes, weighting: str) -> dict[int, float]:
    """Return the weight per class. 'ratio' and 'balanced' both equalize class totals; 'ratio' keeps negatives at 1."""
    n_negative, n_positive = (max(sizes[label], 1) for label in CLASSES)
    half = sum(sizes.values()) / 2
    weights = {
        "none": (1.0, 1.0),
        "ratio": (1.0, sizes[0] / n_positive),
        "balanced": (half / n_negative, half / n_positive),
    }
    if weighting not in weights:
        raise ValueError(f"Unknown weighting {weighting!r}; choose from {WEIGHTINGS}")
    return dict(zip(CLASSES, weights[weighting]))


def row_weight(sizes: ClassSizes, weighting: str) -> Column:
    weights = class_weights(sizes, weighting)
    return F.when(F.col(LABEL) == 1, weights[1]).otherwise(weights[0])


def mark_undersample(
    df: DataFrame, seed: int = DEFAULT_SEED, key: str = KEY
) -> DataFrame:
    """Add a ``kept`` flag for all minority rows and a random sample of exactly as many majority rows."""
    sampler = StratifiedSampler(df, "undersample", seed, key)
    (is_sampled,) = sampler.winners(dict.fromkeys(CLASSES, min(sampler.sizes.values())))
    return df.withColumn("kept", is_sampled)


def minority_neighbours(
    points: DataFrame, search: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Return each minority row's nearest neighbours within the minority class."""
    return search.nearest(
        points.filter(F.col(LABEL) == minority_class(count_by_class(points))),
        SMOTE_NEIGHBOURS,
    )


def _find_unused_prefix(points: DataFrame) -> str:
    """Return a prefix that no existing id starts with, by extending the greatest id with the synthetic prefix."""
    max_id = (
        points.filter(F.col("row_id").startswith(_SYNTHETIC_PREFIX))
        .agg(F.max("row_id"))
        .first()[0]
    )
    return f"{max_id or _SYNTHETIC_PREFIX}-"


def _generate_synthetic_points(
    points: DataFrame, sizes: ClassSizes, search: NeighbourSearch
) -> DataFrame:
    spark = points.sparkSession
    seed = search.seed
    label = minority_class(sizes)
    minority_df = points.filter(F.col(LABEL) == label).select("row_id", "features")
    parents = with_row_number(minority_df.select("row_id"), ["row_id"], "parent_no")
    ranked_ids = F.expr(
        "sort_array(collect_list((neighbour_no, neighbour_id))).neighbour_id AS neighbour_ids"
    )
    neighbours = (
        search.nearest(minority_df, SMOTE_NEIGHBOURS).groupBy("row_id").agg(ranked_ids)
    )

    n_synthetic = abs(sizes[0] - sizes[1])
    samples = spark.range(
        n_synthetic, numPartitions=get_task_count(spark, n_synthetic, _DRAWS_PER_TASK)
    )
    samples = samples.withColumn(
        "parent_no", seeded_choice("id", "parent", seed, sizes[label]) + 1
    )
    pairs = salted_join(
        samples,
        minority_df.join(parents, "row_id").join(neighbours, "row_id"),
        "parent_no",
        "id",
    ).select(
        F.concat(F.lit(_find_unused_prefix(points)), "id").alias("row_id"),
        F.col("row_id").alias("parent_id"),
        F.get(
            "neighbour_ids",
            seeded_choice("id", "neighbour", seed, F.size("neighbour_ids")),
        ).alias("neighbour_id"),
        seeded_fraction("id", "fraction", seed).alias("fraction"),
        F.col("features").alias("start"),
    )
    neighbour_features = minority_df.selectExpr(
        "row_id AS neighbour_id", "features AS end"
    )
    return salted_join(
        truncate_lineage(pairs), neighbour_features, "neighbour_id", "row_id"
    ).selectExpr(
        "* EXCEPT (start, `end`)",
        f"{label} AS {LABEL}",
        "true AS synthetic",
        "zip_with(start, `end`, (a, b) -> a + fraction * (b - a)) AS features",
    )


def smote(points: DataFrame, search: NeighbourSearch = NeighbourSearch()) -> DataFrame:
    """Oversample the minority class with synthetic rows until the classes are balanced.

    Each row is interpolated at a random ``fraction`` between a random minority row, ``parent_id``, and one of its five
    nearest neighbours, ``neighbour_id``. No rows are added if the minority class has fewer than two.
    """
    points = points.withColumn("row_id", F.col("row_id").cast("string"))
    provenance_exprs = (
        "string(NULL) AS parent_id",
        "string(NULL) AS neighbour_id",
        "double(NULL) AS fraction",
    )
    original_df = points.selectExpr(
        "row_id", LABEL, "false AS synthetic", *provenance_exprs, "features"
    )
    sizes = count_by_class(points)
    if min(sizes.values()) < 2 or sizes[0] == sizes[1]:
        return original_df
    synthetic_df = materialize_result(
        points.sparkSession,
        "synthetic",
        lambda: _generate_synthetic_points(points, sizes, search),
    )
    return original_df.unionByName(synthetic_df)


def _find_tomek_links(points: DataFrame, search: NeighbourSearch) -> DataFrame:
    neighbours = search.nearest(points, 1).join(
        points.select("row_id", LABEL), "row_id"
    )
    # A pair has both labels only if its rows are mutual nearest neighbours.
    return (
        neighbours.groupBy(
            F.expr("least(row_id, neighbour_id) AS one"),
            F.expr("greatest(row_id, neighbour_id) AS other"),
        )
        .agg(F.expr(f"min({LABEL}) != max({LABEL}) AS linked"))
        .filter("linked")
        .selectExpr("stack(2, one, other, other, one) AS (row_id, partner_id)")
    )


def mark_tomek_links(
    points: DataFrame, search: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Add ``dropped`` and ``partner_id`` to flag Tomek links: mutual nearest neighbours of opposite classes.

    ``points`` is scanned several times, so materialize it first. The output of :func:`smote` on materialized
    points can be passed directly.
    """
    links = materialize_result(
        points.sparkSession, "links", lambda: _find_tomek_links(points, search)
    )
    joined_df = points.join(broadcast_if_small(links), "row_id", "left")
    return joined_df.selectExpr(
        *points.columns, "partner_id IS NOT NULL AS dropped", "partner_id"
    )


def _apply_smote(points: DataFrame, seed: int) -> DataFrame:
    return smote(points, NeighbourSearch(seed=seed))


def _apply_smote_tomek(points: DataFrame, seed: int) -> DataFrame:
    return mark_tomek_links(
        _apply_smote(points, seed), NeighbourSearch(seed=seed)
    ).filter("NOT dropped")


def _apply_undersampling(points: DataFrame, seed: int) -> DataFrame:
    return mark_undersample(points, seed, key="row_id").filter("kept")


# Strategy name -> (resampling function or None, class weighting).
STRATEGIES = {
    "none": (None, "none"),
    "class_weight": (None, "ratio"),
    "smote": (_apply_smote, "none"),
    "smote_tomek": (_apply_smote_tomek, "none"),
    "random_undersample": (_apply_undersampling, "none"),
}


def validate_strategy(strategy: str) -> None:
    if strategy not in STRATEGIES:
        raise ValueError(
            f"Unknown strategy {strategy!r}; choose from {tuple(STRATEGIES)}"
        )


def rebalance(
    points: DataFrame, strategy: str, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, str]:
    """Apply a named strategy and return the training points (materialized if resampled) and the class weighting."""
    validate_strategy(strategy)
    resample, weighting = STRATEGIES[strategy]
    if not resample:
        return points, weighting
    columns = ("row_id", LABEL, "features")
    return (
        materialize_result(
            points.sparkSession,
            strategy,
            lambda: resample(points, seed).select(*columns),
        ),
        weighting,
    )
