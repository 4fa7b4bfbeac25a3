"""Model-agnostic Shapley values, computed from a scorer's outputs alone.

The value of a feature coalition is the mean score of the background rows after replacing those features with the
customer's values.

With few features, all coalitions are scored. Shapley values are a fixed linear combination of those scores, which are
aggregated in the task that computes them. With more features, antithetic permutation sampling is used: each background
row's features are replaced with the customer's one at a time, following random permutations and their reverses.
Permutations are added until the estimated error is within tolerance.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.functions.literals import constant
from holdfast.functions.scores import Scorer
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import top_n_rows
from holdfast.operators.projection import compute_here
from holdfast.runtime import (
    truncate_lineage,
    run_concurrently,
    materialize_result,
    get_task_count,
)
from holdfast.schema import KEY

type Coefficients = dict[int, list[float]]
"""Maps each coalition's bit mask to its coefficient in each feature's Shapley value."""

_log = logging.getLogger(__name__)

EXACT_FEATURES = 8
_MAX_FEATURES = 62
_MAX_BACKGROUND = 1_000

# Coalitions are grouped into families by which of the highest-cardinality features they contain. A family's scores are
# reused across customers that differ only in the features it excludes.
_VARIED_FEATURES = 3
_SCORES_PER_TASK = 40_000_000

# The first pass samples at least _STARTS_PER_PASS background rows, and each later pass doubles the sample. Permutations
# are stratified: split-half differences within each stratum estimate the sampling error, excluding background variance.
_STARTS_PER_PASS = 100
_WALKS_PER_START = 4
_STRATA = 20
_STANDARD_ERRORS = 5
_MAX_PASSES = 30
_BROADCAST_STOPS = 300_000
_STOPS_PER_TASK = 40_000_000


def _exact_shapley_coefficients(count: int) -> Coefficients:
    def weight(n_others: int) -> float:
        return 1 / (count * math.comb(count - 1, n_others))

    return {
        mask: [
            (
                weight(mask.bit_count() - 1)
                if mask >> bit & 1
                else -weight(mask.bit_count())
            )
            for bit in range(count)
        ]
        for mask in range(2**count)
    }


def _coalition_feature_exprs(
    features: Sequence[str], present_template: str, absent_template: str
) -> list[str]:
    """Build one SQL expression per feature, choosing the template by its membership in the coalition ``mask``."""
    return [
        f"if(getbit(mask, {bit}) = 1, {present_template.format(name)}, {absent_template.format(name)}) AS {name}"
        for bit, name in enumerate(features)
    ]


def _background_coalition_values(
    background: DataFrame, features: Sequence[str], family: Coefficients
) -> DataFrame:
    """Return the distinct background values of each coalition's absent features, with their Shapley weights."""
    return (
        background.select(
            "profile",
            F.posexplode(constant(list(family), "array<bigint>")).alias(
                "coalition", "mask"
            ),
        )
        .groupBy(
            "coalition",
            "mask",
            F.expr(
                f"struct({', '.join(_coalition_feature_exprs(features, 'NULL', 'profile.{}'))}) AS filler"
            ),
        )
        .agg((F.count("*") / max(background.count(), 1)).alias("share"))
        .withColumn(
            "weights",
            constant(list(family.values()), "array<array<double>>")[F.col("coalition")],
        )
        .selectExpr(
            "mask",
            *(f"filler.{name} AS _filler_{name}" for name in features),
            *(
                f"share * weights[{bit}] AS _weight_{bit}"
                for bit in range(len(features))
            ),
        )
    )


def _coalition_family_contributions(
    profiles: DataFrame, background: DataFrame, scorer: Scorer, family: Coefficients
) -> DataFrame:
    """Compute a coalition family's contribution to each profile's ``phi`` without shuffling or storing its scores."""
    features = profiles.select("profile.*").columns
    family_mask = reduce(int.__or__, family)
    view = F.expr(
        f"struct({', '.join(_coalition_feature_exprs(features, 'profile.{}', 'NULL'))}) AS view"
    )
    masked = profiles.withColumn("mask", F.lit(family_mask)).select("profile_no", view)
    views = truncate_lineage(
        masked.groupBy("view").agg(F.min("profile_no").alias("_view_no"))
    )
    fill_values = truncate_lineage(
        _background_coalition_values(background, features, family)
    )
    n_views = views.count()
    weight_cols = [f"_weight_{bit}" for bit in range(len(features))]
    model_inputs = (
        views.selectExpr(
            "_view_no", *(f"view.{name} AS _own_{name}" for name in features)
        )
        .repartition(
            get_task_count(
                views.sparkSession, n_views * fill_values.count(), _SCORES_PER_TASK
            ),
            "_view_no",
        )
        .crossJoin(F.broadcast(fill_values))
        .selectExpr(
            "_view_no",
            *weight_cols,
            *_coalition_feature_exprs(features, "_own_{}", "_filler_{}"),
        )
    )
    phi = F.array(
        [F.sum(F.col("score") * F.col(weight)) for weight in weight_cols]
    ).alias("phi")
    values = scorer(model_inputs).groupBy("_view_no").agg(phi)
    if family_mask.bit_count() == len(features):
        return values.withColumnRenamed("_view_no", "profile_no")
    values = truncate_lineage(values.join(views, "_view_no").select("view", "phi"))
    return lookup_join(
        masked, values, "view", "profile_no", size=n_views * len(features)
    ).select("profile_no", "phi")


def _exact_shapley_by_profile(
    scored: DataFrame, background: DataFrame, scorer: Scorer, features: Sequence[str]
) -> DataFrame:
    """Compute the exact ``phi`` for each distinct ``profile``."""
    bits = range(len(features))
    profiles = (
        scored.select("profile")
        .distinct()
        .withColumn("profile_no", F.monotonically_increasing_id())
    )
    profiles = truncate_lineage(profiles)
    n_distinct = profiles.select(
        *(F.approx_count_distinct(F.xxhash64(f"profile.{name}")) for name in features)
    ).first()
    high_cardinality_mask = sum(
        1 << bit
        for bit in sorted(bits, key=lambda bit: -n_distinct[bit])[:_VARIED_FEATURES]
    )
    families: dict[int, Coefficients] = {}
    for mask, weights in _exact_shapley_coefficients(len(features)).items():
        families.setdefault(mask & high_cardinality_mask, {})[mask] = weights
    parts = run_concurrently(
        profiles.sparkSession,
        lambda family: truncate_lineage(
            _coalition_family_contributions(profiles, background, scorer, family)
        ),
        families.values(),
    )
    phi = F.array([F.sum(F.col("phi")[bit]) for bit in bits]).alias("phi")
    return (
        reduce(DataFrame.union, parts)
        .groupBy("profile_no")
        .agg(phi)
        .join(profiles, "profile_no")
        .drop("profile_no")
    )


def _exact_shapley_values(
    scored: DataFrame, background: DataFrame, scorer: Scorer, features: Sequence[str]
) -> DataFrame:
    spark, (base_value,) = (
        scored.sparkSession,
        background.selectExpr("try_divide(sum(score), count(*))").first(),
    )
    attributions = materialize_result(
        spark,
        "profiles",
        lambda: _exact_shapley_by_profile(scored, background, scorer, features),
    )
    joined = lookup_join(
        scored, attributions, "profile", "_key", size=attributions.count()
    )
    return joined.withColumns(
        {"base_value": F.lit(base_value).cast("double"), "error": F.lit(0.0)}
    )


def _sample_permutation_steps(
    background: DataFrame,
    n_background: int,
    n_features: int,
    sample_ids: range,
    seed: int,
) -> DataFrame:
    """Generate the steps of four permutations per sample: one random permutation per split half, plus their reverses.

    A step's score is added for the feature just included and subtracted for the next feature.
    """
    order = f"sort_array(transform(sequence(0, {n_features - 1}), bit -> (xxhash64({seed}, id, bit), bit))).bit"
    return (
        background.sparkSession.range(2 * sample_ids.start, 2 * sample_ids.stop)
        .selectExpr("id", f"explode(array({order}, reverse({order}))) AS walk")
        .selectExpr("*", f"explode(sequence(0, {n_features})) AS step")
        .selectExpr(
            f"int(id div 2 % {n_background} + 1) AS _row_no",
            f"int(id div 2 % {_STRATA}) AS _stratum",
            "1 - 2 * (id % 2) AS _half",
            "aggregate(slice(walk, 1, step), 0L, (mask, bit) -> mask | shiftleft(1L, bit)) AS mask",
            "coalesce(get(walk, step - 1), -1) AS _taken",
            "coalesce(get(walk, step), -1) AS _next",
        )
    )


def _accumulate_sampling_pass(
    pending: DataFrame,
    size: int,
    background: DataFrame,
    scorer: Scorer,
    steps: DataFrame,
) -> DataFrame:
    """Add one sampling pass to each row's ``gains`` and ``squares``. The pass's ``size`` scores are never shuffled."""
    features = pending.select("profile.*").columns
    bits = range(len(features))
    model_inputs = (
        pending.repartition(
            get_task_count(pending.sparkSession, size, _STOPS_PER_TASK), "_key"
        )
        .selectExpr(
            "_key", "profile", f"explode(sequence(0, {_STRATA - 1})) AS _stratum"
        )
        .join(F.broadcast(steps), "_stratum")
        .join(
            F.broadcast(background.selectExpr("_row_no", "profile AS filler")),
            "_row_no",
        )
        .selectExpr(
            "_key",
            "_stratum",
            "_half",
            "_taken",
            "_next",
            *_coalition_feature_exprs(features, "profile.{}", "filler.{}"),
        )
    )
    gains = [
        F.expr(f"score * (int(_taken = {bit}) - int(_next = {bit}))") for bit in bits
    ]
    sums = (
        scorer(compute_here(model_inputs))
        .groupBy("_key", "_stratum")
        .agg(
            F.array([F.sum(gain) for gain in gains]).alias("gain"),
            F.array([F.sum(gain * F.col("_half")) for gain in gains]).alias("gap"),
        )
        .groupBy("_key")
        .agg(
            F.array([F.sum(F.col("gain")[bit]) for bit in bits]).alias("more_gains"),
            F.array([F.sum(F.col("gap")[bit] ** 2) for bit in bits]).alias(
                "more_squares"
            ),
        )
    )
    updates = {
        name: F.zip_with(name, f"more_{name}", lambda acc, x: acc + x)
        for name in ("gains", "squares")
    }
    return pending.join(sums, "_key").withColumns(updates).select(*pending.columns)


def _sampled_shapley_values(
    scored: DataFrame,
    background: DataFrame,
    scorer: Scorer,
    n_features: int,
    tolerance: float,
    seed: int,
) -> DataFrame:
    n_background, base_value = background.agg(
        F.greatest(F.count("*"), F.lit(1)), F.avg("score")
    ).first()
    batch_size = n_background * math.ceil(_STARTS_PER_PASS / n_background)
    steps_per_sample = _WALKS_PER_START * (n_features + 1)
    max_batches = max(1, _BROADCAST_STOPS // (batch_size * steps_per_sample))
    pending = scored.withColumns(
        dict.fromkeys(("gains", "squares"), F.lit([0.0] * n_features))
    )
    n_pending = pending.count()
    sample_ids = range(batch_size)
    results = []
    for pass_no in range(1, _MAX_PASSES + 1):
        steps = _sample_permutation_steps(
            background, n_background, n_features, sample_ids, seed
        )
        totals = _accumulate_sampling_pass(
            pending,
            n_pending * len(sample_ids) * steps_per_sample,
            background,
            scorer,
            steps,
        )
        estimates = truncate_lineage(totals).selectExpr(
            "*",
            f"transform(gains, gain -> gain / {_WALKS_PER_START * sample_ids.stop}) AS phi",
            f"{_STANDARD_ERRORS} * sqrt(array_max(squares)) / {_WALKS_PER_START * sample_ids.stop} AS error",
        )
        exceeds_tolerance = F.coalesce(
            F.nanvl("error", F.lit(0.0)) > tolerance, F.lit(False)
        )
        results.append(
            estimates
            if pass_no == _MAX_PASSES
            else estimates.filter(~exceeds_tolerance)
        )
        pending = estimates.filter(exceeds_tolerance).drop("phi", "error")
        if not (n_pending := pending.count()):
            break
        sample_ids = range(
            sample_ids.stop,
            sample_ids.stop + min(sample_ids.stop, max_batches * batch_size),
        )
    else:
        _log.warning(
            "%d rows are not within %s after %d passes; see their error",
            n_pending,
            tolerance,
            _MAX_PASSES,
        )
    return reduce(DataFrame.union, results).withColumn(
        "base_value", F.lit(base_value).cast("double")
    )


def shapley_values(
    df: DataFrame,
    scorer: Scorer,
    features: Sequence[str],
    *,
    background_size: int = 100,
    tolerance: float = 0.005,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
) -> DataFrame:
    """Return each row's ``key``, ``score``, ``base_value``, Shapley values ``phi`` and ``error``.

    The ``phi`` array sums to ``score - base_value``. ``features`` must list every column the scorer reads. The rows
    with the smallest keys form the background set. ``error`` is 0 for exact values. For sampled values it is five
    times the largest standard error, and each row is sampled until that is within ``tolerance``.
    """
    if len(features) > _MAX_FEATURES or background_size > _MAX_BACKGROUND:
        raise ValueError(
            f"At most {_MAX_FEATURES} features and {_MAX_BACKGROUND} background rows are supported"
        )
    scored = truncate_lineage(
        scorer(df).select(
            F.col(key).alias("_key"), "score", F.struct(*features).alias("profile")
        )
    )
    background = truncate_lineage(
        top_n_rows(scored, ["_key"], background_size, "_row_no")
    )
    if len(features) <= EXACT_FEATURES:
        attributions = _exact_shapley_values(scored, background, scorer, features)
    else:
        attributions = _sampled_shapley_values(
            scored, background, scorer, len(features), tolerance, seed
        )
    return attributions.select(
        F.col("_key").alias(key), "score", "base_value", "phi", "error"
    )
