"""Model-agnostic permutation importance: the drop in accuracy when one feature is permuted across rows."""

import statistics
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, seeded_choice, seeded_hash
from holdfast.functions.literals import constant_table
from holdfast.functions.scores import DEFAULT_THRESHOLD, Scorer, predicted
from holdfast.models.trees import MatrixFunction
from holdfast.operators.projection import compute_here
from holdfast.runtime import truncate_lineage, get_task_count
from holdfast.schema import KEY, LABEL

_SHUFFLE_BLOCK_SIZE = 128
_ROWS_PER_TASK = 200_000
_ROWS_PER_MATRIX = 50_000
_RESULT_FIELDS = (
    "feature string, baseline_accuracy double, importance double, importance_std double"
)


def _build_shuffle_blocks(df: DataFrame, n_rows: int, seed: int, key: str) -> DataFrame:
    block_id = seeded_choice(
        key, "deck", seed, max(1, n_rows // _SHUFFLE_BLOCK_SIZE)
    ).alias("deck_no")
    record = F.struct(seeded_hash(key, "deal", seed).alias("_draw"), *df.columns).alias(
        "card"
    )
    return (
        df.select(block_id, record)
        .repartition(get_task_count(df.sparkSession, n_rows, _ROWS_PER_TASK), "deck_no")
        .groupBy("deck_no")
        .agg(F.sort_array(F.collect_list("card")).alias("deck"))
        .select("deck")
    )


def _with_donor_rows(
    df: DataFrame, n_rows: int, repeats: int, seed: int, key: str
) -> DataFrame:
    """Pair each row (``own``) with an array of ``donors``, one per repeat, so that each repeat permutes all rows.

    Rows are hashed into small, randomly ordered blocks, and each repeat rotates every block by one more position.
    Every other row is equally likely to be the donor, and all repeats together need one shuffle and no join.
    """
    donors = (
        f"deck[(place + 1 + {repeat} % greatest(size(deck) - 1, 1)) % size(deck)]"
        for repeat in range(repeats)
    )
    return (
        _build_shuffle_blocks(df, n_rows, seed, key)
        .selectExpr("deck", "posexplode(deck) AS (place, own)")
        .selectExpr("own", f"array({', '.join(donors)}) AS donors")
    )


def _variants(paired: DataFrame, features: Sequence[str], repeats: int) -> DataFrame:
    """Generate row variants with the feature at ``position`` replaced; ``occurs`` flags the repeats that use each one.

    Most features have low cardinality, so variants are deduplicated: a row is scored once per distinct donor value,
    skipping its original value.
    """
    donor_values_sql = ", ".join(
        f"donors[{repeat}]._values[position]" for repeat in range(repeats)
    )
    occurs_sql = ", ".join(f"handed[{repeat}] = value" for repeat in range(repeats))
    permuted_exprs = [
        f"if(position = {i}, donor.{name}, own.{name}) AS {name}"
        for i, name in enumerate(features)
    ]
    return (
        paired.selectExpr("*", "posexplode(own._values) AS (position, own_value)")
        .selectExpr("*", f"array({donor_values_sql}) AS handed")
        .selectExpr("*", "posexplode_outer(handed) AS (repeat, value)")
        .filter("value != own_value AND array_position(handed, value) = repeat + 1")
        .selectExpr(
            "own",
            "position",
            "donors[repeat] AS donor",
            f"array({occurs_sql}) AS occurs",
        )
        .selectExpr(
            "position", "occurs", f"own.{LABEL}", "own.was_right", *permuted_exprs
        )
        .transform(compute_here)
    )


def _compute_permutation_losses(
    blocks: DataFrame, score: MatrixFunction, features: Sequence[str], repeats: int
) -> DataFrame:
    """Count the net correct predictions ``lost`` in each repeat, per batch of blocks and feature ``position``.

    Uses the same donors and variants as :func:`_variants`, but builds them in the Python worker that scores them.
    Each row is therefore serialized to Python once instead of once per variant.
    """

    def count_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = (
                batch["deck"].flatten(),
                batch["deck"].value_lengths().to_numpy(),
            )
            matrix = np.array(
                [rows.field(name).to_numpy(zero_copy_only=False) for name in features],
                dtype=float,
            )
            labels, was_correct = (
                rows.field(name).to_numpy(zero_copy_only=False)
                for name in (LABEL, "was_right")
            )
            block_start = np.repeat(sizes.cumsum() - sizes, sizes)
            block_size = np.repeat(sizes, sizes)
            shifts = 1 + np.arange(repeats)[:, None] % np.maximum(block_size - 1, 1)
            donor_indices = (
                block_start + (np.arange(len(rows)) - block_start + shifts) % block_size
            )
            for position, original in enumerate(matrix):
                permuted, losses = original[donor_indices], np.zeros(
                    donor_indices.shape
                )
                first_occurrence = np.array(
                    [(permuted == values).argmax(axis=0) for values in permuted]
                )
                first_occurrence = np.where(
                    np.isnan(permuted), np.arange(repeats)[:, None], first_occurrence
                )
                to_score = np.flatnonzero(
                    (first_occurrence == np.arange(repeats)[:, None])
                    & (permuted != original)
                )
                for offset in range(0, len(to_score), _ROWS_PER_MATRIX):
                    repeat, row = np.divmod(
                        to_score[offset : offset + _ROWS_PER_MATRIX], len(rows)
                    )
                    variants = matrix.take(row, axis=1)
                    variants[position] = permuted[repeat, row]
                    losses[repeat, row] = was_correct[row] - (
                        (score(variants) > DEFAULT_THRESHOLD) == labels[row]
                    )
                totals = np.nansum(
                    np.take_along_axis(losses, first_occurrence, axis=0), axis=1
                )
                yield pa.record_batch(
                    {"position": [position], "lost": [totals.astype(np.int64)]}
                )

    return blocks.mapInArrow(count_losses, "position bigint, lost array<bigint>")


def permutation_importance(
    df: DataFrame,
    scorer: Scorer,
    features: Sequence[str],
    repeats: int = 10,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
    matrix_scorer: MatrixFunction | None = None,
) -> DataFrame:
    """Return the mean and population standard deviation of each feature's accuracy drop over ``repeats`` permutations.

    ``df`` must have a unique ``key`` and a 0/1 label. For numeric features, a ``matrix_scorer`` equivalent to
    ``scorer`` gives the same result faster.
    """
    is_correct = (predicted() == F.col(LABEL)).cast("int")
    hashes = F.expr(
        f"array({', '.join(f'xxhash64({name})' for name in features)}) AS _values"
    )
    baseline = truncate_lineage(
        scorer(df).select(key, LABEL, *features, is_correct.alias("was_right"))
    )
    n_rows, accuracy = baseline.agg(F.count("*"), F.avg("was_right")).first()

    if matrix_scorer:
        losses = _compute_permutation_losses(
            _build_shuffle_blocks(baseline, n_rows, seed, key),
            matrix_scorer,
            features,
            repeats,
        )
        loss_exprs = [f"lost[{repeat}]" for repeat in range(repeats)]
    else:
        variants = _variants(
            _with_donor_rows(baseline.select("*", hashes), n_rows, repeats, seed, key),
            features,
            repeats,
        )
        losses = scorer(variants).select(
            "position", "occurs", (F.col("was_right") - is_correct).alias("lost")
        )
        loss_exprs = [f"if(occurs[{repeat}], lost, 0)" for repeat in range(repeats)]
    drops = [F.expr(f"sum({loss_expr}) / {max(n_rows, 1)}") for loss_expr in loss_exprs]
    drops_by_feature = dict(losses.groupBy("position").agg(F.array(drops)).collect())
    results = []
    for position, feature in enumerate(features):
        feature_drops = drops_by_feature.get(position, [0.0])
        summary = {
            "importance": statistics.fmean(feature_drops),
            "importance_std": statistics.pstdev(feature_drops),
        }
        results.append({"feature": feature, "baseline_accuracy": accuracy, **summary})
    return constant_table(df.sparkSession, results, _RESULT_FIELDS)
