"""Link large groups of near-duplicates by comparing each set with the group's centre instead of pairwise.

Two sets that each contain most of a third must overlap heavily. One comparison per set against the centre (the
group's majority shingles) therefore proves the links within a *core*, and the similarity join can skip those pairs.
The choice of centre only affects how many pairs are skipped: all pairs not in the same core are still searched exactly.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.set_relations import NO_CORE, RelatedSets
from holdfast.operators.joins import broadcast_if_small
from holdfast.runtime import truncate_lineage

# Number of smallest shingles used as join keys to match a bundle to a centre.
_MARKS = 16
_BUNDLES_PER_SALT = 16
_LONGS = pa.list_(pa.int64())


def _iter_related_sets(
    leaders: pa.Array, all_changes: pa.Array
) -> Iterator[RelatedSets]:
    return (
        RelatedSets.of(leader.values, changes.values)
        for leader, changes in zip(leaders, all_changes)
    )


def _compute_core_centres(bundles: DataFrame) -> DataFrame:
    """Return a ``core`` ID, ``weight`` (bundle count) and ``centre`` for each group with multiple bundles."""

    def compute_consensus(leaders: pa.Array, all_changes: pa.Array) -> pa.Array:
        return pa.array(
            [sets.consensus() for sets in _iter_related_sets(leaders, all_changes)],
            _LONGS,
        )

    return bundles.filter("stands_for > 1").select(
        (F.monotonically_increasing_id() + NO_CORE + 1).alias("core"),
        F.col("stands_for").alias("weight"),
        F.arrow_udf(compute_consensus, "array<bigint>")("leader", "changes").alias(
            "centre"
        ),
    )


def _compute_centre_margins(
    bundles: DataFrame, centres: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each ``bundle`` that matches a centre, return its ``core`` and each set's margin against that centre."""

    def explode_join_keys(shingles_col: str) -> Column:
        return F.explode(F.slice(shingles_col, 1, _MARKS)).alias("mark")

    def get_margins(
        leaders: pa.Array, all_changes: pa.Array, matched_centres: pa.Array
    ) -> pa.Array:
        pairs = zip(_iter_related_sets(leaders, all_changes), matched_centres)
        return pa.array(
            [
                sets.margins(centre.values.to_numpy(), threshold)
                for sets, centre in pairs
            ],
            _LONGS,
        )

    # Map each join key to the highest-weight centre containing it, so a group with several centres converges on one.
    key_owners = centres.select(explode_join_keys("centre"), "weight", "core").groupBy(
        "mark"
    )
    key_owners = truncate_lineage(
        key_owners.agg(F.max(F.struct("weight", "core")).alias("owner"))
    )
    votes = bundles.select("bundle", explode_join_keys("leader")).join(
        broadcast_if_small(key_owners), "mark"
    )
    matches = (
        votes.groupBy("bundle")
        .agg(F.mode("owner", deterministic=True).alias("owner"))
        .select("bundle", "owner.*")
    )
    n_salts = F.ceil(F.col("weight") / _BUNDLES_PER_SALT)
    return (
        bundles.join(
            truncate_lineage(
                matches.select(
                    "bundle", "core", F.pmod("bundle", n_salts).alias("salt")
                )
            ),
            "bundle",
        )
        .join(
            centres.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
            ["core", "salt"],
        )
        .select(
            "bundle",
            "core",
            F.arrow_udf(get_margins, "array<bigint>")(
                "leader", "changes", "centre"
            ).alias("margins"),
        )
    )


def split_bundles_by_core(
    bundles: DataFrame, threshold: Fraction, *, cliques: bool
) -> DataFrame:
    """Split bundles so that each lies either entirely within one ``core`` or outside all cores.

    A core contains the sets guaranteed to link to the set nearest its centre. With ``cliques``, every pair of its sets
    must be guaranteed to link. One input bundle per large group carries the group's bundle count in ``stands_for``.
    """
    centres = truncate_lineage(_compute_core_centres(bundles))
    if centres.isEmpty():
        return bundles.drop("stands_for").withColumn(
            "core", F.lit(NO_CORE).cast("bigint")
        )
    margins = truncate_lineage(_compute_centre_margins(bundles, centres, threshold))
    max_margins = truncate_lineage(
        margins.groupBy("core").agg(F.max(F.array_max("margins")).alias("best"))
    )
    in_core = F.transform(
        "margins", lambda margin: margin >= (0 if cliques else -F.col("best"))
    ).alias("inside")
    membership = truncate_lineage(
        margins.join(broadcast_if_small(max_margins), "core").select(
            "bundle", "core", in_core
        )
    )

    def filter_by_side(column: str) -> Column:
        return F.filter(
            column,
            lambda _, idx: F.col("inside")[idx].eqNullSafe(True) == F.col("side"),
        ).alias(column)

    sides = F.explode(F.coalesce(F.array_distinct("inside"), F.array(F.lit(False))))
    exploded_bundles = bundles.join(membership, "bundle", "left").withColumn(
        "side", sides
    )
    return truncate_lineage(
        exploded_bundles.select(
            F.xxhash64("bundle", "side").alias("bundle"),
            *map(filter_by_side, ("set_ids", "copies", "changes")),
            "leader",
            F.when(F.col("side"), F.col("core")).otherwise(NO_CORE).alias("core"),
        )
    )


def core_links(bundles: DataFrame) -> DataFrame:
    """For each ``set_id`` in a core, return the core's minimum ID (``root``) and other sets' row count (``links``)."""
    members = bundles.filter(F.col("core") != NO_CORE).select(
        "core", F.inline(F.arrays_zip("set_ids", "copies"))
    )
    totals = truncate_lineage(
        members.groupBy("core").agg(
            F.min("set_ids").alias("root"), F.sum("copies").alias("total")
        )
    )
    members_with_totals = members.join(broadcast_if_small(totals), "core")
    return members_with_totals.selectExpr(
        "set_ids AS set_id", "root", "total - copies AS links"
    )
