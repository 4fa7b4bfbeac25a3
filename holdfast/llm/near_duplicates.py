"""Exact Jaccard similarity self-join on word shingles, with linked documents grouped into connected components.

1. Deduplicate identical shingle sets, and prune sets with too many unique shingles to reach the threshold. Counting
   a fixed slice of the hash range across all documents is enough to prune most of them.
2. Group sets with the same smallest shared shingle into size-bounded *bundles*, delta-encoded against a leader set.
3. Compare each group of many bundles with its centre. This resolves the links within its *core* in linear time.
4. Build an inverted index on each set's prefix, rarest shingles first. Probe the posting lists block by block, with
   positional filtering, to find candidate bundle pairs that may contain additional links.
5. Verify each candidate pair using the overlap of its leaders. Tasks emit only each set's link count and smallest
   reachable set id, never the individual pairs.

Shingles are compared by 63-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from holdfast.llm.arrays import (
    HASH_MULTIPLIER,
    list_array,
    lengths_to_offsets,
    run_start_mask,
    struct_array,
)
from holdfast.llm.batches import small_batches, make_text_udf
from holdfast.llm.components import connected_components
from holdfast.llm.cores import core_links, split_bundles_by_core
from holdfast.llm.documents import keyed_rows, row_key, sanitize_text
from holdfast.llm.set_relations import (
    NO_CORE,
    RelatedSets,
    choose_medoid,
    overlap_lower_bound,
    probe_posting_list,
    bipartite_component_ids,
)
from holdfast.operators.joins import broadcast_if_small
from holdfast.runtime import truncate_lineage, materialize_durable, temporary_results

# Number of a set's smallest shingles considered when choosing its bundling key (``home``).
_HOME_CHOICES = 16
# Fixed per-set overhead in a bundle's size. Bounds the sets per bundle, and therefore a bundle pair's link matrix.
_SET_WEIGHT = 256
_LONGS = pa.list_(pa.int64())


def _shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array and offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[encoded.indices] > 0
    vocabulary = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    words = vocabulary[encoded.indices][is_word]
    offsets = lengths_to_offsets(is_word)[tokens.offsets]
    n_words = np.diff(offsets)
    remaining = np.repeat(offsets[1:], n_words) - np.arange(len(words))
    hashes = np.zeros_like(words)
    for shift in range(n):
        hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER + np.roll(words, -shift) * (
            remaining > shift
        )
    hashes = (
        hashes[remaining >= np.repeat(np.minimum(n_words, n), n_words)] >> 1
    ).view(np.int64)
    offsets = lengths_to_offsets(np.maximum(n_words - n + 1, n_words > 0))
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_new = np.append(run_start_mask(hashes), True)
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def _build_shingle_profiles(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Profile each row's shingle set: ``size``, ``digest``, ``lowest`` shingles, and hash-range sample (``probe``)."""
    slice_end = int(min(1, Fraction(8, 5) * (1 - threshold)) * (2**63 - 1))

    def profile_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_sets(texts, n)
        in_slice = hashes < slice_end
        return struct_array(
            size=np.diff(offsets),
            digest=pa.array(
                [
                    xxh3_128_digest(hashes[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                pa.binary(),
            ),
            lowest=pc.list_slice(list_array(hashes, offsets), 0, _HOME_CHOICES),
            probe=list_array(hashes[in_slice], lengths_to_offsets(in_slice)[offsets]),
        )

    profile_udf = make_text_udf(
        profile_texts,
        "size bigint, digest binary, lowest array<bigint>, probe array<bigint>",
    )
    profiles = docs.select(
        row_key(), "doc_id", profile_udf(sanitize_text()).alias("profile")
    )
    return profiles.select(
        F.monotonically_increasing_id().alias("row_no"), "key", "doc_id", "profile.*"
    )


def _find_candidate_sets(
    profiles: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sets that may have a link, each with a row ``key`` and its smallest shared shingle as ``home``."""
    unique_shingle_stats = (
        profiles.select("row_no", F.posexplode("probe").alias("place", "shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("row_no").alias("set_id"),
            F.min("place").alias("place"),
        )
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("n_private"),
            F.expr(f"bit_or(shiftleft(1, least(place, {_HOME_CHOICES}))) AS places"),
        )
    )
    return (
        distinct_sets.join(
            profiles.selectExpr("row_no AS set_id", "key", "size", "lowest"), "set_id"
        )
        .join(unique_shingle_stats, "set_id", "left")
        .filter(
            f"size > 0 AND (size - zeroifnull(n_private)) * {threshold.denominator} >= size * {threshold.numerator}"
        )
        .selectExpr(
            "key",
            "set_id",
            "copies",
            "size",
            "coalesce(get(filter(lowest, (s, place) -> getbit(zeroifnull(places), place) = 0), 0), lowest[0]) AS home",
        )
    )


def _delta_encode_bundles(bundles: pa.Array) -> pa.Array:
    leaders, deltas = [], []
    for bundle in bundles:
        sets = [member.values.to_numpy() for member in bundle.values]
        leaders.append(choose_medoid(sets))
        deltas += [
            np.setxor1d(member, leaders[-1], assume_unique=True) for member in sets
        ]
    offsets = lengths_to_offsets(bundles.value_lengths().to_numpy())
    return struct_array(
        leader=pa.array(leaders, _LONGS),
        changes=list_array(pa.array(deltas, _LONGS), offsets),
    )


def _build_bundles(
    docs: DataFrame, candidate_sets: DataFrame, n: int, bundle_size: int
) -> DataFrame:
    """Build one row per ``bundle`` with its ``set_ids``, their ``copies``, the ``leader``, and per-set ``changes``.

    When a ``home`` key is split across several bundles, the first stores the number of parts in ``stands_for``.
    """
    n_parts = F.ceil(F.sum(F.col("size") + _SET_WEIGHT) / bundle_size).alias("parts")
    skewed_keys = truncate_lineage(
        candidate_sets.groupBy("home").agg(n_parts).filter("parts > 1")
    )
    members = truncate_lineage(
        candidate_sets.join(broadcast_if_small(skewed_keys), "home", "left")
        .withColumn("part", F.expr("pmod(xxhash64(set_id), coalesce(parts, 1))"))
        .selectExpr(
            "key",
            "set_id",
            "copies",
            "xxhash64(home, part) AS bundle",
            "if(part = 0, parts, NULL) AS parts",
        )
    )
    shingle_udf = make_text_udf(
        lambda texts: list_array(*_shingle_sets(texts, n)), "array<bigint>"
    )
    delta_encode_udf = F.arrow_udf(
        _delta_encode_bundles, "leader array<bigint>, changes array<array<bigint>>"
    )
    return (
        docs.select(row_key(), sanitize_text())
        .join(broadcast_if_small(members), "key")
        .dropDuplicates(["key"])
        .select(
            "bundle",
            "parts",
            F.struct("set_id", "copies", shingle_udf("text").alias("shingles")).alias(
                "member"
            ),
        )
        .groupBy("bundle")
        .agg(
            F.collect_list("member").alias("members"),
            F.max("parts").alias("stands_for"),
        )
        .withColumn("related", delta_encode_udf("members.shingles"))
        .selectExpr(
            "bundle",
            "members.set_id AS set_ids",
            "members.copies",
            "related.*",
            "stands_for",
        )
    )


def _prefix_index(bundles: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with the minimum prefix ``position`` per ``shingle``, ``bundle`` and set ``size``.

    Shingles are ordered by bundle frequency. Those unique to one bundle sort first and need no posting list.
    """
    bundle_shingles = bundles.select(
        "bundle",
        F.explode(F.array_union("leader", F.flatten("changes"))).alias("shingle"),
    )
    frequencies = truncate_lineage(
        bundle_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ].alias("shared")
    shared = (
        bundle_shingles.join(frequencies, "shingle")
        .groupBy("bundle")
        .agg(sorted_by_frequency)
    )

    def extract_prefixes(
        leaders: pa.Array, all_deltas: pa.Array, all_shared: pa.Array
    ) -> pa.Array:
        bundle_entries = []
        for leader, deltas, ordered in zip(leaders, all_deltas, all_shared):
            entries, ordered = [], ordered.values.to_numpy()
            hash_order = np.argsort(ordered)
            for delta in deltas.values:
                member = np.setxor1d(leader.values, delta.values, assume_unique=True)
                ranks = hash_order.take(
                    np.searchsorted(ordered, member, sorter=hash_order), mode="clip"
                )
                ranks = np.sort(ranks[ordered[ranks] == member])
                size = len(member)
                positions = np.arange(
                    size - len(ranks), size - overlap_lower_bound(size, threshold) + 1
                )
                entries.append(
                    [
                        ordered[ranks[: len(positions)]],
                        np.full(len(positions), size),
                        positions,
                    ]
                )
            bundle_entries.append(np.hstack(entries))
        shingle, size, position = np.hstack(bundle_entries)
        offsets = lengths_to_offsets([entries.shape[1] for entries in bundle_entries])
        return list_array(
            struct_array(shingle=shingle, size=size, position=position), offsets
        )

    prefix_udf = F.arrow_udf(
        extract_prefixes, "array<struct<shingle bigint, size bigint, position bigint>>"
    )
    entries = bundles.join(shared, "bundle").select(
        "bundle", "core", F.inline(prefix_udf("leader", "changes", "shared"))
    )
    return entries.groupBy("shingle", "bundle", "core", "size").agg(
        F.min("position").alias("position")
    )


def _find_long_posting_lists(index: DataFrame, list_size: int) -> DataFrame:
    """Return long posting lists with their ``main_core``, its part count (``core_parts``) and the other ``parts``."""
    largest_core = F.max(
        F.when(F.col("core") != NO_CORE, F.struct("count", "core"))
    ).alias("main")
    list_stats = (
        index.groupBy("shingle", "core")
        .count()
        .groupBy("shingle")
        .agg(F.sum("count").alias("entries"), largest_core)
    )
    return list_stats.filter(F.col("entries") > list_size).selectExpr(
        "shingle",
        "main.core AS main_core",
        f"ceil(zeroifnull(main.count) / {list_size}) AS core_parts",
        f"ceil((entries - zeroifnull(main.count)) / {list_size}) AS parts",
    )


def _candidate_pairs(
    index: DataFrame, threshold: Fraction, list_size: int
) -> DataFrame:
    """Probe the posting lists for candidate pairs of distinct bundles that do not share a core.

    Long lists are split into parts and probed pairwise. Parts of the main core are never paired with each other.
    """
    tiles = (
        index.join(
            broadcast_if_small(
                truncate_lineage(_find_long_posting_lists(index, list_size))
            ),
            "shingle",
            "left",
        )
        .fillna({"parts": 1, "core_parts": 0})
        .filter("parts > 0")
        .selectExpr(
            "*",
            "if(core = main_core, parts + pmod(xxhash64(bundle), core_parts), pmod(xxhash64(bundle), parts)) AS part",
            "explode(sequence(0, parts - 1 + if(core = main_core, 0, core_parts))) AS other",
        )
        .groupBy("shingle", F.least("part", "other"), F.greatest("part", "other"))
        .agg(
            F.collect_list(F.struct("size", "core", "position", "bundle")).alias(
                "entries"
            )
        )
    )

    def probe_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in batch["entries"]:
                fields = (
                    field.to_numpy().tolist() for field in entries.values.flatten()
                )
                if pairs := probe_posting_list(zip(*fields), threshold):
                    yield pa.record_batch(list(zip(*pairs)), ["ours", "theirs"])

    multi_bundle_tiles = tiles.filter(
        "size(array_distinct(entries.bundle)) > 1"
    ).select("entries")
    return multi_bundle_tiles.mapInArrow(
        probe_tiles, "ours bigint, theirs bigint"
    ).distinct()


def _answers(bundles: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return, per bundle pair and linked set, the link count (including copies) and the smallest reachable set id."""

    def unpack_bundle(
        bundle: pa.StructScalar,
    ) -> tuple[np.ndarray, np.ndarray, RelatedSets]:
        set_ids, copies, leader, deltas = (field.values for field in bundle.values())
        return set_ids.to_numpy(), copies.to_numpy(), RelatedSets.of(leader, deltas)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for left, right in zip(batch["first"], batch["second"]):
                left_ids, left_copies, left_sets = unpacked = unpack_bundle(left)
                right_ids, right_copies, right_sets = (
                    unpack_bundle(right) if right.is_valid else unpacked
                )
                link_matrix = left_sets.links(right_sets, threshold)
                left_roots, right_roots = bipartite_component_ids(
                    link_matrix, left_ids, right_ids
                )
                results.append([left_ids, left_roots, link_matrix @ right_copies])
                results.append(
                    [right_ids, right_roots, left_copies @ link_matrix * right.is_valid]
                )
            columns = np.hstack(results)
            yield pa.record_batch(
                list(columns[:, columns[2] > 0].copy()), ["set_id", "root", "links"]
            )

    packed = bundles.withColumn(
        "whole", F.struct("set_ids", "copies", "leader", "changes")
    )
    payloads = packed.select("bundle", "whole")
    cross_pairs = pairs.join(payloads.toDF("ours", "first"), "ours").join(
        payloads.toDF("theirs", "second"), "theirs"
    )
    self_pairs = packed.filter(f"size(set_ids) > 1 AND core = {NO_CORE}").selectExpr(
        "whole AS first", "NULL AS second"
    )
    return (
        cross_pairs.select("first", "second")
        .union(self_pairs)
        .mapInArrow(verify_pairs, "set_id bigint, root bigint, links bigint")
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    n: int,
    similarity: float,
    bundle_size: int,
    list_size: int,
    *,
    count_links: bool,
) -> DataFrame:
    """Return each row's duplicate group, ``key`` and ``is_first`` flag, plus ``n_links`` if ``count_links`` is set."""
    if n < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    with temporary_results(docs.sparkSession), small_batches(docs.sparkSession):
        profiles = truncate_lineage(_build_shingle_profiles(docs, n, threshold))
        distinct_sets = truncate_lineage(
            profiles.groupBy("digest").agg(
                F.min("row_no").alias("set_id"),
                F.count("*").alias("copies"),
                F.min(
                    F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
                ).alias("first"),
            )
        )
        bundles = truncate_lineage(
            _build_bundles(
                docs,
                truncate_lineage(
                    _find_candidate_sets(profiles, distinct_sets, threshold)
                ),
                n,
                bundle_size,
            )
        )
        bundles = split_bundles_by_core(bundles, threshold, cliques=count_links)
        pairs = _candidate_pairs(
            truncate_lineage(_prefix_index(bundles, threshold)), threshold, list_size
        )
        links = truncate_lineage(
            _answers(bundles, pairs, threshold).union(core_links(bundles))
        )

        roots = connected_components(
            links.filter("root < set_id").selectExpr("set_id AS node", "root")
        )
        distinct_sets = truncate_lineage(
            distinct_sets.join(
                links.groupBy("set_id").agg(F.sum("links").alias("links")),
                "set_id",
                "left",
            )
            .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .selectExpr(
                "digest",
                "first",
                "coalesce(root, set_id) AS root",
                "zeroifnull(links) + copies - 1 AS links",
            )
        )
        representatives = truncate_lineage(
            distinct_sets.groupBy("root").agg(F.min("first").alias("first"))
        )
        groups = profiles.join(
            distinct_sets.drop("first").join(representatives, "root"), "digest"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size > 0, first.doc_id, doc_id) AS component_id",
            "if(size > 0, links, 0) AS n_links",
            "key",
            "size = 0 OR key = first.key AS is_first",
        )
        return materialize_durable(
            groups if count_links else groups.drop("n_links"), "near-duplicates"
        )


def group_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    *,
    bundle_size: int = 2**18,
    list_size: int = 1_024,
) -> DataFrame:
    """Link and group documents with a Jaccard similarity of at least ``similarity`` on shingles of ``words`` words.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``n_links``
    (the number of other rows linked directly). Text is ASCII-lowercased and split on ASCII whitespace. A text shorter
    than ``words`` words has one shingle; null or blank text has no shingles and no links. Duplicate rows are linked
    like any other copies, and a group whose ids are all null has a null ``component_id``.

    ``bundle_size`` is the target number of shingles per bundle and ``list_size`` the target number of entries per
    posting list part; neither affects the result. In a large group, documents within half the distance threshold of
    its centre are processed in linear time. To count their links, the others are compared with every bundle in the
    group that passes the filters.
    """
    return _assign_duplicate_groups(
        docs, words, similarity, bundle_size, list_size, count_links=True
    ).drop("key", "is_first")


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    *,
    bundle_size: int = 2**18,
    list_size: int = 1_024,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each group found by :func:`group_near_duplicates`.

    Links are not counted, so documents within the distance threshold of a large group's medoid take linear time.
    """
    representatives = (
        _assign_duplicate_groups(
            docs, words, similarity, bundle_size, list_size, count_links=False
        )
        .filter("is_first")
        .select("key")
    )
    return (
        keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(representatives.distinct(), "key")
        .select("row.*")
    )
