import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm import near_duplicates
from holdfast.llm.components import connected_components
from holdfast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from holdfast.llm.set_relations import (
    NO_CORE,
    RelatedSets,
    required_pair_overlap,
    probe_posting_list,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
)


def brute_force_near_duplicates(rows, n, threshold):
    """Compare all pairs and return each row's shingle count, connected component and link count."""
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {
            tuple(words[pos : pos + n])
            for pos in range(max(len(words) - n + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    groups, link_counts = [{i} for i in range(len(rows))], [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                groups[a] | groups[b],
            )
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    return zip(map(len, shingles), groups, link_counts)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    base_text, edited_text, boilerplate = (
        make_random_text(rng, 150),
        make_random_text(rng, 120),
        make_random_text(rng, 90),
    )
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(80)
    ] + [base_text.upper()] * 5
    texts += [edited_text := apply_random_edits(rng, edited_text, 2) for _ in range(40)]
    texts += [
        f"{boilerplate}\n{make_random_text(rng, rng.randint(0, 25))}" for _ in range(50)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)]
    texts += [make_random_text(rng, rng.randint(1, 200)) for _ in range(40)]
    rng.shuffle(texts)
    null_id_row = (None, make_random_text(rng, 30))
    return [
        *enumerate(texts),
        *make_edge_case_rows(rng, 20_000),
        null_id_row,
        null_id_row,
        (None, base_text),
    ]


@pytest.mark.parametrize(
    "n, similarity, sizes",
    [(4, "0.85", {}), (3, "0.75", {"bundle_size": 2_000, "list_size": 16})],
)
def test_groups_and_link_counts_match_brute_force(spark, rows, n, similarity, sizes):
    expected = [
        (
            doc_id,
            n_shingles,
            min({rows[i][0] for i in group} - {None}, default=None),
            n_links,
        )
        for (doc_id, _), (n_shingles, group, n_links) in zip(
            rows, brute_force_near_duplicates(rows, n, Fraction(similarity))
        )
    ]
    assert to_multiset(
        group_near_duplicates(
            documents(spark, rows), n, float(similarity), **sizes
        ).collect()
    ) == to_multiset(expected)


def test_deduplication_keeps_lowest_id_per_group(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, bundle_size=2_000)
    groups = {
        frozenset(group)
        for _, group, _ in brute_force_near_duplicates(rows, 5, Fraction("0.8"))
    }
    expected = [
        min((rows[i] for i in group), key=lambda row: (row[0] is None, row[0] or 0))
        for group in groups
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset(expected)


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of bundle pairs compared by each join during a test."""
    counts, original_fn = [], near_duplicates._answers

    def record_pair_count(bundles, pairs, threshold):
        counts.append(pairs.count())
        return original_fn(bundles, pairs, threshold)

    monkeypatch.setattr(near_duplicates, "_answers", record_pair_count)
    return counts


def test_counts_links_in_dense_cluster_without_comparing_pairs(spark, compared_pairs):
    rng = random.Random(4)
    original = make_random_text(rng, 200)
    docs_df = documents(
        spark,
        [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(1_500)],
    )
    groups_df = group_near_duplicates(docs_df, bundle_size=10_000, list_size=16)
    assert groups_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 1_499, 1_500)
    ]
    assert compared_pairs == [0]


def test_deduplicates_star_cluster_without_comparing_pairs(spark, compared_pairs):
    rng = random.Random(5)
    original = make_random_text(rng, 200)
    texts = [*(apply_random_edits(rng, original, 4) for _ in range(1_500)), original]
    deduplicated_df = drop_near_duplicates(
        documents(spark, list(enumerate(texts))), bundle_size=10_000, list_size=16
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert compared_pairs == [0]


def test_margins_produce_no_false_positive_links():
    rng, threshold = random.Random(6), Fraction(4, 5)
    diffs = [rng.sample(range(90), rng.randrange(14)) for _ in range(200)]
    sets = RelatedSets(
        np.arange(60), np.array(sum(diffs, [])), np.array([len(diff) for diff in diffs])
    )
    margins = sets.margins(np.arange(1, 61), threshold)
    inferred_links = np.triu(margins[:, None] + margins >= 0, 1)
    assert inferred_links.any() and sets.links(sets, threshold)[inferred_links].all()


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_posting_list_skipping_preserves_all_candidate_pairs():
    rng, threshold = random.Random(1), Fraction(4, 5)
    entries = [
        (rng.randint(40, 70), NO_CORE + set_id % 3, rng.randrange(12), set_id)
        for set_id in range(150)
    ]
    assert probe_posting_list(entries, threshold) == {
        (a, b)
        for (size, core, pos, a), (
            other_size,
            other_core,
            other_pos,
            b,
        ) in combinations(entries, 2)
        if core == NO_CORE or core != other_core
        if min(size - pos, other_size - other_pos)
        >= required_pair_overlap(size, other_size, threshold)
    }


def test_similarity_threshold_is_inclusive():
    # The representative set has 20 elements; the other two sets are missing three and four of them.
    sets = RelatedSets(
        np.arange(20), np.array([0, 1, 2, 3, 4, 5, 6]), np.array([0, 3, 4])
    )
    assert sets.links(sets, Fraction(17, 20))[0].tolist() == [False, True, False]


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(200, 300)
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node bigint, root bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )
