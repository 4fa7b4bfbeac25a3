import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.induced_sorting import sorted_suffixes
from holdfast.llm.repeated_passages import remove_repeated_passages
from holdfast.llm.spill import RankQueue
from tests.llm.corpora import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
)


def assert_suffix_array_and_lcp(text, limit, memory):
    batches = list(
        sorted_suffixes(np.frombuffer(text + bytes(limit), np.uint8), limit, memory)
    )
    suffix_array, lcp = (np.concatenate(column).tolist() for column in zip(*batches))
    assert suffix_array == sorted(
        range(len(text)), key=lambda pos: text[pos:], reverse=True
    )
    assert lcp[1:] == [
        len(commonprefix([text[a : a + limit], text[b : b + limit]]))
        for a, b in pairwise(suffix_array)
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(b"aab\x00\xff"), min_size=1),
    st.integers(1, 4),
    st.integers(1, 20),
    st.integers(4, 99),
)
def test_induced_sorting_of_short_and_periodic_texts(symbols, repeats, limit, memory):
    assert_suffix_array_and_lcp(bytes(symbols) * repeats, limit, memory)


def test_induced_sorting_of_text_exceeding_memory_limit():
    rng = random.Random(0)
    text = make_random_text(rng, 3_000, "abc")
    assert_suffix_array_and_lcp(
        (text + apply_random_edits(rng, text, 20)).encode(), limit=50, memory=300
    )


def test_rank_queue_pops_in_order_across_pages_and_stops_at_missing_rank():
    queue = RankQueue(100, memory=8)
    ranks = np.random.default_rng(0).permutation(100)
    queue.push(ranks[ranks != 42], 10 * ranks[ranks != 42])
    assert np.concatenate([queue.pop(5) for _ in range(30)]).tolist() == list(
        range(0, 420, 10)
    )
    queue.push(np.array([42]), np.array([420]))
    assert np.concatenate([queue.pop(5) for _ in range(30)]).tolist() == list(
        range(420, 1_000, 10)
    )


def brute_force_repeated_passages(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = [False] * len(text)
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = [True] * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        retained_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


@pytest.mark.parametrize(
    "length, limits",
    [(200, {}), (30, {"max_rivals": 3, "shard_bytes": 2_000, "memory": 500})],
)
def test_passage_removal_matches_brute_force(spark, length, limits):
    rng = random.Random(length)
    base_text = make_random_text(rng, 400)
    shared_passage = make_random_text(rng, 60, "aéü漢")
    min_passage = make_random_text(rng, 99)[:length]
    texts = [apply_random_edits(rng, base_text, 6) for _ in range(5)]
    texts += [
        f"{make_random_text(rng, 50)} {shared_passage} {make_random_text(rng, rng.randint(0, 50))}"
        for _ in range(30)
    ]
    texts += [
        f"<{min_passage}>",
        f"[{min_passage}]",
        f"({min_passage[1:]})",
        min_passage[: length // 2],
        min_passage[length // 2 :],
    ]
    texts += ["x" * length, "y" * (length + 1), "start " + "ab" * 300 + " end"]
    rows = [*enumerate(texts), *make_edge_case_rows(rng, 30_000)]
    actual = remove_repeated_passages(
        documents(spark, rows), length, **limits
    ).collect()
    assert to_multiset(
        (*row[:2], tuple(row.removed), bytes(row.kept)) for row in actual
    ) == to_multiset(brute_force_repeated_passages(rows, length))


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
