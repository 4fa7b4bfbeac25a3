import random
from collections import defaultdict
from itertools import pairwise

import pytest

from holdfast.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    source_names = ["B"] * 4 + ["a"] * 300 + ["é"] * 100 + ["z"] * 19 + [None] * 60
    base_rows = [
        (doc_id, make_random_text(rng, rng.randint(1, 40)), name)
        for doc_id, name in enumerate(source_names)
    ]
    return base_rows + [(*row, "a") for row in make_edge_case_rows(rng, 60)]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(documents(spark, rows, "source")).collect()


def redistribute_capped_weights(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        scale = remaining_budget / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        over_cap = {name for name in sizes if weights[name] * scale > 3 * sizes[name]}
        if over_cap <= capped:
            return {
                name: 3 * sizes[name] if name in capped else weights[name] * scale
                for name in sizes
            }
        capped |= over_cap


def test_sources_reach_capped_targets(rows, plan):
    doc_sizes = [
        (doc_id, name, len((text or "").encode().split()))
        for doc_id, text, name in rows
    ]
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in plan
    ) == to_multiset(doc_sizes)
    weights = {"B": 5, "a": 2, "z": 1, "é": 5, None: 2}
    source_sizes = {
        name: sum(size for _, source, size in doc_sizes if source == name)
        for name in weights
    }
    for name, target in redistribute_capped_weights(source_sizes, weights).items():
        source_rows = [row for row in plan if row.source == name]
        assert {row.source_size for row in source_rows} == {source_sizes[name]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.size * len(row.starts) for row in source_rows) - target) < 60
        repeat_counts = {len(row.starts) for row in source_rows if row.size}
        assert max(repeat_counts) <= 3 and max(repeat_counts) - min(repeat_counts) <= 1


def test_stream_is_contiguous_and_interleaves_sources_proportionally(plan):
    schedule = sorted(
        (start, row.size, row.source, row.target)
        for row in plan
        for start in row.starts
    )
    budget = sum(row.size for row in plan)
    cumulative_sizes = defaultdict(int)
    assert schedule[0][0] == 0 and all(
        a[0] + a[1] == b[0] for a, b in pairwise(schedule)
    )
    assert budget - 60 < schedule[-1][0] + schedule[-1][1] <= budget
    virtual_finish_times = []
    for _, size, name, target in schedule:
        cumulative_sizes[name] += size
        virtual_finish_times.append(cumulative_sizes[name] / target)
    assert virtual_finish_times == sorted(virtual_finish_times)


def test_mix_matches_plan_after_reordering_and_repartitioning(
    spark, many_ranges, rows, plan
):
    docs_df = documents(spark, rows[::-1], "source").repartition(7)
    mixed_df = mix_sources(docs_df, position="place")
    assert mixed_df.columns == [*docs_df.columns, "place"]
    assert to_multiset(mixed_df.select("doc_id", "place").collect()) == to_multiset(
        (row.doc_id, start) for row in plan for start in row.starts
    )


def test_named_weights_with_unreachable_budget(spark):
    rows = [
        (1, "word " * 200_000, "long"),
        (2, "c", "short"),
        (3, "d", None),
        (4, None, "mute"),
    ]
    docs_df = documents(spark, rows, "source")
    plan = plan_mix(
        docs_df,
        MixConfig({"long": 1, "short": 2, "mute": 1}, budget_share=9, max_epochs=2),
    ).collect()
    assert [(row.target, len(row.starts)) for row in sorted(plan)] == [
        (400_000, 2),
        (2, 2),
        (0, 0),
        (0, 0),
    ]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert mix_sources(documents(spark, [], "source")).isEmpty()
    with pytest.raises(ValueError):
        MixConfig(weights=(1, -1))
