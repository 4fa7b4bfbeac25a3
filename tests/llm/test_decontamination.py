import random
import re
from collections import defaultdict

import pytest

from holdfast.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)

_ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[pos : pos + window]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for pos in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[pos : pos + size]):
                    matched_positions.update(range(pos, pos + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words), tuple(
            sorted(map(str, matched_ids))
        )


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(window=4, automaton_bytes=800)]
)
def test_contamination_matches_brute_force(spark, rule):
    rng = random.Random(7)
    items = [
        (item_id, make_random_text(rng, rng.choice([2, 7, 12, 13, 14, 20, 45]), "abé"))
        for item_id in range(14)
    ]
    items += [
        items[3],
        (3, make_random_text(rng, 20)),
        (20, items[5][1]),
        (None, make_random_text(rng, 20)),
        (21, "la " * 20),
    ]
    rows = []
    for doc_id in range(200):
        parts = []
        for _, text in rng.sample(items, rng.randint(0, 3)):
            start = rng.choice([0, rng.randrange(20)])
            parts += [
                make_random_text(rng, rng.choice([0, 5, 200])),
                *text.split()[start : start + rng.randint(5, 30)],
            ]
        rows.append(
            (
                doc_id,
                rng.choice([" ", ",\n"]).join(parts).replace("a", rng.choice("aA")),
            )
        )
    rows += (
        make_edge_case_rows(rng, 20_000) + [(None, items[0][1]), (500, "la " * 999)] * 2
    )
    docs_df = documents(spark, rows)
    benchmark_df = spark.createDataFrame([*items, (30, None), (31, "?!")], _ITEM_SCHEMA)

    expected = list(brute_force_contamination(rows, items, rule.window))
    actual = find_contamination(docs_df, benchmark_df, rule).collect()
    assert to_multiset(
        (*row[:4], tuple(row.item_ids)) for row in actual
    ) == to_multiset(expected)
    clean_df = drop_contaminated(docs_df, benchmark_df, rule)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id").collect()) == to_multiset(
        row[:1] for row in expected if not row[3]
    )


def test_question_and_answer_offsets_refer_to_original_text(spark):
    schema = "item_id string, ask string, answer string"
    benchmark_df = spark.createDataFrame(
        [("q1", "Où est la gare?", "tout droit")], schema
    )
    text = "😀😀 — Où   EST, la gare... Tout\ndroit!"
    (row,) = find_contamination(
        documents(spark, [(1, text)]),
        benchmark_df,
        ContaminationRule(fields=("ask", "answer")),
    ).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Où   EST, la gare",
        "Tout\ndroit",
    ]


def test_handles_empty_inputs(spark):
    benchmark_df = spark.createDataFrame([(1, "a b")], _ITEM_SCHEMA)
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark_df.limit(0)
    ).first() == (1, 2, 0, False, [], [])
