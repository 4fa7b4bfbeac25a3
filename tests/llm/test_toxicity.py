import random

import pytest

from holdfast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)

# Synthetic toxic terms.
_INSULTS = ("zorblax", "QUUXVY", "wüstrüx")
_LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    insults = [rng.choice(_INSULTS) if doc_id % 5 == 0 else "" for doc_id in range(800)]
    return [
        (doc_id, f"{make_random_text(rng, 40)} {insult} {make_random_text(rng, 20)}")
        for doc_id, insult in enumerate(insults)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (9_000, 0),
        (9_005, 0),
        (9_006, 0),
        (123_456, 1),
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)] + edge_case_labels,
        _LABEL_SCHEMA,
    )
    return fit_toxicity(
        documents(spark, corpus + make_edge_case_rows(random.Random(4), 100)), labels_df
    )


def test_classifies_unseen_documents_correctly(spark, corpus, model):
    scores = score_toxicity(documents(spark, corpus[500:]), model).collect()
    assert {row.doc_id for row in scores if row.score >= 0.3} == set(range(500, 800, 5))


def test_drops_long_text_with_trailing_insult_and_keeps_edge_case_rows(spark, model):
    rng = random.Random(5)
    clean_rows = make_edge_case_rows(rng)
    docs_df = documents(
        spark, [*clean_rows, (1, f"{make_random_text(rng, 100_000)} Zorblax")]
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert to_multiset(non_toxic_df.select("doc_id", "text").collect()) == to_multiset(
        clean_rows
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "labels, settings, expected",
    [([], {}, 0.1), ([(0, 1), (5, 1)], {"max_examples": 1}, 0.55)],
)
def test_falls_back_to_prior_when_a_class_is_missing(
    spark, corpus, labels, settings, expected
):
    docs_df = documents(spark, corpus[:6])
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, _LABEL_SCHEMA), **settings
    )
    assert [
        row.score for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([expected] * 6)
