import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from holdfast.llm.language_id import fit_languages, identify_languages
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)

# Alphabets for three synthetic languages.
_ALPHABETS = {"xa": "abcde", "xb": "cdeéf", "xc": "aefßж"}


def features(word, n):
    padded = f" {word} " if n > 1 else word
    return (
        [padded[pos : pos + n] for pos in range(len(padded) - n + 1)] if n else [word]
    )


def tokenize(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


@pytest.fixture(scope="module")
def training():
    rng = random.Random(6)
    rows = [
        (doc_id, make_random_text(rng, 30, _ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate([*_ALPHABETS, "xb"] * 10)
    ]
    return rows + [
        rows[0],
        (None, None, "xa"),
        (50, "", "mute"),
        (51, "unlabelled words", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_languages(documents(spark, training, "lang"))


def test_scores_match_reference_backoff_model(spark, training, model):
    counts = defaultdict(Counter)
    for _, text, lang in training:
        for n in range(5):
            counts[lang, n].update(
                feature for word in tokenize(text) for feature in features(word, n)
            )

    def score_word(word, lang):
        for n in (0, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, n)
                if any(feature in counts[name, n] for name in _ALPHABETS)
            ]:
                lang_counts = counts[lang, n]
                return fmean(
                    math.log(max(lang_counts[feature] / lang_counts.total(), 1e-7))
                    for feature in known_features
                )
        return 0

    rng = random.Random(7)
    texts = [
        make_random_text(rng, rng.randint(1, 6), "abcdeéfßжz").title() + "!"
        for _ in range(60)
    ]
    for row in identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        words = tokenize(texts[row.doc_id])
        likelihoods = {
            lang: math.exp(fmean(score_word(word, lang) for word in words))
            for lang in _ALPHABETS
        }
        assert likelihoods[row.language] == pytest.approx(max(likelihoods.values()))
        assert row.score == pytest.approx(
            likelihoods[row.language] / sum(likelihoods.values()), abs=1e-5
        )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(8)
    mixed_language_text = f"{make_random_text(rng, 500, _ALPHABETS['xa'])} {make_random_text(rng, 100_000, _ALPHABETS['xc'])}"
    rows = [
        (1, "12 + 3 = 15 😀"),
        (2, "漢字"),
        (3, mixed_language_text),
        (4, "ab" * 50_000),
        *make_edge_case_rows(rng, 10),
    ]
    actual = identify_languages(documents(spark, rows), model).collect()
    assert to_multiset([row.doc_id] for row in actual) == to_multiset(
        row[:1] for row in rows
    )
    languages = {row.doc_id: row.language for row in actual}
    assert [languages[doc_id] for doc_id in (2, 3, 4)] == ["xb", "xc", "xa"]
    assert {languages[doc_id] for doc_id in (1, 9_000, 9_001, 9_002)} == {"und"}
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.language == "und")
        for row in actual
    )


def test_handles_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = fit_languages(documents(spark, [], "lang"))
    assert identify_languages(
        documents(spark, [(1, "abc")]), empty_model
    ).collect() == [(1, "und", 0)]
