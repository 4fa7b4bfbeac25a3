import random
import re

import pytest

from holdfast.llm.license_notices import NOTICES, PHRASES
from holdfast.llm.licenses import WORD, scan_licenses
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)


def tokenize(text):
    return re.findall(WORD, (text or "").encode().lower().decode())


def brute_force_license_matches(text, threshold):
    """Compare every block with every notice and check every word position for every phrase."""
    words = tokenize(text)
    stride = max(len(tokenize(template)) for _, template in NOTICES + PHRASES)
    blocks = [
        set(words[start : start + 2 * stride - 1])
        for start in range(0, len(words), stride)
    ]
    matches = []
    for label, template in NOTICES:
        template_words = set(tokenize(template))
        matches += [
            (label, containment)
            for block in blocks
            if (containment := len(block & template_words) / len(template_words))
            >= threshold
        ]
    phrases = [(label, template.split()) for label, template in PHRASES]
    starts = range(len(words))
    phrase_matches = [
        (label, pos)
        for pos in starts
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    matches += [(label, 1.0) for label, _ in phrase_matches]
    labels, phrase_labels = (
        tuple(sorted({label for label, _ in match_list}))
        for match_list in (matches, phrase_matches)
    )
    score = max((containment for _, containment in matches), default=0)
    return (
        len(words),
        labels,
        score,
        phrase_labels,
        tuple(pos for _, pos in phrase_matches),
    )


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_license_scan_matches_brute_force(spark, threshold):
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        parts = []
        for _, template in rng.sample(NOTICES + PHRASES * 3, rng.randint(0, 4)):
            parts.append(make_random_text(rng, rng.randint(0, 30)))
            parts += [word for word in template.split() if rng.random() < 0.9]
        rows.append((doc_id, rng.choice(" \n-").join(parts)))
    rows += (
        make_edge_case_rows(rng)
        + [
            (None, "CC BY-NC cc by nc"),
            (7, "under the MIT licenseé, UNDER THE MIT LICENSE"),
        ]
        * 2
    )
    actual = scan_licenses(documents(spark, rows), threshold=threshold).collect()
    assert to_multiset(
        [tuple(value) if isinstance(value, list) else value for value in row]
        for row in actual
    ) == to_multiset(
        (doc_id, *brute_force_license_matches(text, threshold)) for doc_id, text in rows
    )


def test_distinguishes_notices_and_tolerates_missing_word(spark):
    texts = [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the Apache License, Version 2.0.",
        "Permission is granted, free of charge, to any person\nobtaining a copy of this software",
        "A license is needed under the law.",
    ]
    actual = sorted(scan_licenses(documents(spark, list(enumerate(texts)))).collect())
    assert [row.labels for row in actual] == [["gpl-3"], ["apache-2"], ["mit"], []]
    assert [row.phrase_labels for row in actual] == [[], ["apache-2"], [], []]
    assert 0.9 < actual[2].score < 1


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), notices=[("blank", "...")])
