"""The suffix model's scores against a plain computation, on small texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from panelfill.llm import suffix_model

WORDS = [f"{a}{b}" for a in "abcdefgh" for b in "xyz"]


@pytest.mark.parametrize("symbol_share, carried_share", [(1e-4, 1e-6), (2.0, 1e-6), (2.0, 2.0)])
def test_scores_equal_smoothed_pair_counts(spark, monkeypatch, symbol_share, carried_share):
    """Without upper states only the counts of words and pairs matter.

    The result must not depend on whether the tasks or the shuffle count them.
    """
    monkeypatch.setattr(suffix_model, "SYMBOL_SHARE", symbol_share)
    monkeypatch.setattr(suffix_model, "CARRIED_SHARE", carried_share)
    monkeypatch.setattr(suffix_model, "POWER", 0.0)
    monkeypatch.setattr(suffix_model, "_grow", lambda tree, keys, counts, totals, parents: parents)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 12)))) for i in range(60)]
    rows += [(60, None), (61, "ax unseen by ax"), (62, "unseen"), (7, rows[7][1]), (7, rows[7][1])]
    held = {3, 61, 62}
    got = suffix_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id in (3, 61, 62)").collect()

    sequences = [(i, [None, *(text or "").split(), None]) for i, text in rows]
    n = Counter(w for i, s in sequences if i not in held for w in s[1:])
    pairs = Counter(p for i, s in sequences if i not in held for p in zip(s, s[1:]))
    total = n.total()

    def above(word):
        if symbol_share < 1:
            return (n[word] or 1) / (total + 1)
        return (n[word] + 1) / (total + len(n) + 1)

    def score(s):
        k = suffix_model.WEIGHT
        return sum(math.log10((pairs[a, b] + k * above(b)) / (n[a] + k)) for a, b in zip(s, s[1:]))

    expected = sorted((i, score(s)) for i, s in sequences)
    assert len(got) == len(expected)
    for (i, own), r in zip(expected, sorted(got, key=lambda r: (r.doc_id, r.score))):
        assert (r.doc_id, r.score) == (i, pytest.approx(own, abs=1e-4))
