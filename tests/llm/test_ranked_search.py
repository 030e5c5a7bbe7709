"""Ranked search against scores of every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from dugout.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def by_full_scan(texts, items, most):
    """Scores of all documents in whole numbers, as the search has to find them."""
    held = [(i, c, sum(c.values())) for i, c in ((i, counted(t)) for i, t in texts) if c]
    n_all, length = len(held), sum(n for _, _, n in held)
    holders = Counter(w for _, c, _ in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in held:
            norm = 75 + 25 * n * n_all // length
            score = sum(k * math.floor(1000 * math.log((2 * n_all + 2) / (2 * holders[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 12 * norm)) for w, k in counted(text).items() if w in c)
            if score:
                scores.append((-score, i is not None, i or 0))
        out += [(item, nth + 1, i if known else None, -s) for nth, (s, known, i) in enumerate(sorted(scores)[:most])]
    return sorted(out, key=repr)


def test_reading_stops_early_with_exact_scores():
    """A clear winner is found without reading the long tail of its lists."""
    size = 5000
    owner = np.tile(np.arange(size), 2)
    impact = np.r_[np.arange(size), np.arange(size)[::-1]] + 1
    impact[[7, size + 7]] = 10 ** 6
    lists = ranked_search.ImpactLists(size, owner, np.repeat([3, 8], size), impact)
    found, scores = lists.search(np.array([3, 5, 8]), np.array([2, 9, 1]), 1)
    assert found.tolist() == [7] and scores.tolist() == [3 * 10 ** 6]
