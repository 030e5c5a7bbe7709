"""Operators on small inputs, checked against brute force in plain Python."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from dugout.operators import (
    connected_components,
)


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for n, g in edges:
        find(n)
        by_group.setdefault(g, []).append(n)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in groups.values() for n in ms}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"p{rng.randrange(60):02d}", f"g{rng.randrange(40)}") for _ in range(90)]
    edges += [(f"chain{i:02d}", f"link{i}") for i in range(12)]
    edges += [(f"chain{i + 1:02d}", f"link{i}") for i in range(11)]
    df = spark.createDataFrame(edges + [edges[0]], "node string, grp string")
    got = {r.node: (r.component, r.size)
           for r in connected_components(df, "node", "grp").collect()}
    assert got == _components_brute(edges)


def _maybe(rng, value, share=0.15):
    return None if rng.random() < share else value


def _half_up(num, den, places):
    q = Decimal(num) / Decimal(den)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _measures(rng):
    return [(f"t{rng.randrange(4)}", rng.randrange(2000, 2008), _maybe(rng, rng.randrange(1, 100)))
            for _ in range(40)]
