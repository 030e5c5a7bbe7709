"""Merkle manifests against trees built whole in memory; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from dugout.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, tree int, place int"


def table(spark, rows):
    """Documents with further columns whose names clash with those of results."""
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)


def hashed(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [hashed(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def expected_roots(rows) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))

    def order(r):
        return r[0] is not None, r[0] or 0, leaf(r)

    roots = {s: root_of([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=order)]) for s in sources}
    return roots | {"all": root_of(list(roots.values()))}


ROWS = [(i, f"s{i % 20}", None, i, f"Text é {i}") for i in range(1, 200)]
ROWS += [(None, None, None, None, None), (500, None, "en", 0, ""), (501, "", "en", 0, " "), (501, "", "en", 0, " "),
         (501, "", "fr", 0, " "), (502, "￿", "en", 9, "x" * 300_000), (503, "\U0001f600", "en", 9, "y")]


def test_roots_and_changed_rows(spark):
    built = manifest.build(table(spark, ROWS))
    roots = expected_roots(ROWS)
    assert built.root == roots["all"]
    same = manifest.verify(built, table(spark, ROWS)).collect()
    assert len(same) == len(ROWS) and all(r.verified and r.folded_root == built.root for r in same)
    assert {r.subroot for r in same} == {v for k, v in roots.items() if k != "all"}
    copy = [(*r[:4], "changed") if r[0] == 7 else r for r in ROWS if r[0] != 8]
    failed = {r.doc_id: r.folded_root for r in manifest.verify(built, table(spark, copy)).collect() if not r.verified}
    assert failed.keys() == {7, 8} and failed[8] is None and failed[7] not in (None, built.root)


def test_trees_higher_than_a_block(spark):
    """More documents than a block has leaves, and a last block with a single one."""
    rows = [(i, "hot", None, None, str(i)) for i in range(manifest.BLOCK + 1)] + [(0, "small", None, None, None)]
    built = manifest.build(table(spark, rows))
    assert built.root == expected_roots(rows)["all"] and len(built.tiers) == 2
    assert manifest.verify(built, table(spark, rows)).where("verified").count() == len(rows)


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_addresses_fill_the_tree_and_keep_subtrees_together(levels):
    places = [manifest.address(d, np.arange(16 ** d), levels) for d in range(levels)]
    assert sorted(np.concatenate(places)) == list(range(manifest.size(levels)))
    if levels == 4:
        parents, leaves = places[2], places[3].reshape(-1, 16)
        assert (leaves == parents[:, None] + np.arange(1, 17)).all()


def test_empty_table(spark):
    built = manifest.build(table(spark, []))
    assert built.root is None and manifest.verify(built, table(spark, ROWS)).count() == 0
