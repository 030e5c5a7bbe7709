"""Merkle manifest of a document table: proves which rows a dataset held, and finds changed ones.

Every source has a tree over its documents in id order, and one more tree joins
the sources.  Up to 16 neighbouring nodes hash to one parent.  Trees are stored
in blocks of aligned subtrees, three levels high, and the roots of blocks are the
leaves of the next blocks up, so no task ever holds a whole tree.

Within a block, nodes lie in van Emde Boas order: the tree is split at half its
height, the upper part is stored first and then every lower subtree in one
piece, each laid out the same way.  A walk from leaf to root so touches few
stretches of memory, whatever their size.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.storage import settle
from dugout.session import ship_package

FAN = 16
HEIGHT = 3
#: Leaves of a full block.
BLOCK = FAN ** HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 32
#: Name of the tree that joins the sources; sources are named by ``_tree``.
TOP = "sources"

_BLOCKS = "tree string, block long, of_tree long, root string, nodes binary"


def size(levels: int) -> int:
    """Nodes of a complete tree with this many levels."""
    return (FAN ** levels - 1) // (FAN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places in van Emde Boas order of the nodes ``index`` at a depth (the root's is 0) of a complete tree."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    subtree, inner = np.divmod(index, FAN ** (depth - upper))
    return size(upper) + subtree * size(levels - upper) + address(depth - upper, inner, levels - upper)


def levels_for(nodes: int) -> int:
    """Levels of the block that holds one of ``nodes`` leaves of a tree."""
    levels = 1
    while levels <= HEIGHT and FAN ** (levels - 1) < nodes:
        levels += 1
    return levels


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Subtree:
    """One block: the nodes of an aligned subtree of which ``count`` leaves are in use."""

    def __init__(self, count: int, levels: int, nodes: np.ndarray):
        self.levels, self.nodes = levels, nodes
        self.widths = [-(-count // FAN ** (levels - 1 - depth)) for depth in range(levels)]

    @classmethod
    def build(cls, leaves: list[str], levels: int) -> Subtree:
        tree = cls(len(leaves), levels, np.zeros((size(levels), DIGEST), np.uint8))
        row = "".join(leaves)
        for depth in range(levels - 1, -1, -1):
            if depth < levels - 1:
                row = "".join(digest(row[i:i + 2 * DIGEST * FAN]) for i in range(0, len(row), 2 * DIGEST * FAN))
            places = address(depth, np.arange(tree.widths[depth]), levels)
            tree.nodes[places] = np.frombuffer(bytes.fromhex(row), np.uint8).reshape(-1, DIGEST)
        return tree

    def row(self, depth: int) -> str:
        """Digests of all used nodes at a depth, one after the other."""
        return self.nodes[address(depth, np.arange(self.widths[depth]), self.levels)].tobytes().hex()

    def proofs(self) -> list[str]:
        """For every leaf, the siblings before and after it (``before:after``) on each level, joined by ``/``."""
        step, above = 2 * DIGEST, [""]
        for depth in range(1, self.levels):
            row, below = self.row(depth), []
            for i in range(self.widths[depth]):
                run = i // FAN * FAN * step
                own = f"{row[run:i * step]}:{row[(i + 1) * step:run + FAN * step]}"
                below.append(join_proofs(own, above[i // FAN]))
            above = below
        return above


def join_proofs(lower: str, upper: str) -> str:
    return f"{lower}/{upper}" if lower and upper else lower or upper


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its siblings lead to."""
    for level in proof.split("/") if proof else ():
        before, after = level.split(":")
        leaf = digest(before + leaf + after)
    return leaf


def leaf_digest() -> Column:
    """SHA-256 of a document: each field is ``-`` if NULL, else its length in bytes, a colon and its value."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def _leaves(documents: DataFrame) -> DataFrame:
    """``tree`` (names the source; NULL comes first in order), ``doc_id`` and ``leaf`` of every document."""
    return documents.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                            F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"),
                            leaf_digest().alias("leaf"))


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` and the tree's number of rows, ``of_tree``.

    Rows are numbered per sorted range and shifted by the counts of the ranges before, so that a tree with most
    of the rows never meets in one task.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    kept = settle(ordered.withColumn("_row", F.monotonically_increasing_id())
                  .withColumn("_part", F.shiftright("_row", 33)), "manifest-order")
    parts = kept.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = settle(parts.select("tree", "_part", F.sum("_n").over(of_tree).alias("of_tree"),
                                 (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")),
                    "manifest-ranges")
    return kept.join(shifts, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop(
        "_row", "_part", "_shift")


def _build(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    first = rows.iloc[0]
    tree = Subtree.build(rows["leaf"].tolist(), levels_for(first["of_tree"]))
    return pd.DataFrame({"tree": [first["tree"]], "block": [first["place"] // BLOCK], "of_tree": [first["of_tree"]],
                         "root": [tree.nodes[0].tobytes().hex()], "nodes": [tree.nodes.tobytes()]})


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over the given leaves, then blocks over the roots of those, until every tree has one root."""
    tiers: list[DataFrame] = []
    while True:
        blocks = settle(nodes.select("tree", "place", "of_tree", "leaf").groupBy(
            "tree", F.expr(f"place div {BLOCK}")).applyInPandas(_build, _BLOCKS), "manifest-blocks")
        tiers.append(blocks)
        tall = blocks.where(F.col("of_tree") > BLOCK)
        if not tall.limit(1).count():
            return tiers
        nodes = tall.select("tree", F.col("block").alias("place"), F.col("root").alias("leaf"),
                            F.expr(f"(of_tree + {BLOCK - 1}) div {BLOCK}").alias("of_tree"))


def _open(block: pd.Series) -> tuple[str, list[str]]:
    """Digests of a stored block's leaves in a row, and their proofs up to the root of all."""
    levels = levels_for(block["of_tree"])
    nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, DIGEST)
    tree = Subtree(min(BLOCK, block["of_tree"] - block["block"] * BLOCK), levels, nodes)
    return tree.row(levels - 1), [join_proofs(p, block["proof"]) for p in tree.proofs()]


def _descend(_: tuple, blocks: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    if not len(blocks) or not len(nodes):
        return pd.DataFrame(columns=["name", "place", "leaf", "subroot", "proof"])
    row, proofs = _open(blocks.iloc[0])
    at = (nodes["place"] % BLOCK).tolist()
    return pd.DataFrame({
        "name": nodes["name"], "place": nodes["place"], "subroot": blocks["subroot"].iloc[0],
        "leaf": [row[2 * DIGEST * i:2 * DIGEST * (i + 1)] for i in at], "proof": [proofs[i] for i in at]})


def _proofs(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Proofs of the nodes (``tree``, ``place``, ``name``) that are leaves of ``blocks``, whose own proofs are known."""
    found = (blocks.groupBy("tree", "block").cogroup(nodes.groupBy("tree", F.expr(f"place div {BLOCK}")))
             .applyInPandas(_descend, "name string, place long, leaf string, subroot string, proof string"))
    return settle(found, "manifest-proofs")


def _below(lower: DataFrame, blocks: DataFrame) -> DataFrame:
    """The blocks of one tier with the proofs of their roots, taken from the blocks above."""
    found = _proofs(blocks, lower.select("tree", F.col("block").alias("place"), F.col("tree").alias("name")))
    return lower.join(found.select(F.col("name").alias("tree"), F.col("place").alias("block"), "subroot", "proof"),
                      ["tree", "block"])


@dataclass(frozen=True)
class Manifest:
    """Written blocks of all trees.

    ``documents`` has the ``tree``, ``place``, ``doc_id`` and ``leaf`` of every row, ``sources`` the place of every
    source among all; ``tiers`` and ``top`` hold the blocks of the sources' trees and of the tree that joins them.
    """

    documents: DataFrame
    sources: DataFrame
    tiers: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def build(documents: DataFrame) -> Manifest:
    """The manifest of a table with the columns ``FIELDS``; others are left out.

    NULL is told apart from every value, and a NULL source is a source of its own, the first.  Repeated ids are
    ordered by their digests, and repeated rows are leaves of their own.  An empty table has no root.
    """
    ship_package(documents.sparkSession)
    number = F.expr("try_cast(doc_id AS bigint)")
    leaves = settle(_leaves(documents), "manifest-leaves")
    placed = settle(_placed(leaves, [number, F.col("leaf")]), "manifest-documents")
    tiers = _tiers(placed)
    subroots = tiers[0].where(F.col("of_tree") <= BLOCK).select("tree", "root")
    for blocks in tiers[1:]:
        subroots = subroots.unionByName(blocks.where(F.col("of_tree") <= BLOCK).select("tree", "root"))
    sources = settle(_placed(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"),
                                             F.col("root").alias("leaf")), [F.col("name")]), "manifest-sources")
    top = _tiers(sources)
    last = top[-1].select("root").first()
    return Manifest(placed, sources, tiers, top, last and last["root"])


def _proved_blocks(manifest: Manifest) -> DataFrame:
    """The lowest blocks of all sources, each with the ``proof`` of its root and the source's ``subroot``."""
    blocks = manifest.top[-1].withColumns({"proof": F.lit(""), "subroot": F.lit("")})
    for lower in reversed(manifest.top[:-1]):
        blocks = _below(lower, blocks)
    sources = _proofs(blocks, manifest.sources.select("tree", "place", "name")).select(
        F.col("name").alias("tree"), F.col("leaf").alias("subroot"), "proof")
    blocks = None
    for lower in reversed(manifest.tiers):
        # The block that holds a whole source follows on the tree of sources, all others on the blocks above.
        highest = lower.where(F.col("of_tree") <= BLOCK).join(sources, "tree")
        blocks = highest if blocks is None else highest.unionByName(
            _below(lower.where(F.col("of_tree") > BLOCK), blocks))
    return blocks


def _check(_: tuple, blocks: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    _, proofs = _open(blocks.iloc[0])
    subroot, out = blocks["subroot"].iloc[0], []
    for doc_id, leaf, place, found in nodes[["doc_id", "leaf", "place", "found"]].itertuples(index=False):
        proof = proofs[place % BLOCK]
        folded = None if found is None else fold(found, proof)
        siblings = proof.replace("/", "").replace(":", "")
        out.append((doc_id, leaf, subroot, digest(siblings), folded))
    return pd.DataFrame(out, columns=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def verify(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Check a later copy of the documents against the manifest, one row per document of the manifest.

    Returns ``doc_id``, its stored ``leaf``, the source's ``subroot``, ``root``, ``proof_sha256`` (of all siblings
    from leaf to root), ``folded_root`` (what the copy's row and those siblings lead to) and ``verified``, whether
    that is the root.  Rows are matched by source and id.  A row that the copy lacks has no folded root and is not
    verified.  Of repeated ids, an equal row is matched if there is one.
    """
    now = settle(_leaves(copy), "manifest-copy")
    same = now.distinct().withColumn("same", F.lit(True))
    other = now.groupBy("tree", "doc_id").agg(F.min("leaf").alias("other"))
    nodes = (manifest.documents.join(same, ["tree", "doc_id", "leaf"], "left").join(other, ["tree", "doc_id"], "left")
             .select("tree", "doc_id", "place", "leaf", F.when(F.col("same"), F.col("leaf")).otherwise(
                 F.col("other")).alias("found")))
    checked = (_proved_blocks(manifest).groupBy("tree", "block")
               .cogroup(nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))).applyInPandas(
                   _check, "doc_id string, leaf string, subroot string, proof_sha256 string, folded_root string"))
    root = F.lit(manifest.root).cast("string")
    return checked.select(
        F.expr("try_cast(doc_id AS bigint)").alias("doc_id"), "leaf", "subroot", root.alias("root"), "proof_sha256",
        "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
