"""Join of texts whose word shingles overlap, through a forest of sorted signatures.

Every tree of the forest lays texts out by its own part of their MinHash
signature.  Texts that share a prefix of the length at which the forest reaches
the target recall form a bucket, and all texts of a bucket are compared with each
other on their full shingle sets.  Large buckets are cut into parts, so that many
tasks share the comparisons, and only counts and one chain of links leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import shingles as sh
from dugout.llm.storage import settle
from dugout.operators.components import connected_components
from dugout.session import ship_package

SIMILARITY = 0.8
RECALL = 0.995
TREES = 16
DEPTH = 8
#: Texts in a part of a large bucket; every part is compared with every other.
PART = 256
#: Shingles that are counted in one matrix product.
COLUMNS = 4096


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Longest prefix that two texts of this similarity share in some tree with this probability."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity ** length) ** trees >= recall:
            return length
    return 1


_NUMBERS = sh.mix(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = _NUMBERS[::2, None].astype(np.uint32) | np.uint32(1)
_SHIFTS = _NUMBERS[1::2, None].astype(np.uint32)


def signature(shingles: np.ndarray) -> bytes:
    """Least value of each hash function, four bytes each; nothing for a text without words."""
    if not len(shingles):
        return b""
    low = shingles.astype(np.uint32)[None, :]
    least = [(low[:, at:at + 512] * _FACTORS + _SHIFTS).min(axis=1) for at in range(0, low.shape[1], 512)]
    return np.minimum.reduce(least).tobytes()


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "key": [hashlib.md5(t.encode()).hexdigest() for t in batch["text"]],
            "signature": [signature(sh.shingles(sh.WORDS.of_text(t))) for t in batch["text"]]})


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [np.unique(sh.shingles(sh.WORDS.of_text(t))) for t in batch["text"]]
        yield pd.DataFrame({"node": batch["node"], "signature": [signature(s) for s in sets],
                            "shingles": [s.tobytes() for s in sets]})


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of every two of these sets."""
    sizes = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), sizes), held > 1
    place = np.cumsum(common) - 1
    owner, column = owner[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), COLUMNS):
        cut = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        has = np.zeros((len(sets), min(COLUMNS, int(common.sum()) - first)), np.float32)
        has[owner[cut], column[cut] - first] = 1
        shared += has @ has.T
    shared = shared.astype(np.float64)
    return shared / (sizes[:, None] + sizes[None, :] - shared)


def _compare(prefix: int, similarity: float):
    """Links within a part of a bucket, or between two parts.

    Returns for every linked node the least node that it is joined with here, and the number of its links.
    A pair that shares several buckets is counted in the first.
    """
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree, low, high = int(key[0]), key[2], key[3]
        nodes, part = rows["node"].to_numpy(), rows["part"].to_numpy()
        near = similarities([np.frombuffer(s, np.uint64) for s in rows["shingles"]]) >= similarity
        near &= (part[:, None] != part[None, :]) if low != high else ~np.eye(len(rows), dtype=bool)
        a, b = np.nonzero(near)
        paths = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(len(rows), TREES, DEPTH)
        new = np.ones(len(a), bool)
        for earlier in range(tree):
            path = paths[:, earlier, :prefix]
            new &= (path[a] != path[b]).any(axis=1)
        into, before = nodes, None
        while before is None or (into != before).any():
            before = into
            into = np.minimum(into, np.where(near, into[None, :], np.iinfo(np.int64).max).min(axis=1))
        linked = near.any(axis=1)
        return pd.DataFrame({"node": nodes, "into": into, "links": np.bincount(a[new], minlength=len(rows))})[linked]
    return links


def _buckets(leaves: DataFrame) -> DataFrame:
    """Members of every bucket of two texts and more: ``tree``, ``path``, ``node`` and the ``size``.

    Buckets of different trees with the same members are one, that of the first tree.
    """
    buckets = (leaves.groupBy("tree", "path").agg(
        F.count("*").alias("size"), F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where("size > 1").groupBy("size", "least", "members").agg(F.min(F.struct("tree", "path")).alias("first")))
    return leaves.join(buckets.select("first.tree", "first.path", "size"), ["tree", "path"])


def _cells(members: DataFrame) -> DataFrame:
    """One row per member and part that its own part is compared with."""
    parts = F.ceil(F.col("size") / PART)
    return (members.select("tree", "path", "node", F.pmod(F.xxhash64("node"), parts).alias("part"),
                           F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
            .select("tree", "path", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "node", "part"))


def _components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node.

    Each node is first merged into its smallest neighbour, which leaves few of the
    links of a large class for the search.
    """
    ends = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
    merged = settle(ends.groupBy("a").agg(F.min("b").alias("into")).select(
        F.col("a").alias("node"), F.least("a", "into").alias("into")), "merged-nodes")
    sides = [merged.select(F.col("node").alias(x), F.col("into").alias(f"of_{x}")) for x in "ab"]
    left = (links.join(sides[0], "a").join(sides[1], "b")
            .select(F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b")).distinct())
    members = left.select("a", F.explode(F.array("a", "b")).alias("into"))
    found = connected_components(members, "into", "a").select("into", "component")
    return merged.join(found, "into").select("node", "component")


def group_near_copies(documents: DataFrame, similarity: float = SIMILARITY,
                      recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``links`` and ``first``.

    Documents are in one class if a chain of links joins them.  A link holds
    between different texts whose sets of five-word shingles, without regard to
    letter case, have at least this Jaccard similarity; ``recall`` is the chance that a pair of
    just this similarity is found.  ``links`` counts all links of the document's text, however
    large its class is; equal texts share a class without a link.  ``first`` marks one
    document per class.  NULL texts count as empty, and texts without words equal only each other.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text"), F.lit("")).alias("text"))
    signed = settle(texts.mapInPandas(_sign, "doc_id long, key string, signature binary")
                    .withColumn("row", F.monotonically_increasing_id()), "signatures")
    # Equal texts are one node, named after their first row.
    nodes = settle(signed.groupBy("key").agg(F.min("row").alias("node"), F.min("doc_id").alias("doc_id")), "nodes")
    width, prefix = 4 * DEPTH, prefix_length(similarity, recall)
    leaves = (signed.where(F.length("signature") > 0).join(nodes.select("node"), F.col("row") == F.col("node"))
              .select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
              .select("tree", F.col("signature").substr(F.col("tree") * width + 1, F.lit(4 * prefix)).alias("path"),
                      "node"))
    members = settle(_buckets(leaves), "near-buckets")

    wanted = members.select("node").distinct().join(nodes, "node")
    fetched = (texts.withColumnRenamed("doc_id", "_id")
               .join(wanted, F.col("_id").eqNullSafe(F.col("doc_id"))).where(F.md5("text") == F.col("key")))
    sets = settle(fetched.select("node", "text").mapInPandas(
        _shingle_sets, "node long, signature binary, shingles binary").dropDuplicates(["node"]), "shingle-sets")

    linked = settle(_cells(members).join(sets, "node").groupBy("tree", "path", "low", "high").applyInPandas(
        _compare(prefix, similarity), "node long, into long, links long"), "near-links")
    classes = _components(linked.where("into < node").select(
        F.col("into").alias("a"), F.col("node").alias("b")).distinct())
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    classed = (nodes.select("key", "node").join(classes, "node", "left").join(counts, "node", "left")
               .select("key", F.coalesce("component", "node").alias("class_id"),
                       F.coalesce("links", F.lit(0)).cast("long").alias("links")))
    # A class is named after its first row, so that row stands for it.
    return signed.join(classed, "key").select(
        "doc_id", "class_id", "links", (F.col("row") == F.col("class_id")).alias("first"), "key")


def drop_near_copies(documents: DataFrame, **limits) -> DataFrame:
    """One document of each class, in the documents' own columns.

    Equal rows are one document; NULL ids are told apart by their text.
    """
    kept = (group_near_copies(documents, **limits).where("first")
            .select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")))
    return (documents.join(kept, F.col("doc_id").eqNullSafe(F.col("_id"))
                           & (F.md5(F.coalesce("text", F.lit(""))) == F.col("_key")))
            .dropDuplicates(["_key"]).select(*documents.columns))
