"""Ranked lexical search by sequential reads of impact-sorted lists.

Every block of documents gets one list per query term, the documents with the
greatest impact first.  Lists are only ever read from the front (no random
access).  What was read of a document is the lower end of its score; the impacts
that come next in the lists where it has not turned up yet bound the upper end.
Reading goes on until no unread document can enter the result and every score
in it is exact, ties included.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.storage import settle
from dugout.session import ship_package

TOP = 20
#: Entries read from every list at first; each further round reads four times as many.
FIRST_READ = 256
#: Queries are answered in groups of about this many characters, so that their terms fit in every worker.
QUERY_CHARS = 32 << 20
#: Tasks whose results are merged with each other before all are.
MERGED = 256

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case, as UTF-8."""
    return text.encode().translate(_FOLD).split()


def weight(documents: int, holders: int) -> int:
    """How much a term counts that this many of the documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class ImpactLists:
    """The documents of one block by term, greatest impact first.

    ``owner``, ``term`` and ``impact`` have one entry per document and term in it; no pair occurs twice.
    """

    def __init__(self, size: int, owner: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((-impact, term))
        self.size, self.owner, self.impact = size, owner[order], impact[order]
        self.terms, first = np.unique(term[order], return_index=True)
        self.bounds = np.append(first, len(order))

    def search(self, wanted: np.ndarray, weights: np.ndarray, most: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``most`` best with a score of at least ``floor``, and exact scores.

        A document's score is the sum of weight times impact over the wanted terms.  More than ``most``
        documents are returned if the last place is shared.
        """
        held = np.isin(wanted, self.terms)
        place, weights = np.searchsorted(self.terms, wanted[held]), weights[held]
        at, end = self.bounds[place].copy(), self.bounds[place + 1]
        low, seen = np.zeros(self.size, np.int64), np.zeros((len(place), self.size), bool)
        ahead = weights * self.impact[at] if len(at) else np.zeros(0, np.int64)
        pool, closed, step = np.zeros(0, np.int64), False, FIRST_READ
        while True:
            # Once no unread document can enter, only lists that could still change a result are read.
            useful = ahead > 0
            if closed:
                useful &= ~seen[:, pool].all(axis=1)
            if not useful.any():
                keep = low[pool] >= floor
                return pool[keep], low[pool[keep]]
            for t in np.flatnonzero(useful):
                stop = min(at[t] + step, end[t])
                found = self.owner[at[t]:stop]
                low[found] += weights[t] * self.impact[at[t]:stop]
                seen[t, found] = True
                at[t] = stop
                ahead[t] = weights[t] * self.impact[stop] if stop < end[t] else 0
            step *= 4
            pool = pool if closed else np.flatnonzero(low)
            limit = floor
            if len(pool) > most:
                limit = max(floor, int(np.partition(low[pool], -most)[-most]))
            high = low[pool] + ahead.sum()
            for t in np.flatnonzero(ahead):
                high -= ahead[t] * seen[t, pool]
            pool = pool[high >= limit]
            closed = closed or int(ahead.sum()) < limit


def _count(numbers: dict[bytes, int]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = terms(text)
                times = [(numbers[t], n) for t, n in Counter(found).items() if t in numbers]
                rows.append((len(found), [t for t, _ in times], [n for _, n in times]))
            yield pd.DataFrame(rows, columns=["n", "terms", "times"]).assign(doc=batch["doc"], known=batch["known"])[
                ["doc", "known", "n", "terms", "times"]]
    return count


def _best(scores: np.ndarray, docs: np.ndarray, known: np.ndarray, most: int) -> np.ndarray:
    return np.lexsort((docs, known, -scores))[:most]


def _search(queries: list[tuple[int, np.ndarray, np.ndarray]], documents: int, length: int, most: int):
    """Best documents of one partition for every query of (number, terms, weights)."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
        best = {number: empty for number, _, _ in queries}
        for batch in batches:
            sizes = batch["terms"].map(len).to_numpy(np.int64)
            if not sizes.sum():
                continue
            owner = np.repeat(np.arange(len(batch)), sizes)
            term = np.concatenate(batch["terms"].to_numpy()).astype(np.int64)
            times = np.concatenate(batch["times"].to_numpy()).astype(np.int64)
            norm = 75 + 25 * batch["n"].to_numpy(np.int64) * documents // length
            lists = ImpactLists(len(batch), owner, term, 1_000_000_000 * times // (1000 * times + 12 * norm[owner]))
            docs, known = batch["doc"].to_numpy(np.int64), batch["known"].to_numpy(bool)
            for number, wanted, weights in queries:
                before = best[number]
                floor = int(before[0][-1]) if len(before[0]) == most else 1
                rows, scores = lists.search(wanted, weights, most, floor)
                if len(rows):
                    both = [np.concatenate(x) for x in zip(before, (scores, docs[rows], known[rows]))]
                    order = _best(*both, most)
                    best[number] = tuple(x[order] for x in both)
        found = [pd.DataFrame({"query": number, "doc": docs, "known": known, "score": scores})
                 for number, (scores, docs, known) in best.items() if len(scores)]
        if found:
            yield pd.concat(found)
    return search


def rank_documents(documents: DataFrame, queries: DataFrame, most: int = TOP) -> DataFrame:
    """The ``most`` best documents for each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``.  A term counts the more,
    the fewer documents hold it and the more often it occurs in a text, less so in a long text.  All scores are
    above 0 and exact; equal ones go by ascending ``doc_id``, NULL first.  NULL and empty texts are never found,
    nor do they find anything.  Repeated documents each have a rank of their own.  Equal rows of ``queries``
    count once, and different texts under one ``item_id`` are ranked apart from each other.
    """
    spark = documents.sparkSession
    ship_package(spark)
    asked = settle(queries.where("text IS NOT NULL").select("item_id", "text").distinct()
                   .withColumn("query", F.monotonically_increasing_id()), "search-queries")
    groups = (asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // QUERY_CHARS + 1
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
                             F.col("doc_id").isNotNull().alias("known"), F.coalesce("text", F.lit("")).alias("text"))
    found = None
    for group in range(groups):
        some = asked.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group)
        part = _answer(texts, [(r["query"], terms(r["text"])) for r in some.collect()], most)
        found = part if found is None else found.unionByName(part)

    def cut(rows: DataFrame, *keys) -> DataFrame:
        order = Window.partitionBy("query", *keys).orderBy(F.desc("score"), "known", "doc")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    merged = cut(found.withColumn("part", F.spark_partition_id() % MERGED), "part")
    return cut(merged).join(asked.select("query", "item_id"), "query").select(
        "item_id", "rank", F.when(F.col("known"), F.col("doc")).alias("doc_id"), "score")


def _answer(texts: DataFrame, queries: list[tuple[int, list[bytes]]], most: int) -> DataFrame:
    spark = texts.sparkSession
    numbers = {t: i for i, t in enumerate(sorted({t for _, words in queries for t in words}))}
    counted = settle(texts.mapInPandas(
        _count(numbers), "doc long, known boolean, n long, terms array<int>, times array<int>"), "search-terms")
    total = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    plans = []
    for number, words in queries:
        times = Counter(numbers[w] for w in words)
        used = np.array(sorted(t for t in times if t in holders), np.int64)
        weights = np.array([times[t] * weight(total[0], holders[t]) for t in used.tolist()], np.int64)
        plans.append((number, used, weights))
    return counted.where(F.size("terms") > 0).mapInPandas(
        _search(plans, total[0], total[1] or 1, most), "query long, doc long, known boolean, score long")
