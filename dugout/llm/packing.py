"""Packing of documents into fixed token windows by best-fit decreasing.

``tokenize`` cuts overlong documents into full windows; ``assign_windows``
places every piece.  Where a piece goes depends only on its length and on its
rank among pieces of that length, so the best-fit plan is computed from a
histogram of lengths (at most ``window`` numbers, whatever the corpus size) and
then applied to all pieces in parallel.
"""

from __future__ import annotations

import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from dugout.llm.storage import settle
from dugout.session import ship_package

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
CACHED_WORDS = 800_000


class WordEncoder(dict):
    """Token ids (little-endian unsigned 32-bit) of space-free words, kept once computed.

    The tokenizer treats words apart from each other, so a text's ids are the
    joined ids of its words.  Plain words skip the normalizer: their letters are
    lower-cased and handed to the vocabulary's merge rules.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.stems: dict[str, bytes] = {}
        self.letters = _ByteLetters()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip('.,;:!?"')
        letters = stem.lower()
        if letters.isalpha() and "Σ" not in stem and unicodedata.is_normalized("NFC", word):
            ids = self.stems.get(letters)
            if ids is None:
                tokens = self.model.tokenize(letters.translate(self.letters))
                ids = self.stems[letters] = _packed([t.id for t in tokens])
            if len(stem) < len(word):
                ids += self._marks(word[len(stem):])
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _marks(self, marks: str) -> bytes:
        ids = self.stems.get(marks)
        if ids is None:
            ids = self.stems[marks] = self._encode(marks)
        return ids

    def _encode(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def text_ids(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.stems.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class _ByteLetters(dict):
    """The vocabulary's spelling of each character's bytes, for ``str.translate``."""

    def __init__(self):
        super().__init__()
        self.speller = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.speller.pre_tokenize_str(chr(code))[0][0]
        return self[code]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(tokenizer_path: str, vocabulary: Broadcast) -> WordEncoder:
    """The encoder of this worker process, made on first use from the vocabulary file's broadcast text."""
    if tokenizer_path not in _ENCODERS:
        _ENCODERS[tokenizer_path] = WordEncoder(vocabulary.value)
    return _ENCODERS[tokenizer_path]


def tokenize(documents: DataFrame, tokenizer_path: str, window: int = 2048,
             end_id: int = 1) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut into full windows.

    Returns one row per piece: ``doc_id``, ``start`` (ids before it), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).  A NULL or empty
    text gives one piece that holds the end id alone; repeated rows are packed as
    often as they occur.  The vocabulary file is read on the driver.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    end, size = _packed([end_id]), 4 * window

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer_path, vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = []
                part = batch.iloc[at:at + 1000]
                for doc_id, text in zip(part["doc_id"].array, part["text"].array):
                    ids = words.text_ids(text) + end
                    rows += [(doc_id, i // 4, min(size, len(ids) - i) // 4, len(ids) // 4,
                              ids[i:i + size]) for i in range(0, len(ids), size)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(pieces, PIECES)


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree to find the tightest fit.

    A leaf stands for a remaining capacity; each inner node says whether any
    window is open below it.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.runs: list[deque[tuple[int, int]]] = [deque() for _ in range(capacity + 1)]

    def _mark(self, remaining: int) -> None:
        node = remaining + self.leaves
        self.any_open[node] = bool(self.runs[remaining])
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def add(self, remaining: int, first: int, count: int) -> None:
        if remaining and count:
            self.runs[remaining].append((first, count))
            self._mark(remaining)

    def tightest(self, length: int) -> int | None:
        """Smallest remaining capacity of at least ``length`` among open windows."""
        node = length + self.leaves
        if self.any_open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.any_open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.any_open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None

    def take(self, remaining: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` windows of one run: (first window, count)."""
        first, count = self.runs[remaining].popleft()
        used = min(count, most)
        if used < count:
            self.runs[remaining].appendleft((first + used, count - used))
        self._mark(remaining)
        return first, used


def plan_windows(histogram: dict[int, int], window: int) -> pd.DataFrame:
    """Best-fit decreasing over piece lengths, equal lengths placed as runs.

    Each row of the plan says that pieces of ``length`` from rank ``rank`` on go,
    ``per`` to a window, into consecutive windows from ``first`` at ``offset``.
    """
    opened, still_open, plan = 0, OpenWindows(window), []
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            remaining = still_open.tightest(length)
            room = window if remaining is None else remaining
            per = room // length
            wanted = max(1, left // per)
            per = min(per, left)
            if remaining is None:
                first, count = opened, wanted
                opened += count
            else:
                first, count = still_open.take(remaining, wanted)
            plan.append((length, rank, per, first, window - room))
            still_open.add(room - per * length, first, count)
            rank += per * count
            left -= per * count
    plan = pd.DataFrame(plan, columns=["length", "rank", "per", "first", "offset"], dtype="int64")
    return plan.sort_values(["length", "rank"])


def assign_windows(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``window``.

    Pieces are written once, so that their ranks stay fixed.  Ranks are numbered
    per writing task and shifted by the counts of the tasks before, so a length
    shared by most pieces never meets in one task.
    """
    spark = pieces.sparkSession
    kept = settle(pieces.withColumn("_row", F.monotonically_increasing_id())
                  .withColumn("_part", F.shiftright("_row", 33)), "packing")
    counts = kept.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    histogram = {r[0]: r[1] for r in kept.groupBy("length").count().collect()}
    plan = plan_windows(histogram, window)
    ranks = spark.sparkContext.broadcast(
        (plan["length"].to_numpy() << 44 | plan["rank"].to_numpy(), plan.to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, rows = ranks.value
        size, wanted = length.to_numpy(), rank.to_numpy()
        step = rows[np.searchsorted(keys, size << 44 | wanted, "right") - 1]
        nth = wanted - step[:, 1]
        return pd.DataFrame({"sequence_id": step[:, 3] + nth // step[:, 2],
                             "offset": step[:, 4] + nth % step[:, 2] * size})

    nth = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    return (kept.withColumn("_nth", nth).join(counts, ["length", "_part"])
            .withColumn("_place", place("length", F.col("_nth") + F.col("_before")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
