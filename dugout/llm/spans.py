"""Character spans of pattern matches, found with Spark's own functions.

Spark returns what a pattern matches but not where.  Splitting the text by the
same pattern gives the pieces between matches, and the running length of pieces
and matches gives every position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One kind of span.

    ``pattern`` matches leftmost and without overlap; ``keep`` then drops matches
    that fail it.  ``screen`` is a cheap pattern found in every text that has a
    match, tried first.  ``version`` changes whenever the rule does.
    """

    kind: str
    pattern: str
    screen: str
    keep: Callable[[Column], Column] = lambda match: F.lit(True)
    version: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


def find_spans(texts: DataFrame, key: str, rules: Sequence[Rule],
               wanted: Column | None = None) -> DataFrame:
    """Spans of every rule: (``key``, kind, rank, start, end, match), code points, end exclusive.

    ``texts`` has a ``key`` and a ``text``; rows with equal keys must have equal
    texts, whose spans are then returned once.  NULL texts have no spans.
    ``wanted``, an array of rule labels, limits the rules tried on a row.
    ``rank`` is the rule's place in ``rules``.
    """
    found = [_matches(i, r, wanted) for i, r in enumerate(rules)]
    matches = (texts.select(key, F.concat(*found).alias("_found")).where(F.size("_found") > 0)
               .select(key, F.inline("_found")).distinct())
    before = Window.partitionBy(key, "rank").orderBy("nth")
    spans = matches.withColumn("end", F.sum(F.length("gap") + F.length("match")).over(before))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    keep = F.lit(False)
    for i, r in enumerate(rules):
        keep = keep | ((F.col("rank") == i) & r.keep(F.col("match")))
    return spans.where(keep).select(
        key, F.get(kinds, F.col("rank")).alias("kind"), "rank",
        (F.col("end") - F.length("match")).alias("start"), "end", "match")


def _matches(rank: int, rule: Rule, wanted: Column | None) -> Column:
    """Array of (rank, nth, gap before the match, match)."""
    text = F.col("text")
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pairs = F.zip_with(hits, F.slice(F.split(text, rule.pattern, -1), 1, F.size(hits)),
                       lambda match, gap: F.struct(gap.alias("gap"), match.alias("match")))
    rows = F.transform(pairs, lambda x, nth: F.struct(
        F.lit(rank).alias("rank"), nth.alias("nth"), x["gap"].alias("gap"), x["match"].alias("match")))
    tried = text.rlike(rule.screen)
    if wanted is not None:
        tried = F.array_contains(wanted, rule.label) & tried
    empty = F.array().cast("array<struct<rank:int,nth:int,gap:string,match:string>>")
    return F.when(tried, rows).otherwise(empty)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of an array of (start, rank, kind, end), in order, comma-joined."""
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def redact(text: Column, spans: Column, removed: str | None = None) -> Column:
    """``text`` with every span of an array of (start, rank, kind, end) replaced by its kind.

    Spans of the kind ``removed`` are taken out without a mark.  Spans may overlap:
    what an earlier span covers is not written again.
    """
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("done"))

    def add(state: Column, span: Column) -> Column:
        gap = text.substr((state["done"] + 1).cast("int"),
                          F.greatest(span["start"] - state["done"], F.lit(0)).cast("int"))
        marked = (span["end"] > state["done"]) & (span["kind"] != (removed or ""))
        mark = F.when(marked, F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(F.concat(state["out"], gap, F.coalesce(mark, F.lit(""))).alias("out"),
                        F.greatest(state["done"], span["end"]).alias("done"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], text.substr((state["done"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, add, finish)).otherwise(text)
