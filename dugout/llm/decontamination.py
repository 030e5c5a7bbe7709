"""Benchmark decontamination that also finds re-parameterised questions.

Numbers, units and names become typed slots, so a question copied with other
values keeps its template.  A sentence's first word may be a name or not, so each
text has two forms of template: one takes it as a plain word, one as a name.
Windows of template words are joined to those of the benchmark's same form by
hash.  Along one alignment every benchmark value must stand for a single value in
the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
MIN_LITERAL = 4
MIN_COVERED = 0.5
#: Windows of one alignment (20 running words) that are a leak however long the item is.
MIN_RUN = 13
#: Benchmark windows up to this number (with their words and values under 1 KB each) are sent to every executor.
BROADCAST_WINDOWS = 50_000

_NUMBER = r"[$€£]?[0-9]+(?:[.,:/][0-9]+)*%?"
_WORD = r"[\p{L}\p{M}]+"
_NAME, _VALUE, _UNIT = "\x01", "\x02", "\x03"
#: Names by form: within a sentence only, and every capitalised word.
_NAMES = (r"(?<=[\p{Ll},;] )\p{Lu}[\p{L}\p{M}]++", r"(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]++")
_UNITS = ("km", "m", "cm", "mm", "mi", "miles", "ft", "feet", "inches", "kg", "g", "mg", "lb", "pounds",
          "l", "ml", "litres", "liters", "gallons", "s", "sec", "seconds", "min", "minutes", "h", "hours",
          "days", "weeks", "months", "years", "mph", "euros", "dollars", "cents", "percent", "degrees")


def template(text: Column, form: int = 0) -> Column:
    """Template words of a text: one for every word or number of :func:`tokens`."""
    named = F.regexp_replace(text, _NAMES[form], _NAME)
    valued = F.regexp_replace(F.regexp_replace(named, _NUMBER, f" {_VALUE} "),
                              rf"(?<={_VALUE} {{1,2}})(?:{'|'.join(_UNITS)})(?![\p{{L}}\p{{M}}])", _UNIT)
    slotted = F.when(text.rlike("[0-9]"), valued).otherwise(named)
    return F.split(F.regexp_replace(F.lower(slotted), r"^[^\p{L}\p{M}\x01-\x03]+", ""), r"[^\p{L}\p{M}\x01-\x03]+")


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_NUMBER}|{_WORD}"), F.lit(0))


def _forms(df: DataFrame) -> DataFrame:
    """Both templates of every text: ``form`` and ``words``."""
    return df.select("*", F.posexplode(F.array(*[template(F.col("text"), i) for i in range(len(_NAMES))]))
                     .alias("form", "words"))


def _windows(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per template window: ``form``, ``at`` and ``window``, the hash of both form and words."""
    # The outer form keeps Spark from filtering on, and so computing, the words twice.
    rows = df.select(*keep, "form", "words", F.explode_outer(F.when(F.size("words") >= WINDOW, F.sequence(
        F.lit(0), F.size("words") - WINDOW))).alias("at")).where(F.col("at").isNotNull())
    return rows.withColumn("window", F.xxhash64("form", *[F.get("words", F.col("at") + k) for k in range(WINDOW)]))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """Benchmark items that documents repeat: one row per ``doc_id`` and ``item_id``.

    ``covered`` is the share of the item's windows found in consistent alignments: at least
    ``min_covered``, or less if one alignment has ``MIN_RUN`` windows.  ``changed`` counts values that differ.
    Documents repeating an item several times, and repeated rows, count once.
    Texts that are NULL or shorter than a window match nothing, nor do items.
    """
    items = _forms(benchmark.select("item_id", "text").distinct())
    cut = _windows(items, ["item_id", "text"])
    part = F.slice("words", F.col("at") + 1, WINDOW)
    slots = F.filter(part, lambda w: w.isin(_NAME, _VALUE, _UNIT))
    cut = (cut.where(F.size(slots) <= WINDOW - MIN_LITERAL)
           .select("item_id", "form", F.col("at").alias("item_at"), "window", part.alias("item_words"),
                   F.when(F.size(slots) > 0, F.slice(tokens(F.col("text")), F.col("at") + 1, WINDOW))
                   .alias("item_values")))
    sizes = cut.groupBy("item_id", "form").agg(F.countDistinct("item_at").alias("of_item"))
    if cut.count() <= BROADCAST_WINDOWS:
        cut = F.broadcast(cut)
    texts = _forms(documents.select("doc_id", "text"))
    values = F.when(F.col("item_values").isNotNull(), F.slice(
        tokens(F.col("text")), F.col("at") + 1, WINDOW))
    pairs = F.filter(F.arrays_zip(F.col("item_words").alias("word"), F.col("item_values").alias("old"),
                                  values.alias("new")), lambda x: x["word"].isin(_NAME, _VALUE, _UNIT))
    matches = _windows(texts, ["doc_id", "text"]).join(cut, ["window", "form"]).select(
        "doc_id", "item_id", "form", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
        F.when(F.col("item_values").isNotNull(), pairs).alias("pairs"))
    aligned = matches.groupBy("doc_id", "item_id", "form", "shift").agg(
        F.collect_set("item_at").alias("found"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda x: x["old"])))
    return (aligned.where(consistent).groupBy("doc_id", "item_id", "form")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("found"),
                 F.max(F.size("found")).alias("longest"),
                 F.min(F.size(F.filter("pairs", lambda x: x["old"] != x["new"]))).alias("changed"))
            .join(sizes, ["item_id", "form"]).withColumn("covered", F.col("found") / F.col("of_item"))
            .where((F.col("covered") >= min_covered) | (F.col("longest") >= MIN_RUN))
            .groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.max("changed").alias("changed")))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, in their own columns, that repeat no benchmark item.

    Rows with a NULL id can't be told apart, so all of them go if one leaks.
    """
    leaked = find_leaks(documents, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return documents.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")
