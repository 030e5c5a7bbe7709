"""Quality rules: repetition within a document, and lines that a host repeats everywhere.

Lines are normalised and hashed.  A line is boilerplate if more than a given
share of its host's documents have it; documents with equal texts count once, so
that a page copied a thousand times isn't taken for a template.  Boilerplate is
removed, and a document left with next to nothing is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.storage import settle
from dugout.llm.text import NOT_WHITE, windows, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
HOST_SHARE = 0.05
HOST_DOCUMENTS = 20
MIN_LEFT_SHARE = 0.1

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to letter case, digits and outer spaces."""
    return F.xxhash64(F.translate(F.lower(F.trim(line)), "123456789", "000000000"))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE))


def _identity(documents: DataFrame) -> Column:
    """Equal for equal rows only."""
    return F.xxhash64("doc_id", "source", "text")


def measure(documents: DataFrame) -> DataFrame:
    """Counts, line hashes and the hash of the whole text (``content``) of every document, in one pass."""
    texts = documents.select(
        _identity(documents).alias("row"), "doc_id", F.coalesce("source", F.lit("")).alias("host"),
        F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.select("*", words(F.col("text")).alias("words"), _lines(F.col("text")).alias("lines"))
    hashed = parts.select("*", windows(F.col("words"), WINDOW).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    # Only texts that repeat a window pay for finding where.
    ranked = hashed.select("*", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ranked"))
    near = ranked.select("*", F.sort_array(F.transform(F.filter("ranked", lambda x, n: (
        F.get("ranked", n + 1)["h"] == x["h"]) | ((n > 0) & (F.get("ranked", F.greatest(
            n - 1, F.lit(0)))["h"] == x["h"]))), lambda x: x["i"])).alias("at"))
    covered = F.aggregate("at", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, i: F.struct(
        (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n"), (i + WINDOW).alias("end")))["n"]
    symbols = F.when(F.col("text").rlike(r"[#*$%&|<>]"), F.length("text") - F.length(
        F.translate("text", "#*$%&|<>", ""))).otherwise(0)
    return near.select(
        "row", "doc_id", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.xxhash64("text").alias("content"),
        F.transform("lines", lambda x: F.struct(
            _line_hash(x).alias("line"), F.size(F.split(F.trim(x), r"[\x20\x09-\x0D]+")).alias("n"))).alias("lines"))


def judge(documents: DataFrame, host_share: float = HOST_SHARE,
          host_documents: int = HOST_DOCUMENTS) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``boilerplate`` and ``kept``.

    ``documents`` has ``doc_id``, ``source`` (the host; NULL is a host of its own)
    and ``text``.  A line is boilerplate above both ``host_share`` of the host's
    different texts and ``host_documents``.  ``boilerplate`` lists the hashes of such
    lines in the document; ``row`` identifies its row.  NULL and empty texts have no words, so they fail.
    """
    measured = settle(measure(documents), "quality")
    lines = measured.select("host", "content", F.explode(F.array_distinct(
        F.transform("lines", lambda x: x["line"]))).alias("line"))
    spread = (lines.groupBy("host", "line", "content").agg(F.lit(1).alias("one"))
              .groupBy("host", "line").count().where(F.col("count") > host_documents))
    hosts = (measured.groupBy("host", "content").agg(F.lit(1).alias("one"))
             .groupBy("host").agg(F.count("*").alias("of_host")))
    common = spread.join(hosts, "host").where(
        F.col("count") > F.col("of_host") * host_share).select("host", "line")
    removed = (measured.select("row", "host", F.explode("lines").alias("x"))
               .select("row", "host", "x.line", "x.n").join(common, ["host", "line"])
               .groupBy("row", "line").agg(F.sum("n").alias("n"))
               .groupBy("row").agg(F.sum("n").alias("lost"), F.collect_list("line").alias("boilerplate")))
    copies = measured.groupBy("row").agg(F.count("*").alias("copies"))
    lost = removed.join(copies, "row").select("row", "boilerplate", (F.col("lost") / F.col("copies")).alias("lost"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return measured.join(lost, "row", "left").select(
        "row", "doc_id", *COUNTS, failed.alias("base_failed"),
        (~failed & (left >= MIN_LEFT_SHARE * F.col("n_words"))).alias("kept"),
        F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"))


def clean(documents: DataFrame, **limits) -> DataFrame:
    """The documents that pass, in their own columns, without their boilerplate lines."""
    verdicts = judge(documents, **limits).where("kept").select(
        F.col("row").alias("_row"), F.col("boilerplate").alias("_lines")).dropDuplicates(["_row"])
    kept = documents.withColumn("_row", _identity(documents)).join(verdicts, "_row")
    text = F.when(F.size("_lines") == 0, F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda x: ~F.array_contains("_lines", _line_hash(x))), "\n"))
    return kept.withColumn("text", text).select(*documents.columns)
