"""Personal data, and words that give it away.

Fixed patterns find e-mail addresses, network addresses, card and phone numbers.
Corpus statistics then tell which other words reveal such an entity: if most
documents with a word also name one certain entity, the word is as good as the
entity itself.  Such words are generalised, and near-certain ones removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.spans import Rule, find_spans, redact
from dugout.llm.storage import settle

MIN_TEXTS = 3
REVEALING = 0.5
CERTAIN = 0.9
SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    digits = F.reverse(_digits(match))

    def value(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, i, F.lit(1))) - F.ascii(F.lit("0"))
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i))
    return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)


def _is_address(match: Column) -> Column:
    def small(part: Column) -> Column:
        number = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return F.when(F.length(number) <= 3, number.try_cast("int") <= 255).otherwise(False)

    return F.forall(F.split(match, r"\."), small)


RULES = (
    Rule("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", _passes_luhn),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(10, 15)),
)
_WORD = r"(?<!\S)[\p{L}\p{M}'-]{3,}+(?=[.,;:!?)]*+(?:\s|$))"
_WORDS = (Rule("word", _WORD, r"\p{L}"),)


def revealing_words(texts: DataFrame, entities: DataFrame, copies: DataFrame,
                    min_texts: int = MIN_TEXTS, revealing: float = REVEALING) -> DataFrame:
    """Words whose presence tells which entity a text names.

    ``texts`` has ``key`` and ``text``, ``entities`` ``key`` and ``entity``, and
    ``copies`` the number ``n`` of rows per ``key``.  A word counts if it occurs with the entity in
    ``min_texts`` different texts, mostly between different neighbours (else the texts are near
    copies), and if at least the share ``revealing`` of all documents with the word name the entity.

    Returns their places in all texts, also in those that don't name the entity: ``key``, ``start``,
    ``end``, ``share`` and ``bits``, the information that the word gives about the entity.
    """
    named = entities.distinct()
    spread = named.groupBy("entity").count().where(F.col("count") >= min_texts).select("entity")
    named = settle(named.join(spread, "entity").join(copies, "key"), "named-entities")
    holding = named.select("key").distinct()
    holders = texts.join(holding, "key")
    order = Window.partitionBy("key").orderBy("start")
    places = settle(find_spans(holders, "key", _WORDS).select(
        "key", "start", "end", F.xxhash64(F.lower("match")).alias("word"),
        F.xxhash64(F.lag("match").over(order), F.lead("match").over(order)).alias("around")), "named-words")
    together = (places.groupBy("key", "word").agg(F.min("around").alias("around")).join(named, "key")
                .groupBy("entity", "word", "around").agg(F.count("*").alias("texts"), F.sum("n").alias("n"))
                .groupBy("entity", "word").agg(F.sum("texts").alias("texts"), F.sum("n").alias("n"),
                                               F.count("*").alias("settings"))
                .where((F.col("texts") >= min_texts) & (2 * F.col("settings") >= F.col("texts"))))
    distinct_words = F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(F.lower(w))))).alias("word")
    everywhere = (texts.select(distinct_words).groupBy("word").agg(F.count("*").alias("with_word")))
    prior = named.groupBy("entity").agg(F.sum("n").alias("with_entity"))
    share = F.col("n") / F.col("with_word")
    total = copies.agg(F.sum("n")).first()[0] or 0
    found = (together.join(everywhere, "word").where(share >= revealing).join(prior, "entity")
             .select("word", share.alias("share"), F.log2(share * F.lit(total) / F.col("with_entity")).alias("bits"))
             .groupBy("word").agg(F.max("share").alias("share"), F.max("bits").alias("bits")))
    found = settle(found, "revealing-words")
    others = texts.join(holding, "key", "left_anti")
    hinted = others.select("key", distinct_words).join(found.select("word"), "word").select("key").distinct()
    elsewhere = find_spans(others.join(hinted, "key"), "key", _WORDS).select(
        "key", "start", "end", F.xxhash64(F.lower("match")).alias("word"))
    return (places.select("key", "start", "end", "word").unionByName(elsewhere).join(found, "word")
            .select("key", "start", "end", "share", "bits"))


def find_personal_data(documents: DataFrame, **limits) -> DataFrame:
    """One row per document: ``doc_id``, ``key`` (the hash of its text) and ``spans``.

    Kinds are those of ``RULES``, then ``revealing`` and ``certain`` words.  Repeated ids and rows are
    kept as they are; NULL and empty texts have no spans.
    """
    texts = documents.select(F.xxhash64("text").alias("key"), "text")
    paths = settle(documents.select("doc_id", F.xxhash64("text").alias("key")), "personal-paths")
    basic = settle(find_spans(texts, "key", RULES).withColumn("entity", F.xxhash64("kind", "match"))
                   .drop("match"), "personal-spans")
    copies = paths.groupBy("key").agg(F.count("*").alias("n"))
    words = revealing_words(texts, basic.select("key", "entity"), copies, **limits)
    certain = F.col("share") >= CERTAIN
    words = words.select("key", F.when(certain, "certain").otherwise("revealing").alias("kind"),
                         (F.lit(len(RULES)) + certain.cast("int")).alias("rank"), "start", "end")
    spans = basic.drop("entity").unionByName(words).groupBy("key").agg(
        F.collect_list(F.struct("start", "rank", "kind", "end")).cast(SPANS).alias("spans"))
    return paths.join(spans, "key", "left").select(
        "doc_id", "key", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def sanitise(documents: DataFrame, **limits) -> DataFrame:
    """The documents, in their own columns: data and revealing words generalised, certain ones removed."""
    found = find_personal_data(documents, **limits).where(F.size("spans") > 0).select(
        F.col("key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(
        redact(F.col("text"), F.col("_spans"), removed="certain"))
    return (documents.withColumn("_key", F.xxhash64("text")).join(found, "_key", "left")
            .withColumn("text", text).select(*documents.columns))
