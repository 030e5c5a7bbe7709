"""Secret scanning over a ledger of content-addressed text versions.

Every historical version of every document is addressed by the hash of its
text.  A text that many paths or versions share is scanned once, and a text
scanned before is scanned again only for rules that are new or changed.
Findings are then joined back to every path that ever held the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.spans import Rule, find_spans, redact
from dugout.llm.storage import settle
from dugout.sources.curated import finished

_ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
             r"([A-Za-z0-9+/_.=-]+)")


def _long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _ASSIGNED, 1)) >= 6


RULES = (
    Rule("assign", _ASSIGNED, r"(?i)(?:passw|secret|token|api_?key)", _long_value),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]", lambda m: F.length(m) >= 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", r"[0-9a-f]{24}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
                        r"(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?", r"PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", r"\.eyJ"),
    Rule("url_login", r"(?<=://)[^\s:/@]++:[^\s:/@]++(?=@)", r"://[^\s/@]{3,}+@", version=2),
)

SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None,
                  rules: Sequence[Rule] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings in ``versions``, and the ledger with the new scans added; see :func:`scan_unseen`."""
    findings, scanned = scan_unseen(versions, ledger, rules)
    return findings, scanned if ledger is None else ledger.select("blob", "rules", "spans").unionByName(scanned)


def scan_with_lasting_ledger(versions: DataFrame, path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Findings in ``versions``; the ledger is read from ``path`` and extended there, for the next call to go on from."""
    spark = versions.sparkSession
    ledger = spark.read.parquet(path) if finished(spark, path) else None
    findings, scanned = scan_unseen(versions, ledger, rules)
    scanned.write.mode("append").parquet(path)
    return findings


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules: Sequence[Rule] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan the texts of ``versions`` that ``ledger`` has not seen under ``rules``.

    ``versions`` has ``doc_id`` and ``text``, one row per path and version, in any
    number: repeated ids, repeated rows, NULL ids and NULL texts (scanned as empty)
    are all allowed.  ``ledger`` has one row per text and scan: ``blob`` (SHA-256),
    the labels of the ``rules`` tried, and the ``spans`` found.  A span counts as long as its rule's version is current.

    Returns the findings (``doc_id``, ``blob``, ``spans``; one row per version, the
    spans empty for clean texts) and the new scans, in the form of the ledger.
    """
    texts = versions.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    paths = settle(texts.select("doc_id", F.sha2("text", 256).alias("blob")), "secret-paths")
    labels = F.array(*[F.lit(r.label) for r in rules])
    # One id stands for each text; texts are then fetched by id, which no group of copies shares.
    unseen = paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).withColumn("todo", labels)
    if ledger is not None:
        tried = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(
            F.collect_set("rule").alias("tried"))
        unseen = (unseen.join(tried, "blob", "left")
                  .withColumn("todo", F.array_except("todo", F.coalesce("tried", F.array())))
                  .where(F.size("todo") > 0).drop("tried"))
    fetched = (texts.withColumnRenamed("doc_id", "_id")
               .join(unseen, F.col("_id").eqNullSafe(F.col("doc_id")))
               .where(F.sha2("text", 256) == F.col("blob")))
    spans = (find_spans(fetched, "blob", rules, F.col("todo"))
             .groupBy("blob").agg(F.collect_list(F.struct("start", "rank", "kind", "end"))
                                  .alias("spans")))
    none = F.array().cast(SPANS)
    scanned = settle(unseen.join(spans, "blob", "left").select(
        "blob", F.col("todo").alias("rules"), F.coalesce("spans", none).alias("spans")), "secret-ledger")
    known = scanned if ledger is None else ledger.select("blob", "rules", "spans").unionByName(scanned)
    current = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.label)])
    hits = (known.where(F.size("spans") > 0)
            .select("blob", "rules", F.explode("spans").alias("span"))
            .where(F.array_contains("rules", F.try_element_at(current, F.col("span.kind"))))
            .groupBy("blob").agg(F.collect_set("span").alias("spans")))
    findings = paths.join(hits, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", none).alias("spans"))
    return findings, scanned


def redact_secrets(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The documents, in their own columns, with every secret replaced by its kind."""
    findings, _ = scan_versions(documents, ledger)
    found = (findings.where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
             .dropDuplicates(["_blob"]))
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    text = F.when(F.col("_spans").isNotNull(), redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return (documents.withColumn("_blob", blob).join(found, "_blob", "left")
            .withColumn("text", text).select(*documents.columns))
