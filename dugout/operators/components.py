"""Connected components of a membership graph: nodes linked by sharing a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import new_run_dir


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    Two nodes are linked when they share a ``group`` value; components are the
    classes of the transitive closure.  Nodes are never paired.  Groups are
    numbered, and every group is linked to the first group of each of its nodes,
    which joins the same groups as the nodes do.  A round merges each group into
    the smallest one next to it and keeps only the links between merged groups,
    so the links soon run out.  New numbers in every round keep long chains from
    shrinking by one group at a time.  Every round is written to the shared
    folder, so a lost executor recomputes at most one round.

    Returns ``(node, component, size)`` for every node with a non-NULL group.
    """
    spark = memberships.sparkSession
    home = new_run_dir(spark, "components")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{home}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{home}/{name}")

    edges = (memberships.select(F.col(node).alias("n"), F.col(group).alias("group"))
                        .where(F.col("n").isNotNull() & F.col("group").isNotNull()))
    numbers = written(edges.select("group").distinct().withColumn("g", F.monotonically_increasing_id()), "numbers")
    first = F.min("g").over(Window.partitionBy("n"))
    near = written(edges.join(numbers, "group").select("n", "g").withColumn("near", first), "near")
    links = near.where("g != near").select("g", "near").distinct()
    links = written(links.unionByName(links.select(F.col("near").alias("g"), F.col("g").alias("near"))), "links-0")
    merges: list[DataFrame] = []
    while not links.isEmpty():
        nth = len(merges)
        into = written(links.groupBy("g").agg(F.least("g", F.min("near")).alias("into")), f"merges-{nth}")
        merges.append(into)
        # The hash of a single long is one-to-one, so it is a new number for each group.
        new = into.select("g", F.xxhash64("into").alias("new"))
        links = written(links.join(new, "g").select("near", F.col("new").alias("g"))
                             .join(new.toDF("near", "other"), "near").where("g != other")
                             .select("g", F.col("other").alias("near")).distinct(), f"links-{nth + 1}")
    # A merged group is told by its last round and its number there.
    last = spark.createDataFrame([], "g long, round int, label long")
    for nth in reversed(range(len(merges))):
        later = last.toDF("new", "later", "label")
        last = written(merges[nth].withColumn("new", F.xxhash64("into")).join(later, "new", "left").select(
            "g", F.coalesce("later", F.lit(nth)).alias("round"), F.coalesce("label", "into").alias("label")), f"last-{nth}")
    placed = written(near.where("g = near").select("n", "g").distinct().join(last, "g", "left").select(
        "n", F.coalesce("round", F.lit(-1)).alias("round"), F.coalesce("label", "g").alias("label")), "placed")
    whole = placed.groupBy("round", "label").agg(F.min("n").alias("component"), F.count(F.lit(1)).alias("size"))
    return placed.join(whole, ["round", "label"]).select(F.col("n").alias(node), "component", "size")
