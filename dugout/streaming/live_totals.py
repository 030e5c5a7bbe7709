"""Running home-run and player totals per team-season while batting rows stream in.

A player's stint in a season is one row, however often it is delivered.  Every
micro-batch puts its rows in place of stored ones of the same stint and then
totals the seasons it touched, so running a batch again, or receiving its rows a
second time, changes nothing.  Which files were read is kept by Structured
Streaming in its own checkpoint, from which a restart goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources import SCHEMAS
from dugout.sources.curated import finished, replace_folders

STINT = ["playerid", "yearid", "stint"]
STINTS = "playerid string, stint int, teamid string, hr int, yearid int"
TOTALS = "teamid string, hr long, stints long, players long, yearid int"


def _of_seasons(rows: DataFrame, seasons: list[int]) -> DataFrame:
    return rows.where(F.coalesce("yearid", F.lit(0)).isin(*seasons))


def add_batch(rows: DataFrame, out: str) -> None:
    """Put batting rows into the stored stints under ``out`` and total their seasons anew."""
    spark = rows.sparkSession
    seasons = [r[0] for r in rows.select(F.coalesce("yearid", F.lit(0))).distinct().collect()]
    if not seasons:
        return
    both = rows.withColumn("new", F.lit(True))
    if finished(spark, f"{out}/stints"):
        known = _of_seasons(spark.read.schema(STINTS).parquet(f"{out}/stints"), seasons)
        both = both.unionByName(known.withColumn("new", F.lit(False)))
    latest = both.groupBy(*STINT).agg(F.max_by(F.struct("teamid", "hr"), F.struct("new", "teamid", "hr")).alias("row"))
    replace_folders(latest.select(*STINT, "row.*"), "yearid", f"{out}/stints")
    stints = _of_seasons(spark.read.schema(STINTS).parquet(f"{out}/stints"), seasons)
    totals = stints.groupBy("yearid", "teamid").agg(
        F.sum("hr").alias("hr"), F.count("*").alias("stints"), F.count_distinct("playerid").alias("players"))
    replace_folders(totals, "yearid", f"{out}/totals")


def live_team_home_runs(spark: SparkSession, source: str, out: str, checkpoint: str,
                        batch_bytes: int = 64 << 30) -> DataFrame:
    """Run the stream over every file now in ``source`` and return the totals.

    ``source`` is a Parquet file, a folder of them, or a pattern.  The stream
    stops once the files present at start are processed; run it again later to
    pick up new files from where it stopped.
    """
    rows = (spark.readStream.schema(SCHEMAS["batting"]).option("maxBytesPerTrigger", batch_bytes)
                 .parquet(source).select(*STINT, "teamid", "hr"))
    query = (rows.writeStream.foreachBatch(lambda batch, _: add_batch(batch, out))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    columns = ("yearid", "teamid", "hr", "stints", "players")
    if not finished(spark, f"{out}/totals"):
        return spark.createDataFrame([], TOTALS).select(*columns)
    return spark.read.schema(TOTALS).parquet(f"{out}/totals").select(*columns)


# The totals the stream must reach once every row has arrived.
LIVE_TEAM_HOME_RUNS_SQL = """
SELECT CAST(yearid AS INTEGER) AS yearid, teamid, CAST(SUM(hr) AS BIGINT) AS hr,
       COUNT(*) AS stints, COUNT(DISTINCT playerid) AS players
FROM batting GROUP BY yearid, teamid
"""
