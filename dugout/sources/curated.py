"""Curated record tables as plain Parquet folders, one per season.

Three layers lie under one root, each written from the ones before:

    received/{table}     rows as they were delivered, without repeats
    changes/{table}      rows that came later and correct them
    published/{table}    what the two add up to; for most tables, that is what was received

A delivery or change replaces the seasons it touches by Spark's dynamic
partition overwrite, and the published rows of those seasons follow from the
stored rows alone.  So every step can be repeated, after a stop or long after,
and gives the same tables: an old delivery that comes again can't undo later
corrections.  No record of progress is kept or needed.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.sources.schemas import KEY_COLUMNS, RECORD_TABLES, SCHEMAS, SEASON_COLUMN
from dugout.sources.tables import TableSet

#: Tables whose published rows can be more than the received ones; all others are published as they were received.
COMBINED = ("people", "collegeplaying", "salaries", "fielding")
#: Season folder of tables whose rows belong to no season, until a season's delivery adds to them.
START = 0


def missing_key(name: str) -> Column:
    """True for rows of ``name`` that lack any of its key columns."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in KEY_COLUMNS[name]])


def folder_column(name: str) -> str:
    """The column whose values name a table's folders; ``delivered`` for tables without a season."""
    return SEASON_COLUMN.get(name) or "delivered"


class CuratedTables:
    """The layers of curated tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        if layer == "published" and name in RECORD_TABLES and not self.is_combined(name):
            layer = "received"
        return f"{self.root}/{layer}/{name}"

    def is_combined(self, name: str) -> bool:
        """Whether the published rows differ from the received ones; those of a season only do once changes came."""
        return name in COMBINED and (SEASON_COLUMN[name] is None or self.is_written("changes", name))

    def is_written(self, layer: str, name: str) -> bool:
        """Whether a write of the table has finished at least once."""
        return finished(self.spark, self.path(layer, name))

    def overwrite(self, layer: str, name: str, rows: DataFrame, by: str, seasons: list[int] | None = None,
                  gathered: bool = False) -> None:
        """Replace the seasons of ``rows``, and those of ``seasons`` even if no row is left for them.

        A season without rows keeps one row without keys, which :meth:`read` leaves out.  ``gathered`` is as for
        :func:`replace_folders`.
        """
        if seasons:
            schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields])
            empty = [tuple(s if f.name == by else None for f in schema.fields) for s in seasons]
            rows = rows.unionByName(self.spark.createDataFrame(empty, schema))
        replace_folders(rows, by, self.path(layer, name), gathered)

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A layer's rows of a record table; a season filter opens only that season's folder."""
        stored = schema or T.StructType([*SCHEMAS[name].fields] + (
            [] if SEASON_COLUMN[name] else [T.StructField("delivered", T.IntegerType())]))
        return self.spark.read.schema(stored).parquet(self.path(layer, name)).where(~missing_key(name)).select(*stored.names)

    def tables(self) -> TableSet:
        """The published record tables, none of which repeats a row."""
        names = [n for n in RECORD_TABLES if self.is_written("published", n)]
        return TableSet.of(self.spark, {n: self.read("published", n) for n in names}, deduplicated=True)

    def fingerprint(self) -> str:
        """A short digest that changes whenever published rows are written anew."""
        files = sorted(f for name in RECORD_TABLES if self.is_written("published", name)
                       for f in self.read("published", name).inputFiles())
        return hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]


def replace_folders(rows: DataFrame, by: str, path: str, gathered: bool = False) -> None:
    """Write ``rows`` in one folder per value of ``by``; folders of other values stay as they are.

    ``rows`` may come from ``path`` itself, if it was written before: folders change only once all rows are written.
    ``gathered`` says that a folder's rows lie together already, so they are written without another shuffle.
    """
    kind = "dynamic" if finished(rows.sparkSession, path) else "static"
    # The hint brings a folder's rows together; large folders are split into several files.
    rows = rows if gathered else rows.hint("rebalance", by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", kind)
         .partitionBy(by).parquet(path))


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has finished writing to ``path``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
