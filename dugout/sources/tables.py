"""Reading record tables with their declared schemas.

A :class:`TableSet` hands out one lazy DataFrame per table.  Reading checks the
stored schema against the declaration: a missing column or a column of another
type fails at once, before any job is planned on it.  Extra stored columns are
dropped, so every job sees exactly the declared columns in declared order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dugout.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``stored`` covers ``declared`` exactly."""
    have = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        kind = have.get(field.name)
        if kind is None:
            problems.append(f"missing column {field.name}")
        elif kind != field.dataType:
            problems.append(
                f"column {field.name} is {kind.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def check_files(spark: SparkSession, name: str, files: list[str]) -> None:
    """Raise :class:`SchemaMismatch` if any file of a table lacks a declared column.

    Read together, such a file would give NULL in that column.  Footers are read in parallel tasks.
    """
    declared = set(SCHEMAS[name].names)

    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["file"]:
                filesystem, path = fs.FileSystem.from_uri(uri)
                missing = declared - {c.lower() for c in parquet.read_schema(path, filesystem=filesystem).names}
                if missing:
                    yield pd.DataFrame({"file": [uri], "missing": [", ".join(sorted(missing))]})

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
    found = listed.mapInPandas(lacking, "file string, missing string").first()
    if found:
        raise SchemaMismatch(f"table {name}: missing column {found.missing} in {found.file}")


def conform(name: str, df: DataFrame) -> DataFrame:
    """Check ``df`` against the declaration of ``name`` and project it onto it."""
    declared = SCHEMAS[name]
    check_schema(name, df.schema, declared)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[lower[f.name]].alias(f.name) for f in declared.fields])


class TableSet:
    """The record tables of one data folder, or of given DataFrames.

    ``TableSet(spark, root)`` reads ``{root}/{name}.parquet`` (a file or a
    folder of files).  ``TableSet.of(spark, frames)`` wraps DataFrames that are
    already built.  Each table is read and checked once per set.
    ``deduplicated`` says that no table holds two identical rows (true of
    curated tables), so :meth:`unique_rows` need not shuffle to remove them.
    ``every_file`` reads the column types of all files of a table, in a Spark
    job, so that one file with another type fails the table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 deduplicated: bool = False, every_file: bool = False) -> None:
        self.spark = spark
        self.every_file = every_file
        self.deduplicated = deduplicated
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(name, df)

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame],
           deduplicated: bool = False) -> "TableSet":
        return cls(spark, None, frames, deduplicated)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name} was not given")
        return f"{self.root}/{name}.parquet"

    def _stored(self, name: str) -> DataFrame:
        df = self.spark.read.option("mergeSchema", self.every_file).parquet(self.path(name))
        files = df.inputFiles() if self.every_file else []
        if len(files) > 1:
            check_files(self.spark, name, files)
        return df

    def changes(self, table: str, name: str) -> DataFrame:
        """Later rows of record table ``name``, numbered in the order of their ``arrival``."""
        df = self._stored(table)
        declared = T.StructType([T.StructField("arrival", T.LongType()), *SCHEMAS[name].fields])
        check_schema(table, df.schema, declared)
        return df.select(*declared.names)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._frames:
            self._frames[name] = conform(name, self._stored(name))
        return self._frames[name]

    def unique_rows(self, name: str) -> DataFrame:
        """The table with exact repeated rows kept once.  A full shuffle for
        raw tables; the table as it is when the set is deduplicated."""
        df = self.table(name)
        return df if self.deduplicated else df.distinct()

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
