"""Small record tables built in the test from Python rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.sources import RECORD_TABLES, SCHEMAS, TableSet


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - {f.name for f in schema.fields}
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def tables(spark: SparkSession, **rows: list[dict]) -> TableSet:
    """A table set with the given rows; every other record table is empty."""
    return TableSet.of(spark, {n: frame(spark, n, rows.get(n, [])) for n in RECORD_TABLES})
