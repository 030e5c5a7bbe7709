"""Compare a DataFrame with the result of SQL run by DuckDB over the same files."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from dugout.sources import RECORD_TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RECORD_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-9)
    return False


def assert_same(df: DataFrame, con, sql: str, ordered: bool = False) -> int:
    """Assert ``df`` and the SQL give the same columns and the same bag of rows
    (in the same order when ``ordered``).  Returns the row count."""
    cols, want = sql_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want), got[:5], want[:5])
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), (i, g, w)
    return len(got)
