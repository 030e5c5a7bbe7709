"""Written intermediate tables, which survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dugout.session import new_run_dir


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read from there.

    Later steps start from the written rows, so a lost executor costs none of
    the work before this point, and row numbers given out once stay as they are.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
