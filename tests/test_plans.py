"""Physical plans: filters reach the scan, only needed columns are read, and no
job pairs every row with every row or evaluates Python row by row."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dugout import jobs

NO_PYTHON = {"namesake_groups", "likely_same_person"}  # names need Unicode normalisation
SKIP = {"ingest_records", "salary_restatement_merge", "season_report_run",
        "data_quality_report", "orphan_reference_check", "teammate_components",
        "live_team_home_runs", "hall_of_fame_induction_model"}
NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
               and n not in SKIP and getattr(jobs, n).__module__ == jobs.__name__)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without a partition key: their line holds two
    bracketed lists (functions, order) rather than three."""
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0 or line[at - 1:at].isalpha():
            continue
        groups, depth = 0, 0
        for ch in line[at + len("Window "):]:
            if ch == "[":
                groups += depth == 0
                depth += 1
            elif ch == "]":
                depth -= 1
        if groups < 3:
            found.append(line.strip())
    return found


@pytest.mark.parametrize("name", NAMES)
def test_no_cartesian_or_row_python(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in NO_PYTHON:
        assert "ArrowEvalPython" not in plan
    assert _unpartitioned_windows(plan) == []


@pytest.mark.parametrize("name", ["roster_sizes", "college_players_by_state", "franchise_name_history",
                                  "manager_career_records", "utility_players"])
def test_distinct_counts_do_not_multiply_rows(spark, root, name):
    assert "Expand" not in _plan(getattr(jobs, name)(spark, f"{root}/sf0.001"))


def test_unpartitioned_window_is_detected(spark):
    df = spark.range(4).withColumn("g", F.col("id") % 2)
    assert _unpartitioned_windows(_plan(df.withColumn("r", F.rank().over(Window.orderBy("id")))))
    assert not _unpartitioned_windows(
        _plan(df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy("id")))))


def test_season_filter_and_pruning_reach_the_scan(spark, root):
    df = jobs.putouts_by_position_group(spark, f"{root}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(yearid), EqualTo(yearid,2016)]" in plan
    assert "ReadSchema: struct<yearid:int,pos:string,po:int>" in plan
