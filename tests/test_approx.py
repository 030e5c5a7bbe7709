"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dugout import jobs
from dugout.sources import TableSet


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_players_within_error(spark, root, table_set):
    path = f"{root}/{table_set}"
    est = jobs.distinct_players_per_season_approx(spark, path)
    exact = (TableSet(spark, path).appearances.groupBy("yearid")
             .agg(F.count_distinct("playerid").alias("exact")))
    errs = [abs(r.players - r.exact) / r.exact for r in est.join(exact, "yearid").collect()]
    assert len(errs) == exact.count()
    assert max(errs) <= 0.05
    assert sum(e <= 0.02 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_salary_quantiles_are_salaries_of_the_right_rank(spark, root, table_set):
    path = f"{root}/{table_set}"
    est = {r.yearid: r for r in jobs.salary_percentiles_by_season(spark, path).collect()}
    s = TableSet(spark, path).salaries.distinct().where(F.col("salary").isNotNull())
    by_season = {}
    for r in s.select("yearid", "salary").collect():
        by_season.setdefault(r.yearid, []).append(r.salary)
    assert set(est) == set(by_season)
    for year, values in by_season.items():
        values.sort()
        n = len(values)
        assert est[year].salaries == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = est[year][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (year, name, v)
            assert any(abs(r / n - q) <= 0.01 + 1.0 / n for r in ranks), (year, name)


def test_components_cover_every_player(spark, root):
    path = f"{root}/odd"
    comps = jobs.teammate_components(spark, path)
    players = TableSet(spark, path).appearances.select("playerid").distinct()
    assert comps.count() == players.count() == comps.select("playerid").distinct().count()
    sizes = comps.groupBy("component").agg(F.count("*").alias("n"), F.max("size").alias("size"),
                                           F.min("playerid").alias("smallest"))
    assert sizes.where((F.col("n") != F.col("size"))
                       | (F.col("smallest") != F.col("component"))).count() == 0


def test_components_match_union_find_on_the_tables(spark, root):
    path = f"{root}/sf0.01"
    a = TableSet(spark, path).appearances
    rows = a.select("playerid", "teamid", "yearid").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_group = {}
    for r in rows:
        if r.playerid is None:
            continue
        find(r.playerid)
        if r.teamid is None or r.yearid is None:
            continue
        head = first_of_group.setdefault((r.teamid, r.yearid), r.playerid)
        x, y = find(head), find(r.playerid)
        if x != y:
            parent[max(x, y)] = min(x, y)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.playerid: (r.component, r.size)
           for r in jobs.teammate_components(spark, path).collect()}
    assert got == want
