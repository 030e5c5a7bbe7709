"""Analyses that SQL can't state, or only by comparing all rows with each other, against plain Python."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from dugout import jobs
from dugout.sources import TableSet
from tests.build import tables


def test_forecast_beats_repeating_last_season(spark, root):
    rows = jobs.next_season_wins_forecast(spark, f"{root}/sf0.01").collect()
    past = defaultdict(lambda: 0.5)
    for r in TableSet(spark, f"{root}/sf0.01").teams.where("w + l > 0").collect():
        past[r.teamid, r.yearid] = r.w / (r.w + r.l)
    known = [r for r in rows if r.actual_share is not None]
    error = np.mean([abs(r.predicted_share - r.actual_share) for r in known])
    simple = np.mean([abs(past[r.teamid, r.yearid - 1] - r.actual_share) for r in known])
    assert error <= 0.9 * simple
    assert all(0 <= r.predicted_share <= 1 for r in rows) and min(r.yearid for r in rows) == 1970
    assert len({(r.yearid, r.teamid) for r in rows}) == len(rows)
    coming = {r.teamid for r in rows if r.actual_share is None}
    assert coming == {team for team, year in past if year == 2016}


def _league(spark, change=None):
    """Made-up seasons of six teams; ``change`` alters all results from that season on."""
    rng = np.random.default_rng(8)
    rows = []
    for year in range(1960, 1980):
        for team in range(6):
            wins = int(rng.integers(20, 80))
            rows.append({"yearid": year, "teamid": f"t{team}", "w": wins if not change or year < change else 90 - team,
                         "l": 100 - wins})
    return tables(spark, teams=rows)
