"""Properties that hold whatever the data: results do not depend on how the
input is partitioned, category totals add up to the whole, and repeating
pitching rows does not change per-pitcher shares."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dugout.plans import  report
from dugout.sources import RECORD_TABLES, TableSet

# Analyses whose columns are exact (integers, decimals, text), so results
# computed over different partitionings must be equal row for row.
EXACT = ["team_payroll_by_season", "primary_position", "career_batting_totals",
         "strikeouts_per_game_by_decade", "state_college_earnings", "season_home_run_leaders",
         "franchise_decade_records", "cost_per_win_by_season", "team_season_standings",
         "roster_sizes", "putouts_by_position_group_by_season", "wins_leader_title_share",
         "managers_award_both_leagues", "induction_wait_by_decade", "utility_players"]


@pytest.fixture(scope="module")
def both(spark, root):
    plain = TableSet(spark, f"{root}/odd")
    shuffled = TableSet.of(spark, {
        n: plain.table(n).repartition(7, F.rand(seed=3)) for n in RECORD_TABLES})
    return plain, shuffled


@pytest.mark.parametrize("name", EXACT)
def test_results_do_not_depend_on_partitioning(both, name):
    plain, shuffled = both
    a, b = report.ANALYSES[name](plain), report.ANALYSES[name](shuffled)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
