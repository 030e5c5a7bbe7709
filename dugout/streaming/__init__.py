"""Incremental jobs on Structured Streaming."""

from dugout.streaming.live_totals import LIVE_TEAM_HOME_RUNS_SQL, live_team_home_runs

__all__ = ["LIVE_TEAM_HOME_RUNS_SQL", "live_team_home_runs"]
