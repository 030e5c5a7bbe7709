"""One job per query, each a function of ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per record table (``people.parquet``,
``teams.parquet`` and so on).  Each job reads only the tables it needs, with
their declared schemas, and returns a lazy DataFrame; nothing runs until the
caller acts on it.  Parameters take their documented defaults; call the
functions in :mod:`dugout.plans` directly to set others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.plans import (
    attendance,
    batting,
    careers,
    college,
    curation,
    decades,
    earnings,
    fielding,
    forecast,
    graph,
    halloffame,
    managers,
    model,
    people,
    pitching,
    quality,
    records,
    report,
    standings,
    titles,
)
from dugout.session import curated_root, new_run_dir
from dugout.sources import TableSet
from dugout.sources.curated import CuratedTables
from dugout.streaming import live_totals


def _t(spark: SparkSession, data_dir: str) -> TableSet:
    return TableSet(spark, data_dir)


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.year_range(_t(spark, data_dir))


def shortest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.shortest_players(_t(spark, data_dir))


def find_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.find_person(_t(spark, data_dir))


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.namesake_groups(_t(spark, data_dir))


def tallest_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.tallest_by_country(_t(spark, data_dir))


def career_span_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.career_span_check(_t(spark, data_dir))


def school_earnings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.school_earnings_by_name(_t(spark, data_dir))


def school_earnings_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.school_earnings_by_id(_t(spark, data_dir))


def player_career_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.player_career_salary(_t(spark, data_dir))


def state_college_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.state_college_earnings(_t(spark, data_dir))


def team_payroll_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.team_payroll_by_season(_t(spark, data_dir))


def payroll_rank_within_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.payroll_rank_within_season(_t(spark, data_dir))


def salary_percentiles_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.salary_percentiles_by_season(_t(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.salary_outliers(_t(spark, data_dir))


def debut_cohort_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.debut_cohort_earnings(_t(spark, data_dir))


def preview_college_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return college.preview_college_rows(_t(spark, data_dir))


def college_players_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return college.college_players_by_state(_t(spark, data_dir))


def putouts_by_position_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return fielding.putouts_by_position_group(_t(spark, data_dir))


def putouts_by_position_group_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return fielding.putouts_by_position_group_by_season(_t(spark, data_dir))


def champion_payroll_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.champion_payroll_rank(_t(spark, data_dir))


def cost_per_win_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.cost_per_win_by_season(_t(spark, data_dir))


def salary_growth_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.salary_growth_by_season(_t(spark, data_dir))


def primary_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return fielding.primary_position(_t(spark, data_dir))


def fielding_percentage_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return fielding.fielding_percentage_by_position(_t(spark, data_dir))


def utility_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return fielding.utility_players(_t(spark, data_dir))


def strikeouts_per_game_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return decades.strikeouts_per_game_by_decade(_t(spark, data_dir))


def home_runs_per_game_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return decades.home_runs_per_game_by_decade(_t(spark, data_dir))


def walk_rate_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return decades.walk_rate_by_decade(_t(spark, data_dir))


def complete_game_rate_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return decades.complete_game_rate_by_decade(_t(spark, data_dir))


def franchise_decade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decades.franchise_decade_records(_t(spark, data_dir))


def steal_success_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.steal_success_percent(_t(spark, data_dir))


def steal_success_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.steal_success_ratio(_t(spark, data_dir))


def career_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.career_batting_totals(_t(spark, data_dir))


def season_home_run_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.season_home_run_leaders(_t(spark, data_dir))


def batting_average_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.batting_average_leaders(_t(spark, data_dir))


def midseason_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.midseason_moves(_t(spark, data_dir))


def hr_so_correlation_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.hr_so_correlation_by_season(_t(spark, data_dir))


def award_winner_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.award_winner_seasons(_t(spark, data_dir))


def era_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.era_leaders(_t(spark, data_dir))


def strikeouts_per_nine_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.strikeouts_per_nine_by_season(_t(spark, data_dir))


def left_handed_pitcher_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.left_handed_pitcher_shares(_t(spark, data_dir))


def best_team_never_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.best_team_never_champion(_t(spark, data_dir))


def worst_champion_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.worst_champion_season(_t(spark, data_dir))


def worst_champion_excluding_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.worst_champion_excluding_year(_t(spark, data_dir))


def wins_leader_title_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.wins_leader_title_share(_t(spark, data_dir))


def champion_next_season_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.champion_next_season_wins(_t(spark, data_dir))


def franchises_never_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.franchises_never_champion(_t(spark, data_dir))


def park_attendance_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.park_attendance_extremes(_t(spark, data_dir))


def attendance_win_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.attendance_win_correlation(_t(spark, data_dir))


def title_attendance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.title_attendance_change(_t(spark, data_dir))


def title_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.title_attendance_summary(_t(spark, data_dir))


def playoff_attendance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.playoff_attendance_change(_t(spark, data_dir))


def playoff_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.playoff_attendance_summary(_t(spark, data_dir))


def home_attendance_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.home_attendance_per_game(_t(spark, data_dir))


def managers_award_both_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return managers.managers_award_both_leagues(_t(spark, data_dir))


def manager_career_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return managers.manager_career_records(_t(spark, data_dir))


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.team_season_standings(_t(spark, data_dir))


def pythagorean_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.pythagorean_wins(_t(spark, data_dir))


def payroll_win_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.payroll_win_correlation(_t(spark, data_dir))


def franchise_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.franchise_name_history(_t(spark, data_dir))


def roster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.roster_sizes(_t(spark, data_dir))


def hall_of_fame_inductees(spark: SparkSession, data_dir: str) -> DataFrame:
    return halloffame.hall_of_fame_inductees(_t(spark, data_dir))


def induction_wait_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return halloffame.induction_wait_by_decade(_t(spark, data_dir))


def ballot_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return halloffame.ballot_vote_share(_t(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the report as a table in a new folder of the shared store and
    returns that table."""
    out = f"{new_run_dir(spark, 'data_quality')}/report"
    quality.data_quality_report(_t(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def orphan_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the orphan rows, with their table names, then returns the counts
    per checked table computed from the written rows."""
    t = _t(spark, data_dir)
    return quality.orphan_counts(quality.write_orphans(t, new_run_dir(spark, "orphans")), quality.checked_table_rows(t))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.teammate_components(_t(spark, data_dir))


def distinct_players_per_season_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.distinct_players_per_season_approx(_t(spark, data_dir))


def _store(spark: SparkSession, data_dir: str) -> CuratedTables:
    return CuratedTables(spark, curated_root(spark, data_dir))


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curates the raw tables of ``data_dir`` into its curated store."""
    return curation.ingest_records(TableSet(spark, data_dir, every_file=True), _store(spark, data_dir))


def _curated(spark: SparkSession, data_dir: str,
             tables: tuple[str, ...] = curation.RECORD_TABLES) -> CuratedTables:
    """The curated tables of ``data_dir``; tables not yet published are ingested first."""
    store = _store(spark, data_dir)
    missing = tuple(name for name in tables if not store.is_written("published", name))
    if missing:
        curation.ingest_records(TableSet(spark, data_dir, every_file=True), store, tables=missing)
    return store


def salary_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts ``salary_changes`` into the curated salaries; returns every key's
    salary and whether the changes added or changed it."""
    t = _t(spark, data_dir)
    changes = t.changes("salary_changes", "salaries")
    curation.merge_salary_changes(_curated(spark, data_dir, ("salaries",)), changes)
    return curation.restated_salaries(t.salaries, changes).drop("lgid")


def season_append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the season in ``season_deliveries`` to the curated tables; after a stop,
    run it again.  Returns the published rows per table."""
    store = _curated(spark, data_dir)
    delivery = curation.delivered_season(spark.read.parquet(f"{data_dir.rstrip('/')}/season_deliveries.parquet"))
    season = delivery.teams.agg({"yearid": "max"}).first()[0]
    return curation.append_season(store, delivery, season)


def late_fielding_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies ``fielding_changes`` to the curated fielding table and returns the
    republished totals of the seasons they touch."""
    store = _curated(spark, data_dir, ("fielding",))
    if not store.is_written("published", "fielding_totals"):
        curation.publish_fielding_totals(store)
    return curation.apply_late_fielding(store, _t(spark, data_dir).changes("fielding_changes", "fielding"))


def season_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every season analysis on the curated tables of ``data_dir``.

    The report lives beside the curated store and is labelled with the
    store's fingerprint, so a rerun after a stop finishes only the analyses
    left, and a rerun after the store changed recomputes them all.
    """
    store = _curated(spark, data_dir)
    return report.season_report_run(store.tables(), f"{store.root}-report",
                                    label=store.fingerprint())


def live_team_home_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the batting table of ``data_dir`` into running team-season totals.

    Later calls add only the files that came since; a file replaced under its
    old name is not read again.
    """
    root = f"{curated_root(spark, data_dir)}-live-totals"
    # As a pattern, the path may name a file or a folder of files.
    return live_totals.live_team_home_runs(spark, f"{data_dir.rstrip('/')}/{{batting.parquet}}",
                                           f"{root}/tables", f"{root}/progress")


def hall_of_fame_induction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.hall_of_fame_induction_model(_t(spark, data_dir))


def pitcher_success_by_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.pitcher_success_by_hand(_t(spark, data_dir))


def fewest_wins_in_title_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.fewest_wins_in_title_season(_t(spark, data_dir))


def best_base_stealers(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.best_base_stealers(_t(spark, data_dir))


def college_alumni_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.college_alumni_pay(_t(spark, data_dir))


def attendance_win_correlation_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.attendance_win_correlation_by_season(_t(spark, data_dir))


def player_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the wide player-season table with one folder per season and returns it."""
    out = f"{new_run_dir(spark, 'player_seasons')}/rows"
    rows = records.player_season_records(_t(spark, data_dir))
    rows.hint("rebalance", "yearid").write.partitionBy("yearid").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the disagreements for review and returns them."""
    out = f"{new_run_dir(spark, 'reconciliation')}/rows"
    records.record_reconciliation(_t(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.teammate_distance(_t(spark, data_dir))


def next_season_wins_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.next_season_wins_forecast(_t(spark, data_dir))


def similar_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.similar_careers(_t(spark, data_dir))


def era_adjusted_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.era_adjusted_batting(_t(spark, data_dir))


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.winning_streaks(_t(spark, data_dir))


def scoring_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    return decades.scoring_eras(_t(spark, data_dir))


def career_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.career_survival(_t(spark, data_dir))


def title_attendance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.title_attendance_effect(_t(spark, data_dir))


def hand_success_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitching.hand_success_interval(_t(spark, data_dir))


def likely_same_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.likely_same_person(_t(spark, data_dir))


def aging_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.aging_curve(_t(spark, data_dir))


def delivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.delivery_differences(spark.read.parquet(f"{data_dir.rstrip('/')}/season_deliveries.parquet"))


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the profiles in order of ``playerid``, so that a lookup reads one part of one file, and returns them."""
    out = f"{new_run_dir(spark, 'profiles')}/rows"
    rows = records.player_profiles(_t(spark, data_dir))
    rows.repartitionByRange("playerid").sortWithinPartitions("playerid").write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)
