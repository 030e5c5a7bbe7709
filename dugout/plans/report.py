"""The season report: every season analysis run on the curated tables, each
result written as its own table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from dugout.plans import (
    attendance,
    batting,
    careers,
    college,
    decades,
    earnings,
    fielding,
    forecast,
    graph,
    halloffame,
    managers,
    people,
    pitching,
    quality,
    records,
    standings,
    titles,
)
from dugout.sources import TableSet
from dugout.sources.curated import finished

# The analyses of the report, by the name of the table each one writes.
ANALYSES: dict[str, Callable[[TableSet], DataFrame]] = {
    "year_range": people.year_range,
    "shortest_players": people.shortest_players,
    "namesake_groups": people.namesake_groups,
    "tallest_by_country": people.tallest_by_country,
    "career_span_check": people.career_span_check,
    "school_earnings_by_name": earnings.school_earnings_by_name,
    "school_earnings_by_id": earnings.school_earnings_by_id,
    "state_college_earnings": earnings.state_college_earnings,
    "team_payroll_by_season": earnings.team_payroll_by_season,
    "payroll_rank_within_season": earnings.payroll_rank_within_season,
    "champion_payroll_rank": earnings.champion_payroll_rank,
    "salary_growth_by_season": earnings.salary_growth_by_season,
    "cost_per_win_by_season": earnings.cost_per_win_by_season,
    "salary_percentiles_by_season": earnings.salary_percentiles_by_season,
    "salary_outliers": earnings.salary_outliers,
    "debut_cohort_earnings": earnings.debut_cohort_earnings,
    "college_players_by_state": college.college_players_by_state,
    "putouts_by_position_group": fielding.putouts_by_position_group,
    "putouts_by_position_group_by_season": fielding.putouts_by_position_group_by_season,
    "primary_position": fielding.primary_position,
    "fielding_percentage_by_position": fielding.fielding_percentage_by_position,
    "utility_players": fielding.utility_players,
    "strikeouts_per_game_by_decade": decades.strikeouts_per_game_by_decade,
    "home_runs_per_game_by_decade": decades.home_runs_per_game_by_decade,
    "walk_rate_by_decade": decades.walk_rate_by_decade,
    "complete_game_rate_by_decade": decades.complete_game_rate_by_decade,
    "franchise_decade_records": decades.franchise_decade_records,
    "steal_success_percent": batting.steal_success_percent,
    "steal_success_ratio": batting.steal_success_ratio,
    "career_batting_totals": batting.career_batting_totals,
    "season_home_run_leaders": batting.season_home_run_leaders,
    "batting_average_leaders": batting.batting_average_leaders,
    "midseason_moves": batting.midseason_moves,
    "hr_so_correlation_by_season": batting.hr_so_correlation_by_season,
    "award_winner_seasons": batting.award_winner_seasons,
    "era_leaders": pitching.era_leaders,
    "strikeouts_per_nine_by_season": pitching.strikeouts_per_nine_by_season,
    "left_handed_pitcher_shares": pitching.left_handed_pitcher_shares,
    "best_team_never_champion": titles.best_team_never_champion,
    "worst_champion_season": titles.worst_champion_season,
    "worst_champion_excluding_year": titles.worst_champion_excluding_year,
    "wins_leader_title_share": titles.wins_leader_title_share,
    "champion_next_season_wins": titles.champion_next_season_wins,
    "franchises_never_champion": titles.franchises_never_champion,
    "park_attendance_extremes": attendance.park_attendance_extremes,
    "attendance_win_correlation": attendance.attendance_win_correlation,
    "title_attendance_change": attendance.title_attendance_change,
    "title_attendance_summary": attendance.title_attendance_summary,
    "playoff_attendance_change": attendance.playoff_attendance_change,
    "playoff_attendance_summary": attendance.playoff_attendance_summary,
    "home_attendance_per_game": attendance.home_attendance_per_game,
    "managers_award_both_leagues": managers.managers_award_both_leagues,
    "manager_career_records": managers.manager_career_records,
    "team_season_standings": standings.team_season_standings,
    "pythagorean_wins": standings.pythagorean_wins,
    "payroll_win_correlation": standings.payroll_win_correlation,
    "franchise_name_history": standings.franchise_name_history,
    "roster_sizes": standings.roster_sizes,
    "hall_of_fame_inductees": halloffame.hall_of_fame_inductees,
    "ballot_vote_share": halloffame.ballot_vote_share,
    "induction_wait_by_decade": halloffame.induction_wait_by_decade,
    "data_quality_report": quality.data_quality_report,
    "orphan_reference_check": quality.orphan_reference_check,
    "teammate_components": graph.teammate_components,
    "distinct_players_per_season_approx": graph.distinct_players_per_season_approx,
    "pitcher_success_by_hand": pitching.pitcher_success_by_hand,
    "hand_success_interval": pitching.hand_success_interval,
    "fewest_wins_in_title_season": titles.fewest_wins_in_title_season,
    "best_base_stealers": batting.best_base_stealers,
    "era_adjusted_batting": batting.era_adjusted_batting,
    "college_alumni_pay": earnings.college_alumni_pay,
    "attendance_win_correlation_by_season": attendance.attendance_win_correlation_by_season,
    "title_attendance_effect": attendance.title_attendance_effect,
    "next_season_wins_forecast": forecast.next_season_wins_forecast,
    "winning_streaks": standings.winning_streaks,
    "scoring_eras": decades.scoring_eras,
    "career_survival": careers.career_survival,
    "aging_curve": careers.aging_curve,
    "similar_careers": careers.similar_careers,
    "teammate_distance": graph.teammate_distance,
    "likely_same_person": people.likely_same_person,
    "player_profiles": records.player_profiles,
}


def season_report_run(tables: TableSet, out_dir: str,
                      analyses: dict[str, Callable[[TableSet], DataFrame]] | None = None,
                      parallel: int = 4, label: str = "report") -> DataFrame:
    """Run each analysis on ``tables`` and write its result as its own table to ``out_dir/label``.

    ``label`` names the input, such as the fingerprint of the curated tables.  Results that were finished under the
    same label are not computed again, so a report that was stopped goes on with the ones left.  Up to ``parallel``
    analyses run at once, so the many small ones share the cluster instead of queueing behind each other.  Returns an
    index of the written tables (analysis, path), in the order of ``analyses``.
    """
    chosen = analyses or ANALYSES

    def one(item: tuple[str, Callable[[TableSet], DataFrame]]) -> tuple[str, str]:
        name, analysis = item
        path = f"{out_dir.rstrip('/')}/{label}/{name}"
        if not finished(tables.spark, path):
            analysis(tables).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return tables.spark.createDataFrame(list(pool.map(one, chosen.items())), "analysis string, path string")
