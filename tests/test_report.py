"""Tests for the weekly report queries against hand-calculated results."""

import pytest
from pyspark.errors import AnalysisException

from pennantry import Season
from pennantry.plans import report
from pennantry.sources.releases import ReleaseStore
from tests.cases import LUCK_GAMES, make_single_matchup
from tests.support import build_game_tables, rows, team_fact, write_parquet_file


def test_luck_chart(spark, tables):
    chart_df = report.luck_chart(spark, tables(**build_game_tables(*LUCK_GAMES)))
    columns = ["team_id", "actual_record", "adjusted_record", "luck_pts", "chart_order"]
    assert rows(chart_df, *columns) == [
        (1, "1-1-1", "1-0-2", 0, 2),
        (2, "2-1-0", "2-0-1", 0, 1),
        (3, "1-1-1", "0-2-1", 1, 3),
        (4, "1-2-0", "1-2-0", 0, 4),
        (11, "0-1-0", "0-1-0", 0, 3),
        (12, "1-0-0", "0-1-0", 1, 1),
        (13, "0-1-0", "0-0-1", -1, 4),
        (14, "1-0-0", "1-0-0", 0, 2),
        (21, "0-0-0", "0-0-0", 0, 2),
        (22, "0-0-0", "1-0-0", 0, 3),
        (23, "1-0-0", "0-0-1", 1, 1),
        (24, "0-1-0", "0-1-0", 0, 4),
        (31, "0-1-0", "0-1-0", 0, 4),
        (32, "1-0-0", "0-1-0", 2, 1),
        (33, "0-1-0", "0-1-0", 0, 5),
        (34, "1-0-0", "1-0-0", 0, 2),
        (35, "0-1-0", "1-0-0", -2, 6),
        (36, "1-0-0", "1-0-0", 0, 3),
    ]


def test_medians_are_exact_and_include_byes(spark, tables):
    scoreboard_df = report.weekly_scoreboard(
        spark, tables(**build_game_tables(*LUCK_GAMES))
    ).where("league_id > 1")
    assert set(rows(scoreboard_df, "league_id", "median_points")) == {
        (2, 30.0),
        (3, 20.0),
        (4, 0.15),
    }


def test_duplicate_scores_multiply_counts_without_join_fanout(spark, tables):
    season_data = build_game_tables((1, 1, 1, 20, 2, 10))
    season_data["team_facts"] *= 100_000
    standings_df = report.luck_standings(spark, tables(**season_data))
    assert rows(standings_df, "team_id", "wins", "losses") == [
        (1, 10**10, 0),
        (2, 0, 10**10),
    ]


def test_current_week(spark, tables):
    # Maps (league, week) to the days with facts for the first team and for the second team.
    days_by_league_week = {
        (1, 1): (range(1, 8), []),
        (1, 2): (range(8, 15), []),
        (1, 3): (range(15, 18), []),
        (2, 1): (range(1, 5), []),
        (2, 2): (range(5, 19), []),
        (3, 1): (range(1, 7), range(1, 7)),
        (4, 1): (range(1, 5), range(5, 8)),
        (5, 1): (range(1, 7), [None]),
        (6, 1): (range(1, 7), [0]),
        (7, 1): ([-64, -1, 0, 63, 64, 128], [2**31 - 1]),
    }
    source = tables(
        matchup=[
            (matchup_id, league_id, week, 1, 2)
            for matchup_id, (league_id, week) in enumerate(days_by_league_week)
        ],
        team_facts=[
            team_fact(matchup_id, team_id, day, 1, grain="daily" if day else "weekly")
            for matchup_id, days_per_team in enumerate(days_by_league_week.values())
            for team_id, team_days in enumerate(days_per_team, 1)
            for day in team_days
        ],
    )
    assert rows(report.current_week(spark, source)) == [
        (1, 2),
        (2, 2),
        (4, 1),
        (6, 1),
        (7, 1),
    ]
    short_week_season = (
        Season.open(spark, source).with_rules(complete_week_days=3).for_leagues([1, 3])
    )
    assert rows(report.current_week(spark, short_week_season)) == [(1, 3), (3, 1)]


def test_performers(spark, tables):
    source = tables(**make_single_matchup())
    columns = ["team_id", "position", "performer_rank", "player_name", "point_total"]
    assert rows(report.top_performers(spark, source), *columns) == [
        (1, "hitter", 1, "Ann Able", 12.0),
        (1, "hitter", 2, "Bo B&B", 8.0),
        (1, "hitter", 3, "Cy Cole", 4.0),
        (1, "pitcher", 1, "Ed ", 6.5),
        (1, "pitcher", 2, "Ann Able", -3.0),
        (1, "pitcher", 3, "Gil Gray", None),
        (2, "hitter", 1, "Flo Fox", None),
    ]
    assert rows(report.worst_performers(spark, source), *columns) == [
        (1, "pitcher", 1, "Ann Able", -3.0),
        (2, "hitter", 1, "Flo Fox", None),
    ]
    totals_df = report.team_totals(spark, source)
    assert rows(totals_df, "team_id", "point_total") == [(1, 31.5), (2, 0.0)]


def test_outcomes_multiply_duplicates_rank_nulls_last_and_skip_byes(spark, tables):
    season_data = build_game_tables(
        (1, 1, 1, 10, 2, 10), (1, 1, 3, None, 4, 30), (1, 1, 5, 40, None, None)
    )
    season_data["team_facts"].append(team_fact(1, 1, None, 10, grain="weekly"))
    tie_outcome = (1, 6, 0, 0, 1, 0, 0, 1)
    outcomes_df = report.weekly_outcomes(spark, tables(**season_data))
    assert rows(outcomes_df.drop("league_id", "week_num", "team_name")) == [
        *[(1, *tie_outcome)] * 2,
        *[(2, *tie_outcome)] * 2,
        (3, 6, 6, 0, 0, 0, 0, 0, 0),
        (4, 5, 6, 0, 0, 0, 1, 0, 0),
    ]


def test_luck_by_week(spark, tables):
    luck_df = report.luck_by_week(
        spark, tables(**build_game_tables(*LUCK_GAMES)), league_ids=[1]
    )
    assert rows(
        luck_df.where("team_id = 2"), "week_num", "luck_pts", "running_luck"
    ) == [
        (1, -1, -1),
        (2, 0, -1),
        (3, 1, 0),
    ]


def test_luck_adjusted_standings(spark, tables):
    season = Season.open(
        spark, tables(**build_game_tables(*LUCK_GAMES[:2]))
    ).with_rules(playoff_teams=2)
    assert rows(
        report.luck_adjusted_standings(spark, season).drop("league_id", "team_name")
    ) == [
        (1, 1, 1, "in"),
        (2, 3, 2, "robbed"),
        (3, 2, 3, "lucky"),
        (4, 4, 4, "out"),
    ]


def test_matchups_drop_byes_and_unknown_teams_only(spark, tables):
    season_data = make_single_matchup()
    season_data["team"].append((3, None))
    season_data["matchup"] += [
        (2, 1, 1, 3, 3),
        (3, 1, 1, 1, None),
        (4, 1, 1, 9, 2),
        (5, 1, 2, 1, 2),
    ]
    assert rows(report.matchups(spark, tables(**season_data))) == [
        (1, 1, 1, 1, "A & <B>", 2, "A & <B>"),
        (1, 1, 2, 3, None, 3, None),
    ]


def test_lines_totals_and_summaries_distinguish_teams_with_same_name(spark, tables):
    source = tables(**make_single_matchup())
    home_lines = (
        "Ann Able (12.00 pts)<br>Bo B&amp;B (8.00 pts)<br>Cy Cole (4.00 pts)",
        "Ed  (6.50 pts)<br>Ann Able (-3.00 pts)<br>Gil Gray ( pts)",
        "Ann Able (-3.00 pts)",
    )
    away_lines = ("Flo Fox ( pts)", None, "Flo Fox ( pts)")
    assert rows(report.performer_lines(spark, source)) == [
        (1, 1, 1, *home_lines),
        (1, 1, 2, *away_lines),
    ]
    assert rows(
        report.position_totals(spark, source), "team_id", "position", "point_total"
    ) == [
        (1, "hitter", 28.0),
        (1, "pitcher", 3.5),
        (2, "hitter", 0.0),
    ]
    columns = [
        "side",
        "title",
        "day_3",
        "total",
        "top_hitters",
        "top_pitchers",
        "worst",
    ]
    assert rows(report.matchup_summaries(spark, source), *columns) == [
        ("away", "A & <B> vs A & <B>", None, None, *away_lines),
        ("home", "A & <B> vs A & <B>", -2.0, 31.5, *home_lines),
    ]


def test_daily_points_number_duplicates_and_sort_nulls_last(spark, tables):
    season_data = make_single_matchup()
    season_data["team_facts"] += [
        team_fact(1, 1, *row) for row in ((2, 7), (2, None), (None, 3))
    ]
    daily_df = report.team_daily_points(spark, tables(**season_data)).where(
        "team_id = 1"
    )
    expected_points = [27.5, 7.0, 7.0, None, -2.0, 3.0]
    assert rows(daily_df, "day_of_week", "point_total") == list(
        enumerate(expected_points, 1)
    )


def test_box_score_shifts_days_left_and_requires_both_positions(spark, tables):
    scoring_df = report.team_scoring(spark, tables(**make_single_matchup()))
    columns = [
        "team_id",
        "day_1",
        "day_2",
        "day_3",
        "day_4",
        "total",
        "offense",
        "pitching",
    ]
    assert rows(scoring_df, *columns) == [(1, 27.5, 7.0, -2.0, None, 31.5, 28.0, 3.5)]


def test_stored_pivot_width_matches_longest_week(spark, tables, output):
    source = tables(**make_single_matchup(away_days=16))
    pivot_df = report.daily_pivot(spark, source, output)
    assert rows(pivot_df, "team_id", "num_days", "later_points") == [
        (1, 3, None),
        (2, 16, 2.0),
    ]
    stored_df = ReleaseStore(spark, output).latest().read("daily_pivot")
    assert stored_df.columns[-2:] == ["day_16", "num_days"]
    with pytest.raises(ValueError, match="16 daily scores"):
        report.daily_pivot(spark, source, output, width=15)


def test_stored_pivot_preserves_all_points_with_many_duplicates(spark, tables, output):
    season_data = make_single_matchup()
    season_data["team_facts"] += [team_fact(1, 2, 7, 1)] * 1000
    pivot_df = report.daily_pivot(spark, tables(**season_data), output)
    assert rows(pivot_df.where("team_id = 2"), "num_days", "later_points") == [
        (1007, 993.0)
    ]
    stored_df = ReleaseStore(spark, output).latest().read("daily_pivot")
    assert stored_df.columns[-2:] == ["day_1007", "num_days"]
    assert rows(stored_df, "team_id", "day_367", "day_1007") == [
        (1, None, None),
        (2, 1, 1),
    ]


def test_league_filter_on_input_matches_filter_on_output(spark, messy):
    filtered_season = Season.open(spark, messy).for_leagues([3])
    for query in (report.luck_chart, report.team_scoring):
        assert (
            rows(query(spark, filtered_season))
            == rows(query(spark, messy).where("league_id = 3"))
            != []
        )


def test_empty_league_filter_returns_no_rows(spark, messy):
    assert (
        rows(report.current_week(spark, Season.open(spark, messy).for_leagues([])))
        == []
    )


def test_report_filters_by_league_and_week(spark, messy):
    parameters = {"league_id": 1, "matchup_period_id": 3}
    expected = rows(report.named_parameter_query(spark, messy, parameters=parameters))
    assert (
        rows(report.player_weekly_points(spark, messy, league_ids=[1], week=3))
        == expected
        != []
    )


def test_requested_week_may_be_incomplete(spark, tables):
    source = tables(
        team=[(2, "Two")],
        matchup=[(1, 1, 4, 1, 2)],
        team_facts=[team_fact(1, 2, 22, 5)],
    )
    assert rows(report.team_daily_points(spark, source)) == []
    assert rows(report.team_daily_points(spark, source, week=4)) == [
        (1, 4, 1, 2, "Two", 5.0)
    ]


def test_parameterized_table_name_resolves_against_given_source(spark, tables):
    session = spark.newSession()
    sql = "SELECT team_name FROM IDENTIFIER(:t)"
    for team_name in ("First", "Second"):
        source = tables(team=[(1, team_name)])
        result_df = report.named_parameter_query(session, source, sql, {"t": "team"})
        assert rows(result_df) == [(team_name,)]
        assert not session.catalog.tableExists("team")


def test_existing_temp_views_are_preserved(spark, tables):
    session = spark.newSession()
    session.sql("SELECT 'mine' AS team_name").createTempView("team")
    result_df = report.named_parameter_query(
        session, tables(team=[(1, "One")]), "FROM team SELECT *"
    )
    assert rows(result_df) == [(1, "One")]
    assert rows(session.table("team")) == [("mine",)]


def test_query_requires_only_referenced_tables(spark, tmp_path):
    write_parquet_file(tmp_path / "team.parquet", "team", [(1, "One")])
    assert rows(
        report.named_parameter_query(spark, tmp_path, "SELECT * FROM team")
    ) == [(1, "One")]
    with pytest.raises(AnalysisException, match="player"):
        report.named_parameter_query(spark, tmp_path, "SELECT * FROM player")


def test_named_parameters_filter_results(spark, messy):
    filtered_df = report.named_parameter_query(
        spark, messy, parameters={"league_id": 2}
    )
    unfiltered_df = report.named_parameter_query(spark, messy)
    assert rows(filtered_df) == rows(unfiltered_df.where("league_id = 2")) != []


def test_named_parameters_prevent_sql_injection(spark, tables):
    # The sample SQL injection payload must match only the team with that literal name.
    payload = "x' OR '1' = '1"
    source = tables(team=[(1, payload), (2, "x")])
    sql = "SELECT team_id FROM team WHERE team_name = :name"
    assert rows(
        report.named_parameter_query(spark, source, sql, {"name": payload})
    ) == [(1,)]
