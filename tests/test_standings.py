"""Tests for game results and standings against hand-calculated values for a synthetic league."""

import pytest

from pennantry import Season
from pennantry.plans import standings
from tests.support import timestamp_at, build_game_tables, rows, team_fact, write_tables


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    """Write source tables for a four-week league.

    Weeks 1 to 3 are fully scored and include a tie. Week 4 has a null score and a bye.
    The facts include one duplicate and one restated score.
    """
    season_data = build_game_tables(
        (1, 1, 1, 100, 2, 90),
        (1, 1, 3, 60, 4, 50),
        (1, 2, 1, 80, 3, 80),
        (1, 2, 2, 95, 4, 40),
        (1, 3, 1, 70, 4, 120),
        (1, 3, 2, 70, 3, 30),
        (1, 4, 1, None, 2, 10),
        (1, 4, 3, 20, None, None),
    )
    season_data["team_facts"] += [
        team_fact(1, 1, None, 100, grain="weekly"),
        team_fact(2, 4, None, 999, grain="weekly", loaded=timestamp_at(days=-1)),
        *(team_fact(6, 2, day, 1) for day in range(7)),
    ]
    return write_tables(tmp_path_factory.mktemp("league"), **season_data)


def test_game_results(spark, league):
    results = rows(
        standings.game_results(spark, league), "matchup_id", "winner_team_id", "margin"
    )
    assert results == [
        (1, 1, 10),
        (2, 3, 10),
        (3, None, 0),
        (4, 2, 55),
        (5, 4, 50),
        (6, 2, 40),
    ]


def test_head_to_head_records(spark, league):
    assert rows(standings.head_to_head_records(spark, league).where("team_id = 1")) == [
        (1, 1, 2, 1, 1, 0, 0, 100, 90, 1),
        (1, 1, 3, 1, 0, 0, 1, 80, 80, 2),
        (1, 1, 4, 1, 0, 1, 0, 70, 120, 3),
    ]


def test_result_streaks(spark, league):
    assert rows(standings.result_streaks(spark, league).drop("league_id")) == [
        (1, 1, 1, "L", 1),
        (2, 2, 1, "W", 2),
        (3, 1, 1, "L", 1),
        (4, 1, 2, "W", 1),
    ]


def test_standings_by_week(spark, league):
    assert rows(standings.standings_by_week(spark, league).where("week_num >= 3")) == [
        (1, 3, 1, 1, 1, 1, 250, 2, -1),
        (1, 3, 2, 2, 1, 0, 255, 1, 2),
        (1, 3, 3, 1, 1, 1, 170, 3, -1),
        (1, 3, 4, 1, 2, 0, 210, 4, 0),
    ]


def test_all_play_records_include_byes(spark, league):
    assert rows(standings.all_play_records(spark, league).drop("league_id")) == [
        (1, 3, 5, 2, 2, pytest.approx(6 / 9)),
        (2, 4, 6, 3, 1, 0.65),
        (3, 4, 3, 6, 1, 0.35),
        (4, 3, 3, 6, 0, pytest.approx(3 / 9)),
    ]


def test_schedule_swap_records(spark, league):
    swaps_df = standings.schedule_swap_records(spark, league).where("team_id IN (1, 4)")
    assert rows(swaps_df.drop("league_id")) == [
        (1, 2, 3, 0, 0, 1),
        (1, 3, 1, 0, 2, 1),
        (1, 4, 1, 2, 0, 1),
        *((4, other_team_id, 1, 2, 0, 1) for other_team_id in (1, 2, 3)),
    ]


def test_strength_of_schedule(spark, league):
    team_1_row, _, team_3_row, _ = rows(standings.strength_of_schedule(spark, league))
    assert team_1_row == pytest.approx((1, 1, 3, 250 / 3, 290 / 3, 57.5, 85))
    assert team_3_row == pytest.approx((1, 3, 3, 170 / 3, 200 / 3, 257.5 / 3, None))


def test_weekly_awards_break_ties_by_lower_id_and_skip_tied_games(spark, league):
    awards = rows(
        standings.weekly_awards(spark, league), "week_num", "award", "team_id"
    )
    award_names = [
        "biggest_win",
        "high_score",
        "low_score",
        "lucky_win",
        "narrowest_win",
        "unlucky_loss",
    ]
    assert awards[:6] == [(1, *award) for award in zip(award_names, [1, 1, 4, 3, 1, 2])]
    assert awards[6:12] == [
        (2, *award) for award in zip(award_names, [2, 2, 4, 2, 2, 4])
    ]


def test_cross_league_ranking(spark, league):
    assert rows(
        standings.cross_league_ranking(spark, league).drop("league_id", "games")
    ) == [
        (1, 250, 225, 11111, 2, 0.5),
        (2, 255, 225, 11333, 1, 0.75),
        (3, 170, 225, 7555, 4, 0),
        (4, 210, 225, 9333, 3, 0.25),
    ]


def test_playoff_race_stays_open_on_a_possible_tie(spark, league):
    season = Season.open(spark, league).with_rules(playoff_teams=2)
    assert rows(standings.playoff_race(spark, season).drop("league_id")) == [
        (1, 3, 1, 5, "open"),
        (2, 4, 1, 6, "clinched"),
        (3, 3, 0, 3, "open"),
        (4, 2, 0, 2, "eliminated"),
    ]


def test_matchup_comebacks(spark, tables):
    comeback_facts = [
        (1, 1, None),
        (2, 1, 5),
        (1, 2, 2.5),
        (1, 2, 2.5),
        (1, 3, 1),
        (2, None, 99),
    ]
    source = tables(
        matchup=[(1, 1, 1, 1, 2), (2, 1, 1, 3, 4), (3, 1, 1, 5, 6)],
        team_facts=[
            *(team_fact(1, *fact) for fact in comeback_facts),
            *(
                team_fact(matchup_id, team_id, 1, 2)
                for matchup_id, team_id in ((2, 3), (2, 4), (3, 5))
            ),
        ],
    )
    assert rows(
        standings.matchup_comebacks(spark, source).drop("league_id", "week_num")
    ) == [
        (1, 3, 1, 1, 5.0, 3),
        (2, 1, 0, None, None, None),
    ]


def test_team_rolling_form(spark, tables):
    facts = [
        team_fact(1, 1, day, points)
        for day, points in ((1, 2), (1, 2), (7, None), (8, 3))
    ]
    form_df = standings.team_rolling_form(
        spark, tables(matchup=[(1, 1, 1, 1, 2)], team_facts=facts)
    )
    assert rows(form_df.drop("league_id", "team_id")) == [
        (1, 4, 4, 1, None, 4),
        (7, 0, 4, 2, None, 4),
        (8, 3, 3, 2, 4, 7),
    ]
