"""Tests for roster and player metrics against hand-computed results for a synthetic league."""

import pytest

from pennantry.plans import players
from tests.support import player_fact, rows, write_tables

# Columns: week, team, player, day, slot, points.
LINEUP_ROWS = [
    *[(1, 1, 11, 1, 0, 5)] * 2,
    (1, 1, 12, 1, 16, 7),
    (1, 1, 13, 2, 16, 7),
    (1, 2, 21, 1, 13, 3),
    (1, 2, 22, 1, 0, None),
    (1, 2, 23, 2, None, 9),
    (2, 2, 11, 8, 0, 4),
    (2, 1, 21, 8, 13, 6),
    (2, 1, 14, 9, 0, 6),
    (3, 1, 12, 15, 0, 1),
]


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("league"),
        team=[(1, "One"), (2, "Two")],
        player=[
            (player, "Player", str(player)) for player in (11, 12, 13, 14, 21, 22, 23)
        ],
        matchup=[(week, 1, week, 1, 2) for week in (1, 2, 3)],
        player_facts=[player_fact(*row) for row in LINEUP_ROWS],
    )


def test_bench_points(spark, league):
    assert rows(players.bench_points(spark, league).where("week_num = 1")) == [
        (1, 1, 1, 10, 14, 12, 7),
        (1, 1, 2, 3, 0, None, None),
    ]


def test_pickup_value(spark, league):
    assert rows(players.pickup_value(spark, league)) == [
        (1, 1, 2, 11, 12, 14, 6),
        (1, 2, 1, 3, 4, 11, 4),
    ]


def test_player_ownership(spark, league):
    assert rows(players.player_ownership(spark, league).where("player_id < 13")) == [
        (1, 11, 1, 1, 0.5, None),
        (1, 12, 1, 0, 0.5, None),
        (2, 11, 1, 1, 0.5, 0),
        (3, 12, 1, 1, 1.0, 1),
    ]


def test_player_value_over_median(spark, league):
    hitters_df = players.player_value_over_median(spark, league).where(
        "position = 'hitter'"
    )
    assert rows(hitters_df.drop("league_id", "position", "weeks")) == [
        (1, 11, 10, 5, 1),
        (1, 12, 1, 0, 0),
        (1, 14, 6, 1, 1),
        (2, 11, 4, -1, 0),
        (2, 22, 0, -5, 0),
    ]


def test_roster_stints(spark, league):
    assert rows(players.roster_stints(spark, league).where("player_id < 13")) == [
        (1, 1, 11, 1, 1, 1, 10, False),
        (1, 1, 12, 1, 1, 1, 0, False),
        (1, 1, 12, 3, 3, 1, 1, True),
        (1, 2, 11, 2, 2, 1, 4, True),
    ]


def test_season_honours(spark, league):
    assert rows(players.season_honours(spark, league).drop("player_name")) == [
        (11, 2, 2, 2, 2),
        (12, 1, 1, 1, 1),
        (14, 1, 1, 1, 1),
        (21, 2, 2, 2, 1),
        (22, 1, 1, 1, 0),
    ]


def test_season_player_leaders(spark, league):
    leaders_df = players.season_player_leaders(spark, league).where(
        "position = 'hitter'"
    )
    assert rows(leaders_df.drop("league_id", "position")) == [
        (1, 11, 1, 10, 1),
        (2, 14, 1, 6, 1),
        (3, 11, 2, 4, 1),
        (4, 12, 1, 1, 1),
        (5, 22, 2, 0, 1),
    ]


def test_slot_points_rollup(spark, league):
    hitting = (6, 4, 21, 4.2)
    pitching = (2, 1, 9, 4.5)
    combined = (8, 5, 30, 30 / 7)
    assert rows(players.slot_points_rollup(spark, league)) == [
        ("all", None, None, None, *combined),
        ("league", 1, None, None, *combined),
        ("position", 1, "hitter", None, *hitting),
        ("position", 1, "pitcher", None, *pitching),
        ("slot", 1, "hitter", 0, *hitting),
        ("slot", 1, "pitcher", 13, *pitching),
    ]


@pytest.fixture
def trades(tables):
    """Player 1 is traded to team 1 by two different teams. Player 4 is on two rosters on day 2."""
    history_by_player = {
        1: [
            (2, 1, 0),
            (1, 2, 10),
            (1, 3, 1),
            (3, 4, 0),
            (3, 5, None),
            (1, 6, 50),
            (1, 6, 50),
        ],
        2: [(1, 1, 0), (2, 2, 4), (3, None, 9)],
        3: [(1, 5, 0), (3, 6, 7)],
        4: [(5, 1, 0), (5, 2, 0), (6, 2, 0), (6, 3, 0)],
    }
    facts = [
        player_fact(1, team, player, day, 0, points)
        for player, history in history_by_player.items()
        for team, day, points in history
    ]
    return tables(matchup=[(1, 1, 1, 1, 2)], player_facts=facts)


def test_player_moves(spark, trades):
    assert rows(players.player_moves(spark, trades).drop("league_id")) == [
        (1, 1, 3, 3, 4, False),
        (1, 2, 1, 1, 2, True),
        (1, 3, 1, 5, 6, True),
        (2, 1, 2, 1, 2, True),
        (3, 1, 3, 5, 6, True),
        (4, 5, 6, 1, 3, False),
    ]


def test_points_are_attributed_to_only_one_trade(spark, trades):
    assert rows(players.trade_balances(spark, trades).drop("league_id")) == [
        (1, 2, 1, 1, 11, 4, 7),
        (1, 3, 1, 1, 100, 7, 93),
        (2, 1, 1, 1, 4, 11, -7),
        (3, 1, 1, 1, 7, 100, -93),
    ]
