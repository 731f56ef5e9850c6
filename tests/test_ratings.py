"""Tests for iterative ratings against direct solutions, using in-task and join-based solvers."""

from collections import defaultdict

import numpy as np
import pytest

from pennantry.plans import ratings
from pennantry.runtime import ROWS_PER_TASK_CONF
from tests.support import build_game_tables, rows, settings, run_reference_query


@pytest.fixture(params=[10_000, 30], ids=["all leagues small", "one league large"])
def either_way(request, spark, leagues):
    sizes = [len(sides) for _, sides in leagues.values()]
    assert min(sizes) < 30 < max(sizes)
    with settings(spark, {ROWS_PER_TASK_CONF: request.param}):
        yield


@pytest.fixture(scope="module")
def leagues(messy):
    """Map each league to its sorted team IDs and (team index, opponent index, game side) tuples."""
    sides_by_league = defaultdict(list)
    for side in run_reference_query(messy, "game_sides"):
        sides_by_league[side["league_id"]].append(side)
    indexed_leagues = {}
    for league, sides in sorted(sides_by_league.items()):
        teams = sorted({side["team_id"] for side in sides})
        indexed_leagues[league] = teams, [
            (teams.index(side["team_id"]), teams.index(side["opponent_team_id"]), side)
            for side in sides
        ]
    return indexed_leagues


def assert_close(df, expected):
    np.testing.assert_allclose(
        rows(df), np.array(sorted(expected), float), rtol=0, atol=1e-8
    )


def test_elo(spark, messy, leagues, either_way):
    expected = []
    for league, (teams, sides) in leagues.items():
        elo = [1500.0] * len(teams)
        for week in sorted({side["week_num"] for *_, side in sides}):
            deltas = defaultdict(float)
            for team_idx, opponent_idx, side in sides:
                if side["week_num"] == week:
                    win_prob = 1 / (
                        1 + 10 ** ((elo[opponent_idx] - elo[team_idx]) / 400)
                    )
                    deltas[team_idx] += 32 * (
                        (np.sign(float(side["margin"])) + 1) / 2 - win_prob
                    )
            for team_idx, delta in deltas.items():
                expected.append(
                    (
                        league,
                        week,
                        teams[team_idx],
                        elo[team_idx],
                        elo[team_idx] + delta,
                    )
                )
                elo[team_idx] += delta
    assert_close(ratings.elo_ratings(spark, messy), expected)


def test_margin_ratings(spark, messy, leagues, either_way):
    expected = []
    for league, (teams, sides) in leagues.items():
        matrix, margins = np.eye(len(teams)), np.zeros(len(teams))
        for team_idx, opponent_idx, side in sides:
            matrix[team_idx, team_idx] += 1
            matrix[team_idx, opponent_idx] -= 1
            margins[team_idx] += float(side["margin"])
        mean_points = np.mean([float(side["points"]) for *_, side in sides])
        solution = np.linalg.solve(matrix, mean_points + margins)
        expected += [
            (league, *row)
            for row in zip(teams, matrix.diagonal() - 1, margins, solution)
        ]
    assert_close(ratings.margin_ratings(spark, messy), expected)


def test_victory_rank(spark, messy, leagues, either_way):
    expected = []
    for league, (teams, sides) in leagues.items():
        num_teams = len(teams)
        wins = np.zeros((num_teams, num_teams))
        for team_idx, opponent_idx, side in sides:
            wins[team_idx, opponent_idx] += side["margin"] > 0
        edge_weights = np.where(wins.any(axis=0), wins, 1)
        matrix = np.eye(num_teams) - 0.85 * edge_weights / edge_weights.sum(axis=0)
        pagerank = np.linalg.solve(matrix, np.full(num_teams, 0.15 / num_teams))
        expected += [(league, *row) for row in zip(teams, wins.sum(axis=1), pagerank)]
    assert_close(ratings.victory_rank(spark, messy), expected)


def test_league_with_only_ties_has_equal_ratings(spark, tables):
    source = tables(**build_game_tables((1, 1, 1, 10, 2, 10)))
    assert rows(ratings.victory_rank(spark, source)) == [(1, 1, 0, 0.5), (1, 2, 0, 0.5)]
    assert rows(ratings.margin_ratings(spark, source), "rating") == [(10.0,), (10.0,)]


def test_schedule_groups(spark, tables, either_way):
    # IDs above 2 ** 53 would lose precision if cast to double.
    chain = [
        2**60 + int(offset) for offset in np.random.default_rng(5).permutation(200)
    ]
    edges = [
        *((1, home, away) for home, away in zip(chain, chain[1:])),
        *((1, 50, spoke) for spoke in range(40, 45)),
        *[(1, 7, 7), (1, 8, None), (1, None, 9), (1, None, None), (1, 41, 50)],
        *[(2, 7, 8), (2, chain[0], 8)],
    ]
    source = tables(
        matchup=[(n, league, 1, *teams) for n, (league, *teams) in enumerate(edges)]
    )
    components = [
        *((1, members) for members in (chain, [*range(40, 45), 50], [7], [8], [9])),
        (2, [7, 8, chain[0]]),
    ]
    assert rows(ratings.schedule_groups(spark, source)) == sorted(
        (league, team, min(members), len(members))
        for league, members in components
        for team in members
    )
