"""Test win-count probabilities and sketch estimates against exact computations."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, explode, floor, sequence, when

from pennantry import Season
from pennantry.operators.win_counts import compute_win_count_probabilities
from pennantry.plans import players, standings
from pennantry.sources.schemas import PLAYER_FACTS
from tests.messy_season import generate_messy_tables
from tests.support import player_fact, rows, run_reference_query


def compute_exact_win_stats(trials):
    """Return games, wins, expected wins and both tail probabilities of (win_prob, won) trials."""
    win_probs = [win_prob for win_prob, _ in trials]
    wins = sum(won for _, won in trials)
    distribution = reduce(
        np.convolve, ([1 - win_prob, win_prob] for win_prob in win_probs)
    )
    return (
        len(trials),
        wins,
        sum(win_probs),
        sum(distribution[wins:]),
        sum(distribution[: wins + 1]),
    )


def test_record_odds(spark, messy):
    sides = run_reference_query(messy, "game_sides")
    scores = defaultdict(list)
    trials = defaultdict(list)
    for side in sides:
        scores[side["league_id"], side["week_num"]].append(side["points"])
    for side in sides:
        week_scores = scores[side["league_id"], side["week_num"]]
        win_prob = sum(score < side["points"] for score in week_scores) / (
            len(week_scores) - 1
        )
        trials[side["league_id"], side["team_id"]].append(
            (win_prob, side["margin"] > 0)
        )
    expected = sorted(
        (*team_key, *compute_exact_win_stats(games))
        for team_key, games in trials.items()
    )
    np.testing.assert_allclose(
        rows(standings.record_odds(spark, messy)), expected, rtol=1e-12
    )


def test_win_count_probabilities_for_teams_exceeding_max_listed_games(spark):
    rng = np.random.default_rng(1)
    win_probs = rng.random(5000)
    games_by_team = [
        list(zip(win_probs, rng.random(5000) < win_probs)),
        list(zip(win_probs / 500, rng.random(5000) < win_probs / 400)),
        [(0.5, True)] * 300,
        [(0.5, True)] * 200 + [(0.5, False)] * 51,
        [(1.0, True), (0.0, False)] * 10,
        [(0.5, True), (0.5, False), (0.1, True)],
        [(0.3, False)],
    ]
    trials_pdf = pd.DataFrame(
        [
            (1, team, *game)
            for team, games in enumerate(games_by_team)
            for game in games
        ],
        columns=["league_id", "team_id", "chance", "won"],
    )
    probabilities_df = compute_win_count_probabilities(
        spark.createDataFrame(trials_pdf), max_listed_games=2
    )
    expected = [
        (1, team, *compute_exact_win_stats(games))
        for team, games in enumerate(games_by_team)
    ]
    np.testing.assert_allclose(rows(probabilities_df), expected, rtol=1e-12)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, tables):
    season = generate_messy_tables()
    lognormal_points = (
        np.random.default_rng(2).lognormal(5, 2, 30_000).astype(int) / 100
    )
    season["player_facts"] += [
        player_fact(1, 100, 1, 1, 0, points) for points in lognormal_points
    ]
    folder = tables(**season)
    scores = defaultdict(list)
    for day in run_reference_query(folder, "player_days"):
        if day["position"] and day["points"] is not None:
            scores[day["league_id"], day["position"]].append(float(day["points"]))
    result = rows(players.approx_points_quantiles(spark, folder))
    assert {row[:2] for row in result} == set(scores)
    for league, position, count, min_points, max_points, *quantiles in result:
        group_scores = sorted(scores[league, position])
        assert (count, min_points, max_points) == (
            len(group_scores),
            group_scores[0],
            group_scores[-1],
        )
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(group_scores, value) + 1
            max_rank = bisect_right(group_scores, value)
            tolerance = count / 500 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_player_reach_is_within_tolerance_and_ignores_duplicates(spark, tables):
    season = Season.open(spark, tables(player_facts=[player_fact(1, 1, 1, 1, 0, 1)]))
    team_id = col("team_id")
    facts_df = (
        season.player_facts.withColumn(
            "team_id", explode(sequence(team_id, team_id * 200_000))
        )
        .withColumn("league_id", floor(team_id / 10))
        .withColumn(
            "player_id", when(team_id <= 50, 2).when(team_id <= 60, 3).otherwise(1)
        )
        .withColumn("lineup_slot_id", when(col("player_id") == 3, 16).otherwise(0))
    )

    def compute_reach(df):
        return rows(
            players.approx_player_reach(spark, season.with_tables(**{PLAYER_FACTS: df}))
        )

    popular_player, rare_player = compute_reach(facts_df)
    assert rare_player == (2, 50, 50, 6)
    np.testing.assert_allclose(
        popular_player[1:], (199_940, 199_940, 19_995), rtol=0.04
    )
    reach_with_duplicates = compute_reach(facts_df.union(facts_df).repartition(5))
    assert [row[2:] for row in reach_with_duplicates] == [
        popular_player[2:],
        rare_player[2:],
    ]
