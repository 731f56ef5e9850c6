"""Tests for forecast models: holdout accuracy and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, when

from pennantry import Season
from pennantry.catalog import get_reference_sql
from pennantry.operators.weeks import get_current_weeks, with_weeks_ago
from pennantry.plans import forecasts
from pennantry.sources.releases import ReleaseStore
from pennantry.sources.schemas import PLAYER_FACTS, TEAM_FACTS
from tests.skilled_season import generate_skill_based_tables
from tests.support import (
    force_large_data_plan,
    query_duckdb,
    build_game_tables,
    player_fact,
    rows,
    team_fact,
    write_tables,
)


@pytest.fixture(scope="module", params=["made up", "sf0.01"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "made up":
        return write_tables(
            tmp_path_factory.mktemp("skilled"), **generate_skill_based_tables()
        )
    return data_dir / request.param


def table(folder, name: str) -> pd.DataFrame:
    return query_duckdb(folder, get_reference_sql(name)).df()


def load_reference_with_weeks_ago(folder, name: str) -> pd.DataFrame:
    """Return a reference SQL result with ``weeks_ago`` relative to each league's current week."""
    current_weeks = table(folder, "current_week").rename(
        columns={"week_num": "current"}
    )
    return (
        table(folder, name).merge(current_weeks).eval("weeks_ago = current - week_num")
    )


def error(predicted, actual) -> float:
    return np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)


def perturb_future_facts(season: Season, table_name: str, column: str, value) -> Season:
    """Return the season with a fact column set to ``value`` for the current and later weeks."""
    future_df = with_weeks_ago(season.schedule, get_current_weeks(season)).where(
        "weeks_ago <= 0"
    )
    original_df = season.table(table_name)
    perturbed_col = when(col("weeks_ago").isNull(), col(column)).otherwise(value)
    joined_df = original_df.join(
        future_df.select("matchup_id", "weeks_ago"), "matchup_id", "left"
    )
    perturbed_df = joined_df.withColumn(column, perturbed_col).select(
        original_df.columns
    )
    return season.with_tables(**{table_name: perturbed_df})


def test_win_forecast_is_competitive_with_higher_mean_baseline(spark, folder, output):
    forecast = forecasts.matchup_win_forecast(spark, folder, output).toPandas()
    history = load_reference_with_weeks_ago(folder, "game_sides").query("weeks_ago > 0")
    means = history.groupby("team_id").points.mean()
    games = (
        load_reference_with_weeks_ago(folder, "games")
        .query("weeks_ago == 0")
        .merge(forecast, how="outer")
    )
    assert (
        games.outcome == (np.sign(games.home_points - games.away_points) + 1) / 2
    ).all()
    mean_diff = (games.home_team_id.map(means) - games.away_team_id.map(means)).fillna(
        0
    )
    assert games.home_win_chance.between(0, 1).all()
    baseline_mse = error(0.5 + 0.1 * np.sign(mean_diff), games.outcome)
    assert error(games.home_win_chance, games.outcome) <= 1.03 * baseline_mse

    sides = load_reference_with_weeks_ago(folder, "scheduled_sides").dropna()
    upcoming_ids = sides.query(
        "weeks_ago < 0 and team_id < opponent_team_id"
    ).matchup_id
    stored_df = ReleaseStore(spark, output).latest().read("coming_matchups").dropna()
    assert rows(stored_df, "matchup_id") == sorted(zip(upcoming_ids))


def test_team_forecast_beats_team_mean_baseline(spark, folder):
    forecast = (
        forecasts.team_score_forecast(spark, folder).toPandas().set_index("team_id")
    )
    facts = load_reference_with_weeks_ago(folder, "scheduled_team_facts").query(
        "agg_type == 'daily'"
    )
    means = {
        name: facts.query(condition).groupby("team_id").points.mean()
        for name, condition in (("earlier", "weeks_ago > 0"), ("now", "weeks_ago == 0"))
    }
    teams = pd.DataFrame(means).dropna().join(forecast, how="outer")
    np.testing.assert_allclose(teams.actual, teams.now)
    assert teams.predicted.between(teams.low, teams.high).all()
    assert error(teams.predicted, teams.actual) < error(teams.earlier, teams.actual)
    assert 0.7 < teams.actual.between(teams.low, teams.high).mean() < 0.9


def test_player_forecast_beats_player_mean_baseline(spark, folder):
    forecast = forecasts.player_points_forecast(spark, folder).toPandas()
    means_sql = """
        WITH facts AS (
            SELECT *, scoring_period_id > max(scoring_period_id) OVER () - 7 AS is_held_out
            FROM matchup_scoring_period_player
            WHERE agg_type = 'daily' AND points IS NOT NULL AND lineup_slot_id <> 17
        )
        SELECT player_id, count(*) FILTER (NOT is_held_out) AS history_rows,
               avg(points) FILTER (NOT is_held_out) AS earlier,
               avg(points) FILTER (is_held_out) AS now
        FROM facts GROUP BY ALL
    """
    players = query_duckdb(folder, means_sql).df().dropna().merge(forecast, how="outer")
    np.testing.assert_allclose(players.actual, players.now)
    assert error(players.predicted, players.actual) < error(
        players.earlier, players.actual
    )


def test_forecasts_have_no_target_leakage(spark, messy):
    season = Season.open(spark, messy)
    new_points = (col("points") * 3 + col("team_id") % 7).cast("decimal(12,2)")
    team_perturbed_season = perturb_future_facts(
        season, TEAM_FACTS, "points", new_points
    )
    player_points = when(col("scoring_period_id") > 64, new_points).otherwise(
        col("points")
    )
    player_perturbed_season = season.with_tables(
        **{PLAYER_FACTS: season.player_facts.withColumn("points", player_points)}
    )
    for query, perturbed in (
        (forecasts.matchup_win_forecast, team_perturbed_season),
        (forecasts.team_score_forecast, team_perturbed_season),
        (forecasts.player_points_forecast, player_perturbed_season),
    ):
        before, after = (
            np.array(rows(query(spark, source))) for source in (season, perturbed)
        )
        np.testing.assert_allclose(before[:, :-1], after[:, :-1], rtol=1e-9)
        assert (before[:, -1] != after[:, -1]).any()


def test_pickups_are_free_agents_and_predict_signings(spark, data_dir):
    folder = data_dir / "sf0.01"
    recommendations = forecasts.pickup_recommendations(spark, folder).toPandas()
    rosters = load_reference_with_weeks_ago(folder, "player_days")
    last_week = rosters.query("weeks_ago == 1")
    last_week_teams = last_week[["league_id", "team_id"]].drop_duplicates()
    teams = last_week_teams.merge(query_duckdb(folder, "SELECT team_id FROM team").df())
    assert len(recommendations) == len(recommendations.merge(teams)) == 5 * len(teams)
    assert recommendations.merge(last_week, on=["league_id", "player_id"]).empty
    for _, group in recommendations.groupby(["league_id", "team_id"]):
        ranked = group.sort_values(["score", "player_id"], ascending=[False, True])
        assert (
            list(ranked.suggestion_rank) == [1, 2, 3, 4, 5]
            and group.player_id.is_unique
        )

    player_ids = set(query_duckdb(folder, "FROM player").df().player_id)
    free_agents = {
        league: player_ids - set(ids)
        for league, ids in last_week.groupby("league_id").player_id
    }
    this_week = rosters.query("weeks_ago == 0")[
        ["league_id", "team_id", "player_id"]
    ].drop_duplicates()
    signings = sum(
        player in free_agents[league]
        for league, _, player in this_week.merge(teams).to_numpy()
    )
    random_precision = signings / sum(
        len(free_agents[league]) for league in teams.league_id
    )
    assert (
        len(recommendations.merge(this_week)) / len(recommendations)
        > 20 * random_precision
    )


def test_pickups_ignore_the_current_week(spark, messy):
    season = Season.open(spark, messy)
    expected = rows(forecasts.pickup_recommendations(spark, season))
    perturbed = perturb_future_facts(
        season, PLAYER_FACTS, "player_id", col("player_id") + 1
    )
    assert rows(forecasts.pickup_recommendations(spark, perturbed)) == expected


def test_pickups_rank_team_history_above_popularity_in_other_leagues(spark, tables):
    # Team 1 re-signs player 9 every other week; player 8 is rostered in league 2 all season.
    roster_rows = [
        *((1, week, 1, 1) for week in range(1, 7)),
        *((1, week, 1, 9) for week in (1, 3, 3, 5)),
        *((2, week, 2, 8) for week in range(1, 7)),
    ]
    weeks = [(league, week) for league in (1, 2) for week in range(1, 8)]
    source = tables(
        team=[(1, "One")],
        player=[(player, None, None) for player in range(1, 10)],
        matchup=[
            (10 * league + week, league, week, league, None) for league, week in weeks
        ],
        team_facts=[
            team_fact(matchup, 1, day, None) for matchup in (17, 27) for day in range(7)
        ],
        player_facts=[
            player_fact(10 * league + week, team, player, None, 17, None)
            for league, week, team, player in roster_rows
        ],
    )
    recommendations = rows(forecasts.pickup_recommendations(spark, source))
    assert [player for *_, player, _ in recommendations] == [9, 8, 2, 3, 4]


def test_pickups_are_limited_to_available_free_agents(spark, tables):
    # Team 3 is not in the team table: it gets no recommendations, but its player is unavailable.
    source = tables(
        team=[(1, "One"), (2, "Two")],
        player=[(player, "Some", "Player") for player in range(1, 6)],
        matchup=[(1, 1, 1, 1, 2), (2, 1, 2, 1, 2)],
        team_facts=[team_fact(2, 1, day, 1) for day in range(8, 15)],
        player_facts=[player_fact(1, team, team, 1, None, None) for team in (1, 2, 3)],
    )
    recommendations_df = forecasts.pickup_recommendations(spark, source)
    assert rows(recommendations_df, "team_id", "player_id") == [
        (1, 4),
        (1, 5),
        (2, 4),
        (2, 5),
    ]


def test_style_clusters_assign_teams_to_nearest_centroid(spark, folder):
    teams = (
        forecasts.team_style_clusters(spark, folder).toPandas().sort_values("team_id")
    )
    features_sql = """
        SELECT team_id, avg((lineup_slot_id = 16)::INT), avg((lineup_slot_id IN (13, 14, 15))::INT),
               count(DISTINCT player_id)
        FROM matchup_scoring_period_player JOIN team USING (team_id)
        WHERE agg_type = 'daily' AND lineup_slot_id IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    np.testing.assert_allclose(
        teams.iloc[:, :4], query_duckdb(folder, features_sql).fetchall(), rtol=1e-12
    )
    features = teams.iloc[:, 1:4]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(teams.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == teams.cluster).mean() > 0.97


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_up_to_k_distinct_feature_vectors_get_one_cluster_each(spark, tables, distinct):
    roster_sizes = [1] * 200 + list(range(1, distinct + 1))
    source = tables(
        team=[(team, "Team") for team in range(len(roster_sizes))],
        player_facts=[
            player_fact(1, team, player, 1, 0, 1)
            for team, size in enumerate(roster_sizes)
            for player in range(size)
        ],
    )
    clusters = set(
        rows(forecasts.team_style_clusters(spark, source), "players_used", "cluster")
    )
    assert clusters == {(size + 1, size) for size in range(distinct)}


def test_empty_clusters_are_reseeded(spark, messy, monkeypatch):
    centroids = [np.zeros(3), np.full(3, 1000.0)]
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda model: centroids)
    assert set(rows(forecasts.team_style_clusters(spark, messy), "cluster")) == set(
        zip(range(4))
    )


def test_playoff_odds_sum_to_available_spots_and_match_clinch_status(spark, folder):
    odds = forecasts.playoff_odds(spark, folder).toPandas()
    race = table(folder, "playoff_race").merge(odds, how="outer")
    assert len(race) == len(odds)
    assert (race.query("status == 'clinched'").playoff_chance == 1).all()
    assert (race.query("status == 'eliminated'").playoff_chance == 0).all()
    assert (
        odds[["title_chance", "top_seed_chance"]].max(axis=1) <= odds.playoff_chance
    ).all()
    leagues = odds.groupby("league_id")
    np.testing.assert_allclose(
        leagues.playoff_chance.sum(), leagues.size().clip(upper=4)
    )
    np.testing.assert_allclose(leagues[["title_chance", "top_seed_chance"]].sum(), 1)


def test_playoff_odds_beat_baselines_in_three_week_backtest(spark, folder):
    season = Season.open(spark, folder)
    schedule_df = with_weeks_ago(season.schedule, get_current_weeks(season))

    def read_as_of(table_name: str, weeks_ago: int):
        matchups_df = schedule_df.where(col("weeks_ago") >= weeks_ago)
        return season.table(table_name).join(matchups_df, "matchup_id", "left_semi")

    backtest_season = season.with_tables(
        matchup=read_as_of("matchup", 0), **{TEAM_FACTS: read_as_of(TEAM_FACTS, 3)}
    )
    odds = forecasts.playoff_odds(spark, backtest_season).toPandas()
    teams = odds.merge(
        load_reference_with_weeks_ago(folder, "standings_by_week").query(
            "weeks_ago == 0"
        )
    )
    qualified = (teams.place <= 4).astype(float)
    ranks = teams.groupby("league_id").table_points.rank(
        method="first", ascending=False
    )
    uniform_odds = (4 / teams.groupby("league_id").team_id.transform("size")).clip(
        upper=1
    )
    baseline_mse = min(error(ranks <= 4, qualified), error(uniform_odds, qualified))
    assert error(teams.playoff_chance, qualified) < 0.75 * baseline_mse


def test_playoff_odds_favour_stronger_team_and_are_deterministic(spark, tables):
    season = build_game_tables(
        *((1, week, 1, 100 + week, 2, 50) for week in range(1, 6))
    )
    season["team_facts"] += [team_fact(5, 1, day, 1) for day in range(7)]
    season["matchup"] += [(week, 1, week, 1, 2) for week in range(6, 14)]
    source = tables(**season)
    strong_team, weak_team = rows(forecasts.playoff_odds(spark, source))
    assert (
        strong_team[:5] == (1, 1, 10, 8, 1.0) and strong_team[-1] > 0.9 > weak_team[-1]
    )
    with force_large_data_plan(spark, rows_per_task=100):
        assert rows(forecasts.playoff_odds(spark, source)) == [strong_team, weak_team]


@pytest.mark.parametrize("ids", [(1, 2, 3, 4, 5, 6), (6, 5, 4, 3, 2, 1)])
def test_identical_teams_have_equal_playoff_odds_regardless_of_id(spark, tables, ids):
    season = build_game_tables(
        *((1, 1, ids[home], 50, ids[home + 1], 50) for home in (0, 2, 4))
    )
    season["team_facts"] += [team_fact(1, ids[0], day, 1) for day in range(7)]
    season["matchup"] += [
        (10 + home, 1, 2, ids[home], ids[home + 3]) for home in range(3)
    ]
    odds = forecasts.playoff_odds(spark, tables(**season), simulations=5000).toPandas()
    np.testing.assert_allclose(odds.playoff_chance, 2 / 3, atol=0.025)


def test_tiebreaker_includes_simulated_points(spark, tables):
    season = build_game_tables((1, 1, 1, 100.5, 2, 50), (1, 1, 3, 100, 4, 50))
    season["team_facts"] += [team_fact(1, 1, day, 1) for day in range(7)]
    season["matchup"] += [(3, 1, 2, 1, 4), (4, 1, 2, 3, 2)]
    odds_df = forecasts.playoff_odds(spark, tables(**season), simulations=5000)
    top_seed_odds = dict(rows(odds_df, "team_id", "top_seed_chance"))
    assert abs(top_seed_odds[1] - top_seed_odds[3]) < 0.06


def test_playoff_odds_are_unchanged_when_team_exceeds_rows_per_task(spark, tables):
    season = build_game_tables((1, 1, 1, 60, 2, 50))
    season["team_facts"] += [team_fact(1, 1, day, 1) for day in range(7)]
    season["matchup"] += [
        (matchup_id, 1, 2, 1, 2 + matchup_id % 5) for matchup_id in range(2, 400)
    ]
    source = tables(**season)
    expected = rows(forecasts.playoff_odds(spark, source, simulations=20))
    with force_large_data_plan(spark, rows_per_task=100):
        assert rows(forecasts.playoff_odds(spark, source, simulations=20)) == expected
