"""Weekly Elo ratings."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from pennantry.functions.results import game_outcome_score
from pennantry.keys import (
    LEAGUE_KEY,
    LEAGUE_OPPONENT_KEY,
    LEAGUE_TEAM_KEY,
    TEAM_WEEK_KEY,
)
from pennantry.operators.games import (
    rename_as_opponent,
    get_scored_games,
    unpivot_game_sides,
)
from pennantry.operators.league_solver import index_teams, solve_by_league
from pennantry.operators.skew import split_by_size
from pennantry.runtime import materialize_as_table
from pennantry.sources.season import Season, Source

START_RATING = 1500.0
K_FACTOR = 32
RATING_SCALE = 400

SCHEMA = "league_id long, week_num int, team_id long, rating_before double, rating_after double"


def elo_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's Elo rating before and after every week in which it played.

    Teams start at 1500. All games in a week use the ratings from the start of that week, so game
    order doesn't matter and the rating changes within a league-week sum to 0.
    """
    results = unpivot_game_sides(get_scored_games(Season.open(spark, source))).select(
        *TEAM_WEEK_KEY,
        "opponent_team_id",
        game_outcome_score("points", "opponent_points").alias("value"),
    )
    return solve_by_league(
        split_by_size(results, LEAGUE_KEY), SCHEMA, _solve_in_task, _solve_with_joins
    )


def _compute_rating_delta(outcome, rating, opponent_rating):
    """Compute the rating change from a game. Accepts NumPy arrays or Spark columns."""
    return K_FACTOR * (
        outcome - 1 / (1 + 10 ** ((opponent_rating - rating) / RATING_SCALE))
    )


def _solve_in_task(results: pd.DataFrame) -> pd.DataFrame:
    teams, team_idx, opponent_idx = index_teams(results)
    outcomes = results["value"].to_numpy()
    ratings = np.full(len(teams), START_RATING)
    history = []
    for week, row_idx in sorted(results.groupby("week_num").indices.items()):
        deltas = _compute_rating_delta(
            outcomes[row_idx],
            ratings[team_idx[row_idx]],
            ratings[opponent_idx[row_idx]],
        )
        new_ratings = ratings + np.bincount(team_idx[row_idx], deltas, len(teams))
        active_idx = np.unique(team_idx[row_idx])
        history.append(
            teams.iloc[active_idx].assign(
                week_num=week,
                rating_before=ratings[active_idx],
                rating_after=new_ratings[active_idx],
            )
        )
        ratings = new_ratings
    return pd.concat(history)


def _solve_with_joins(results: DataFrame) -> DataFrame:
    weeks = sorted(
        row.week_num for row in results.select("week_num").distinct().collect()
    )
    ratings = results.select(
        *LEAGUE_TEAM_KEY, lit(START_RATING).alias("rating")
    ).distinct()
    rating = col("rating")
    history = None
    for week in weeks:
        deltas = (
            results.where(col("week_num") == week)
            .join(rename_as_opponent(ratings, "rating"), LEAGUE_OPPONENT_KEY)
            .join(ratings, LEAGUE_TEAM_KEY)
            .groupBy(*TEAM_WEEK_KEY)
            .agg(
                F.sum(
                    _compute_rating_delta(col("value"), rating, col("opponent_rating"))
                ).alias("change")
            )
        )
        week_ratings = materialize_as_table(
            ratings.join(deltas, LEAGUE_TEAM_KEY, "left").select(
                *TEAM_WEEK_KEY,
                rating.alias("rating_before"),
                (rating + zeroifnull("change")).alias("rating_after"),
            )
        )
        history = week_ratings if history is None else history.union(week_ratings)
        ratings = week_ratings.select(
            *LEAGUE_TEAM_KEY, col("rating_after").alias("rating")
        )
    return history.where(col("week_num").isNotNull())
