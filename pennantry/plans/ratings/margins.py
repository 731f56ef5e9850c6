"""Team ratings in points, based on margin of victory.

A team's ``edge`` (its rating offset from the league's mean score) satisfies

    (games + 1) * edge - (sum of its opponents' edges) = total margin

The coefficient matrix is the schedule's graph Laplacian plus the identity. It is symmetric
positive definite, so the conjugate gradient method converges in a few dozen iterations. The error
in each offset is bounded by the largest absolute residual.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from pennantry.functions.points import (
    from_hundredths,
    to_hundredths,
    cast_decimals_to_double,
)
from pennantry.keys import LEAGUE_KEY, LEAGUE_OPPONENT_KEY, LEAGUE_TEAM_KEY
from pennantry.operators.games import (
    rename_as_opponent,
    get_scored_games,
    unpivot_game_sides,
)
from pennantry.operators.league_solver import index_teams, solve_by_league
from pennantry.operators.skew import join_group_values, split_by_size
from pennantry.runtime import materialize_as_table
from pennantry.sources.season import Season, Source

# Measured in hundredths of a point, like the margins and rating offsets below.
TOLERANCE = 1e-7
MAX_ITERATIONS = 10_000

SCHEMA = "league_id long, team_id long, edge double"


def margin_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's rating in points from its margins, adjusted for opponent ratings.

    Ratings are regularized with one extra tied game against an average team. This shrinks ratings
    based on few games toward the mean and makes a league's mean rating equal its mean score.
    """
    points = to_hundredths("points")
    results = unpivot_game_sides(get_scored_games(Season.open(spark, source))).select(
        *LEAGUE_TEAM_KEY,
        "opponent_team_id",
        points.alias("points"),
        (points - to_hundredths("opponent_points")).alias("margin"),
    )
    leagues = split_by_size(results, LEAGUE_KEY)
    offsets = solve_by_league(leagues, SCHEMA, _solve_in_task, _solve_with_joins)
    league_means = leagues.rows.groupBy(*LEAGUE_KEY).agg(avg("points").alias("level"))
    teams = leagues.rows.groupBy(*LEAGUE_TEAM_KEY).agg(
        count("*").alias("games"),
        from_hundredths(F.sum("margin")).alias("total_margin"),
    )
    rating = ((col("level") + col("edge")) / 100).alias("rating")
    return cast_decimals_to_double(
        join_group_values(
            teams.join(offsets, LEAGUE_TEAM_KEY), league_means, LEAGUE_KEY
        ).select(*teams.columns, rating)
    )


def _solve_in_task(results: pd.DataFrame) -> pd.DataFrame:
    teams, team_idx, opponent_idx = index_teams(results)
    diagonal = np.bincount(team_idx) + 1.0
    offsets = np.zeros(len(teams))
    residual = np.bincount(team_idx, results["margin"])
    direction = residual / diagonal
    for _ in range(MAX_ITERATIONS):
        if np.abs(residual).max() <= TOLERANCE:
            return teams.assign(edge=offsets)
        matvec = diagonal * direction - np.bincount(team_idx, direction[opponent_idx])
        residual_norm_sq = np.sum(residual**2 / diagonal)
        step_size = residual_norm_sq / np.sum(direction * matvec)
        offsets = offsets + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / diagonal
            + np.sum(residual**2 / diagonal) / residual_norm_sq * direction
        )
    raise ArithmeticError(
        f"The margin ratings did not settle in {MAX_ITERATIONS} steps"
    )


def _solve_with_joins(results: DataFrame) -> DataFrame:
    game_counts = materialize_as_table(
        results.groupBy(*LEAGUE_TEAM_KEY, "opponent_team_id").count()
    )
    diagonal = col("diagonal")
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    state = (
        results.groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            (count("*") + 1).alias("diagonal"),
            F.sum("margin").cast("double").alias("residual"),
        )
        .withColumns({"edge": lit(0.0), "direction": residual / diagonal})
    )
    for _ in range(MAX_ITERATIONS):
        opponent_sums = (
            game_counts.join(
                rename_as_opponent(state, "direction"), LEAGUE_OPPONENT_KEY
            )
            .groupBy(*LEAGUE_TEAM_KEY)
            .agg(F.sum(col("count") * col("opponent_direction")).alias("pull"))
        )
        state = materialize_as_table(
            state.join(opponent_sums, LEAGUE_TEAM_KEY)
            .withColumn("image", diagonal * direction - col("pull"))
            .drop("pull")
        )
        max_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state.agg(
                F.max(F.abs(residual)),
                F.sum(residual * residual / diagonal),
                F.sum(direction * matvec),
                F.sum(residual * matvec / diagonal),
                F.sum(matvec * matvec / diagonal),
            ).first()
        )
        if max_residual <= TOLERANCE:
            return state.select(*LEAGUE_TEAM_KEY, "edge")
        step_size = residual_norm_sq / curvature
        # Expand the next residual's preconditioned squared norm algebraically to avoid another pass.
        next_residual_norm_sq = max(
            residual_norm_sq
            - 2 * step_size * cross_term
            + step_size**2 * matvec_norm_sq,
            0.0,
        )
        next_residual = residual - step_size * matvec
        state = state.withColumns(
            {
                "edge": col("edge") + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal
                + next_residual_norm_sq / residual_norm_sq * direction,
            }
        )
    raise ArithmeticError(
        f"The margin ratings did not settle in {MAX_ITERATIONS} steps"
    )
