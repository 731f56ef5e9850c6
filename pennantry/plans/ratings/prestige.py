"""PageRank over the graph of wins.

The rank of unbeaten teams (dangling nodes) is redistributed uniformly, like the teleportation
term, so both can be replaced by a constant. Iterating ``weight = 1 + DAMPING * (incoming weight)``
and normalizing each league to sum to 1 gives the same fixed point without a league-wide
aggregation in each iteration.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pennantry.functions.results import sums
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

DAMPING = 0.85
TOLERANCE = 1e-9
# Each iteration reduces a league's total error to at most DAMPING times its previous value.
MAX_ITERATIONS = math.ceil(math.log(TOLERANCE / 2, DAMPING))
CHECKPOINT_INTERVAL = 4

SCHEMA = "league_id long, team_id long, wins long, prestige double"


def victory_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's PageRank score (``prestige``), which rewards wins over strong teams.

    A team distributes 85% of its score to the teams that beat it, or to the whole league if it is
    unbeaten. Tied games contribute nothing. Scores sum to 1 within each league.
    """
    is_win = (col("points") > col("opponent_points")).alias("won")
    results = unpivot_game_sides(get_scored_games(Season.open(spark, source))).select(
        *LEAGUE_TEAM_KEY, "opponent_team_id", is_win
    )
    return solve_by_league(
        split_by_size(results, LEAGUE_KEY), SCHEMA, _solve_in_task, _solve_with_joins
    )


def _solve_in_task(results: pd.DataFrame) -> pd.DataFrame:
    teams, team_idx, opponent_idx = index_teams(results)
    is_win = results["won"].to_numpy()
    winner_idx = team_idx[is_win]
    loser_idx = opponent_idx[is_win]
    edge_weights = DAMPING / np.bincount(loser_idx)[loser_idx]
    weights = np.ones(len(teams))
    for _ in range(MAX_ITERATIONS):
        weights = 1.0 + np.bincount(
            winner_idx, edge_weights * weights[loser_idx], len(teams)
        )
    league_totals = pd.Series(weights).groupby(teams["league_id"]).transform("sum")
    return teams.assign(
        wins=np.bincount(winner_idx, minlength=len(teams)),
        prestige=weights / league_totals,
    )


def _solve_with_joins(results: DataFrame) -> DataFrame:
    win_counts = (
        results.where("won").groupBy(*LEAGUE_TEAM_KEY, "opponent_team_id").count()
    )
    loss_counts = win_counts.groupBy(*LEAGUE_OPPONENT_KEY).agg(
        F.sum("count").alias("losses")
    )
    edge_weight = (DAMPING * col("count") / col("losses")).alias("share")
    edges = materialize_as_table(
        join_group_values(win_counts, loss_counts, LEAGUE_OPPONENT_KEY).select(
            *LEAGUE_TEAM_KEY, "opponent_team_id", edge_weight
        )
    )
    teams = materialize_as_table(
        results.groupBy(*LEAGUE_TEAM_KEY).agg(count_if("won").alias("wins"))
    )

    weights = base_weights = teams.select(*LEAGUE_TEAM_KEY, lit(1.0).alias("weight"))
    for _ in range(0, MAX_ITERATIONS, CHECKPOINT_INTERVAL):
        prev_weights = weights
        for _ in range(CHECKPOINT_INTERVAL):
            contributions = edges.join(
                rename_as_opponent(weights, "weight"), LEAGUE_OPPONENT_KEY
            ).select(*LEAGUE_TEAM_KEY, col("share") * col("opponent_weight"))
            weights = (
                base_weights.union(contributions)
                .groupBy(*LEAGUE_TEAM_KEY)
                .agg(*sums("weight"))
            )
        weights = materialize_as_table(weights)
        if _has_converged(prev_weights, weights):
            break

    league_totals = weights.groupBy(*LEAGUE_KEY).agg(
        F.sum("weight").alias("league_weight")
    )
    return join_group_values(
        teams.join(weights, LEAGUE_TEAM_KEY), league_totals, LEAGUE_KEY
    ).select(*teams.columns, (col("weight") / col("league_weight")).alias("prestige"))


def _has_converged(prev_weights: DataFrame, weights: DataFrame) -> bool:
    """Check whether the remaining error in every league is within tolerance.

    Weights increase monotonically by geometrically decaying increments, which bounds the error.
    """
    decay = DAMPING**CHECKPOINT_INTERVAL
    combined_weights = prev_weights.withColumnRenamed("weight", "before").unionByName(
        weights, allowMissingColumns=True
    )
    error_bound = (1 - F.sum("before") / F.sum("weight")) * decay / (1 - decay)
    league_errors = combined_weights.groupBy(*LEAGUE_KEY).agg(
        error_bound.alias("to_come")
    )
    return league_errors.where(col("to_come") > TOLERANCE / 2).isEmpty()
