"""Poisson binomial distribution of wins over independent games with varying win probabilities."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    col,
    collect_list,
    count,
    count_if,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    xxhash64,
    zip_with,
)

from pennantry.keys import LEAGUE_TEAM_KEY
from pennantry.operators.skew import split_by_size
from pennantry.runtime import materialize

MAX_LISTED_GAMES = 250
BLOCK_MERGE_FAN_IN = 16
TALLY_COLUMNS = ["games", "wins", "expected_wins"]
BLOCK_SCHEMA = (
    "league_id long, team_id long, block long, games long, wins long, expected_wins double, "
    "fewest long, distribution array<double>"
)


def compute_win_count_probabilities(
    trials: DataFrame, max_listed_games: int = MAX_LISTED_GAMES
) -> DataFrame:
    """Compute each team's probabilities of at least and at most its actual number of wins.

    ``trials`` has one row per game, with its win probability ``chance`` and outcome ``won``. For
    most teams, games are collected into an array and folded sequentially. Teams with more than
    ``max_listed_games`` are processed in blocks, which are convolved in a tree reduction. Both
    methods only sum products of probabilities, preserving relative precision in extreme tails.
    """
    split = split_by_size(trials, LEAGUE_TEAM_KEY, max_listed_games)
    probabilities = _compute_tail_probabilities(
        _compute_distribution_by_fold(split.small)
    )
    if split.large is None:
        return probabilities
    return probabilities.union(
        _compute_tail_probabilities(
            _compute_distribution_by_blocks(split.large, max_listed_games)
        )
    )


def _compute_distribution_by_fold(trials: DataFrame) -> DataFrame:
    def add_trial(distribution: Column, win_prob: Column) -> Column:
        return zip_with(
            array_append(distribution, 0.0),
            array_prepend(distribution, 0.0),
            lambda if_lost, if_won: if_lost * (1 - win_prob) + if_won * win_prob,
        )

    win_probs = sort_array(collect_list("chance"))
    return trials.groupBy(*LEAGUE_TEAM_KEY).agg(
        count("*").alias("games"),
        count_if("won").alias("wins"),
        F.sum("chance").alias("expected_wins"),
        lit(0).alias("fewest"),
        aggregate(win_probs, array(lit(1.0)), add_trial).alias("distribution"),
    )


def _compute_distribution_by_blocks(
    trials: DataFrame, games_per_block: int
) -> DataFrame:
    max_games = trials.groupBy(*LEAGUE_TEAM_KEY).count().agg(F.max("count")).first()[0]
    num_blocks = math.ceil(max_games / games_per_block)
    # Row ids are nondeterministic, so materialize the block assignments before shuffling on them.
    blocks = materialize(
        trials.select(
            *LEAGUE_TEAM_KEY,
            pmod(xxhash64(monotonically_increasing_id()), lit(num_blocks)).alias(
                "block"
            ),
            lit(1).alias("games"),
            col("won").cast("long").alias("wins"),
            col("chance").alias("expected_wins"),
            lit(0).alias("fewest"),
            array(1 - col("chance"), "chance").alias("distribution"),
        )
    )
    while True:
        blocks = blocks.groupBy(*LEAGUE_TEAM_KEY, "block").applyInPandas(
            _convolve, BLOCK_SCHEMA
        )
        if num_blocks == 1:
            return blocks
        blocks = blocks.withColumn("block", floor(col("block") / BLOCK_MERGE_FAN_IN))
        num_blocks = math.ceil(num_blocks / BLOCK_MERGE_FAN_IN)


def _convolve(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge blocks by convolution, trimming only tail values that are 0 in double precision."""
    min_wins = blocks["fewest"].sum()
    distribution = np.ones(1)
    for block_distribution in blocks["distribution"]:
        distribution = np.convolve(distribution, block_distribution)
        first, last = np.flatnonzero(distribution)[[0, -1]]
        min_wins = min_wins + first
        distribution = distribution[first : last + 1]
    totals = {name: blocks[name].sum() for name in TALLY_COLUMNS}
    return blocks.head(1).assign(**totals, fewest=min_wins, distribution=[distribution])


def _compute_tail_probabilities(team_distributions: DataFrame) -> DataFrame:
    """Sum each tail of ``distribution``, where index i is the probability of ``fewest + i`` wins."""
    observed_index = col("wins") - col("fewest")

    def sum_probabilities(predicate: Callable[[Column], Column]) -> Column:
        tail = F.filter("distribution", lambda _, index: predicate(index))
        return least(lit(1.0), aggregate(tail, lit(0.0), lambda acc, x: acc + x))

    return team_distributions.select(
        *LEAGUE_TEAM_KEY,
        *TALLY_COLUMNS,
        sum_probabilities(lambda index: index >= observed_index).alias(
            "chance_at_least"
        ),
        sum_probabilities(lambda index: index <= observed_index).alias(
            "chance_at_most"
        ),
    )
