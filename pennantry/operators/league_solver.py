"""Run iterative computations independently for each league.

Almost all leagues are tiny. They are shuffled once into hash buckets, and each bucket is solved in
NumPy. A league too large for a single task is solved with iterative distributed joins instead.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pennantry.keys import LEAGUE_OPPONENT_KEY, LEAGUE_TEAM_KEY
from pennantry.operators.skew import Split
from pennantry.runtime import rows_per_task, get_shuffle_partitions


class TeamIndex(NamedTuple):
    """A bucket's teams sorted by id, with the positional index of each row's team and opponent."""

    teams: pd.DataFrame
    own: np.ndarray
    other: np.ndarray


def index_teams(game_sides: pd.DataFrame) -> TeamIndex:
    teams = (
        game_sides[LEAGUE_TEAM_KEY]
        .drop_duplicates()
        .sort_values(LEAGUE_TEAM_KEY, ignore_index=True)
    )
    index = pd.MultiIndex.from_frame(teams)
    team_indices, opponent_indices = (
        index.get_indexer(pd.MultiIndex.from_frame(game_sides[key]))
        for key in (LEAGUE_TEAM_KEY, LEAGUE_OPPONENT_KEY)
    )
    return TeamIndex(teams, team_indices, opponent_indices)


def solve_by_league(
    leagues: Split,
    schema: str,
    local_solver: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``local_solver`` to buckets of small leagues and ``distributed_solver`` to large ones."""
    spark = leagues.rows.sparkSession
    num_buckets = max(
        math.ceil(leagues.rows.count() / rows_per_task(spark)),
        get_shuffle_partitions(spark),
    )
    bucket = pmod(xxhash64("league_id"), lit(num_buckets))
    result = leagues.small.groupBy(bucket).applyInPandas(local_solver, schema)
    return (
        result
        if leagues.large is None
        else result.unionByName(distributed_solver(leagues.large))
    )
