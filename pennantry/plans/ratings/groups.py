"""Connected components of each league's schedule graph."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from pennantry.keys import LEAGUE_KEY, LEAGUE_TEAM_KEY
from pennantry.operators.components import contract_to_stars, find_component_roots
from pennantry.operators.league_solver import index_teams, solve_by_league
from pennantry.operators.skew import join_group_values, split_by_size
from pennantry.operators.weeks import scheduled_sides
from pennantry.sources.season import Season, Source

SCHEMA = "league_id long, team_id long, group_id long, group_size long"


def schedule_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the schedule graph, each identified by its lowest team ID.

    Ratings are only comparable within a component. A team with only byes forms its own component.
    """
    opponent = coalesce("opponent_team_id", "team_id").alias("opponent_team_id")
    links = scheduled_sides(Season.open(spark, source).schedule).select(
        *LEAGUE_TEAM_KEY, opponent
    )
    return solve_by_league(
        split_by_size(links.distinct(), LEAGUE_KEY),
        SCHEMA,
        _solve_in_task,
        _solve_with_joins,
    )


def _solve_in_task(links: pd.DataFrame) -> pd.DataFrame:
    teams, team_idx, opponent_idx = index_teams(links)
    root_idx = find_component_roots(len(teams), team_idx, opponent_idx)
    return teams.assign(
        group_id=teams["team_id"].to_numpy()[root_idx],
        group_size=np.bincount(root_idx)[root_idx],
    )


def _solve_with_joins(links: DataFrame) -> DataFrame:
    oriented_edges = links.where(col("team_id") > col("opponent_team_id"))
    components = contract_to_stars(
        oriented_edges.toDF(*LEAGUE_KEY, "node", "neighbour"), LEAGUE_KEY
    )
    members = (
        links.select(*LEAGUE_TEAM_KEY)
        .distinct()
        .join(components.withColumnRenamed("node", "team_id"), LEAGUE_TEAM_KEY, "left")
        .select(*LEAGUE_TEAM_KEY, coalesce("component", "team_id").alias("group_id"))
    )
    group_key = [*LEAGUE_KEY, "group_id"]
    return join_group_values(
        members,
        members.groupBy(*group_key).agg(count("*").alias("group_size")),
        group_key,
    )
