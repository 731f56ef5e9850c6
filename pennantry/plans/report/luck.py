"""Queries for the luck chart and its intermediate results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from pennantry.functions.points import cast_decimals_to_double
from pennantry.functions.results import RECORD_COLUMNS
from pennantry.keys import LEAGUE_KEY, LEAGUE_TEAM_KEY, LEAGUE_WEEK_KEY, TEAM_WEEK_KEY
from pennantry.operators import luck
from pennantry.operators.ordering import medians, with_positions
from pennantry.operators.skew import join_group_values, repeat_rows
from pennantry.runtime import materialize
from pennantry.sources.season import LeagueIds, Season, Source


def weekly_scoreboard(
    spark: SparkSession, source: Source, league_ids: LeagueIds = None
) -> DataFrame:
    """Return each weekly score with the opponent and the league's exact median for that week."""
    season = Season.open(spark, source, league_ids)
    scores = materialize(luck.get_weekly_scores(season))
    weekly_medians = medians(
        scores, LEAGUE_WEEK_KEY, "points", "median_points", copies="copies"
    )
    scoreboard = join_group_values(
        scores, weekly_medians, LEAGUE_WEEK_KEY, "left"
    ).join(season.teams, "team_id")
    distance = (col("points") - col("median_points")).alias("distance_from_median")
    return cast_decimals_to_double(
        repeat_rows(scoreboard).select(
            *TEAM_WEEK_KEY,
            "team_name",
            "points",
            "median_points",
            distance,
            "opponent_team_id",
        )
    )


def weekly_outcomes(
    spark: SparkSession, source: Source, league_ids: LeagueIds = None
) -> DataFrame:
    """Return each weekly score's league rank and its results against the opponent and the median.

    Rank 1 is the lowest score. Results are 0/1 flags, all 0 when a score is null. The output has
    one row per (team score, opponent score) pair.
    """
    season = Season.open(spark, source, league_ids)
    outcomes = luck.compute_outcomes(luck.get_weekly_scores(season)).join(
        season.teams, "team_id"
    )
    undecided_count = col("pairs") - col("wins") - col("losses") - col("ties")
    result_counts = posexplode(array(*RECORD_COLUMNS, undecided_count)).alias(
        "result", "copies"
    )
    result_flags = [
        (col("result") == index, name) for index, name in enumerate(RECORD_COLUMNS)
    ]
    result_flags += [(col(name) > 0, name) for name in luck.MEDIAN_RECORD]
    return repeat_rows(outcomes.select("*", result_counts)).select(
        *TEAM_WEEK_KEY,
        "team_name",
        "week_rank",
        "num_teams",
        *(flag.cast("long").alias(name) for flag, name in result_flags),
    )


def luck_standings(
    spark: SparkSession, source: Source, league_ids: LeagueIds = None
) -> DataFrame:
    """Return each team's season record, record against the weekly median, and luck points.

    A win with a score in the week's lower half adds luck points, and a loss with a score in the
    upper half subtracts them. All weeks with scores are included, even incomplete ones.
    """
    return luck.compute_standings(Season.open(spark, source, league_ids))


def luck_chart(
    spark: SparkSession, source: Source, league_ids: LeagueIds = None
) -> DataFrame:
    """Format the luck standings for the recap as ``W-L-T`` records, ordered by wins descending."""
    return luck.build_chart(luck_standings(spark, source, league_ids))


def luck_adjusted_standings(
    spark: SparkSession, source: Source, league_ids: LeagueIds = None
) -> DataFrame:
    """Rank each team by its actual record and by its record against the median.

    ``verdict`` compares playoff qualification under the two rankings: ``in`` or ``out`` if they
    agree, ``lucky`` if only the actual record qualifies, and ``robbed`` if only the record against
    the median does.
    """
    season = Season.open(spark, source, league_ids)
    standings = luck.compute_standings(season)
    record_cols_by_rank = {
        "actual_place": RECORD_COLUMNS,
        "adjusted_place": luck.MEDIAN_RECORD,
    }
    for rank_col, (wins, _, ties) in record_cols_by_rank.items():
        ranked = with_positions(
            standings, LEAGUE_KEY, [-(2 * col(wins) + col(ties)), "team_id"]
        )
        standings = ranked.select(
            *standings.columns, (col("rows_before") + 1).alias(rank_col)
        )
    qualifies_actual, qualifies_adjusted = (
        col(rank_col) <= season.rules.playoff_teams for rank_col in record_cols_by_rank
    )
    verdict = (
        when(qualifies_actual & qualifies_adjusted, "in")
        .when(qualifies_actual, "lucky")
        .when(qualifies_adjusted, "robbed")
        .otherwise("out")
    )
    return standings.select(
        *LEAGUE_TEAM_KEY, "team_name", *record_cols_by_rank, verdict.alias("verdict")
    )


def luck_by_week(
    spark: SparkSession, source: Source, league_ids: LeagueIds = None
) -> DataFrame:
    """Return each team's weekly luck points and their running total."""
    weekly_tallies = luck.compute_weekly_tallies(
        luck.get_weekly_scores(Season.open(spark, source, league_ids))
    )
    team_window = Window.partitionBy(*LEAGUE_TEAM_KEY).orderBy("week_num")
    running_luck = F.sum("luck_pts").over(team_window).alias("running_luck")
    return weekly_tallies.select(*TEAM_WEEK_KEY, "luck_pts", running_luck)
