"""Reconciliation checks between fact grains, and between the facts and the schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    count_if,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from pennantry.functions.facts import (
    day_bitmap_columns,
    explode_day_bitmap,
    is_daily,
    is_dated_daily,
    is_weekly,
)
from pennantry.functions.points import sum_points, total_points, cast_decimals_to_double
from pennantry.keys import (
    DAY_COLUMN,
    LEAGUE_WEEK_KEY,
    MATCHUP_TEAM_KEY,
    TEAM_DAY_KEY,
    TEAM_WEEK_KEY,
)
from pennantry.operators.skew import join_group_values
from pennantry.operators.weeks import aggregate_by_week, scheduled_sides
from pennantry.sources.season import Season, Source


def weekly_daily_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return team-weeks whose weekly score (used by the luck chart) differs from the daily sum.

    Team-weeks with a missing or duplicate weekly row are reported even if the totals match.
    """
    points = col("points")
    return cast_decimals_to_double(
        Season.open(spark, source)
        .team_facts.where(is_daily() | is_weekly())
        .groupBy(*MATCHUP_TEAM_KEY)
        .agg(
            count_if(is_weekly()).alias("weekly_rows"),
            count_if(is_daily()).alias("daily_rows"),
            total_points(when(is_weekly(), points)).alias("weekly_points"),
            total_points(when(is_daily(), points)).alias("daily_points"),
        )
        .withColumn("difference", col("weekly_points") - col("daily_points"))
        .where((col("difference") != 0) | (col("weekly_rows") != 1))
    )


def team_player_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return team-days whose score differs from the total of the players in scoring slots.

    A team or player total with no values to sum is null and is treated as 0 in ``difference``.
    """
    season = Season.open(spark, source)
    team_scores = season.team_facts.withColumnRenamed("points", "team_points")
    starters = season.player_facts.where(season.rules.is_started())
    player_scores = starters.withColumnRenamed("points", "player_points")
    return cast_decimals_to_double(
        team_scores.unionByName(player_scores, allowMissingColumns=True)
        .where(is_dated_daily())
        .groupBy(*TEAM_DAY_KEY)
        .agg(
            *(sum_points(name).alias(name) for name in ("team_points", "player_points"))
        )
        .withColumn(
            "difference", zeroifnull("team_points") - zeroifnull("player_points")
        )
        .where(col("difference") != 0)
    )


def missing_team_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days in each league-week on which a scheduled team has no daily score.

    Each missing day shifts the team's later days one column to the left in its box score.
    ``teams_present`` distinguishes a gap in one team's feed from a day when few teams played.
    """
    season = Season.open(spark, source)
    daily_facts = season.team_facts.where(is_dated_daily()).withColumns(
        day_bitmap_columns()
    )
    team_block_key = [*TEAM_WEEK_KEY, "day_block"]
    team_bitmaps = aggregate_by_week(
        daily_facts, season.schedule, team_block_key, day_bits=bit_or
    )
    league_bitmaps = (
        team_bitmaps.select(*LEAGUE_WEEK_KEY, explode_day_bitmap())
        .groupBy(*LEAGUE_WEEK_KEY, DAY_COLUMN)
        .agg(count("*").alias("teams_present"))
        .withColumns(day_bitmap_columns())
        .groupBy(*LEAGUE_WEEK_KEY, "day_block")
        .agg(
            bit_or("day_bits").alias("league_bits"),
            map_from_entries(collect_list(struct(DAY_COLUMN, "teams_present"))).alias(
                "turnout"
            ),
        )
    )
    scheduled_teams = scheduled_sides(season.schedule).select(*TEAM_WEEK_KEY).distinct()
    missing_bits = col("league_bits").bitwiseAND(bitwise_not(zeroifnull("day_bits")))
    return (
        join_group_values(scheduled_teams, league_bitmaps, LEAGUE_WEEK_KEY)
        .join(team_bitmaps, team_block_key, "left")
        .where(missing_bits != 0)
        .select(*TEAM_WEEK_KEY, explode_day_bitmap(missing_bits), "turnout")
        .select(
            *TEAM_WEEK_KEY,
            DAY_COLUMN,
            col("turnout")[col(DAY_COLUMN)].alias("teams_present")
        )
    )
