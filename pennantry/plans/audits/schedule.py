"""Data quality checks for the schedule and the teams it references."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pennantry.functions.names import normalize_name, collapse_whitespace
from pennantry.keys import LEAGUE_KEY, LEAGUE_TEAM_KEY, LEAGUE_WEEK_KEY, TEAM_WEEK_KEY
from pennantry.operators.ordering import concat_ordered_texts
from pennantry.operators.skew import join_group_values
from pennantry.operators.weeks import scheduled_sides
from pennantry.sources.season import Season, Source


def schedule_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Return matchups that distort the luck chart, with one row per matchup and fault.

    The fault types are ``unset`` (no home team), ``bye`` (only the away team is missing),
    ``self_match`` (a team plays itself), ``unknown_team`` (a referenced team doesn't exist) and
    ``double_booked`` (a team has another matchup in the same league and week).
    """
    season = Season.open(spark, source)
    home = col("home_team_id")
    away = col("away_team_id")
    pairing_fault = (
        when(home.isNull(), "unset")
        .when(away.isNull(), "bye")
        .when(home == away, "self_match")
    )
    team_matchups = scheduled_sides(season.schedule)
    double_booked = (
        team_matchups.groupBy(*TEAM_WEEK_KEY).count().where(col("count") > 1)
    )

    def label_fault(df: DataFrame, fault: Column | str) -> DataFrame:
        return df.select("matchup_id", lit(fault).alias("fault"), *LEAGUE_WEEK_KEY)

    return (
        label_fault(season.schedule, pairing_fault)
        .dropna(subset="fault")
        .union(
            label_fault(
                team_matchups.join(season.teams, "team_id", "left_anti"), "unknown_team"
            )
        )
        .union(
            label_fault(
                join_group_values(
                    team_matchups, double_booked, TEAM_WEEK_KEY, "left_semi"
                ),
                "double_booked",
            )
        )
        .distinct()
    )


def team_name_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Return teams in the same league whose names are indistinguishable in the recap.

    Matching ignores case, Unicode composition and whitespace, but is accent-sensitive.
    ``spellings`` counts the distinct raw values of each normalized name.
    """
    season = Season.open(spark, source)
    named_teams = season.teams.where(collapse_whitespace("team_name") != "")
    scheduled_teams = (
        scheduled_sides(season.schedule).select(*LEAGUE_TEAM_KEY).distinct()
    )
    league_teams = scheduled_teams.join(named_teams, "team_id")
    spelling_key = [*LEAGUE_KEY, "team_name"]
    spellings = (
        league_teams.groupBy(*spelling_key)
        .agg(F.min("team_id").alias("first_team_id"))
        .withColumn("name_key", normalize_name("team_name"))
    )
    is_first_of_spelling = col("team_id") == col("first_team_id")
    name_groups = concat_ordered_texts(
        join_group_values(league_teams, spellings, spelling_key),
        [*LEAGUE_KEY, "name_key"],
        ["team_id"],
        {"team_ids": col("team_id").cast("string")},
        separator=",",
        counts={"team_count": lit(True), "spellings": is_first_of_spelling},
    )
    duplicate_names = name_groups.where(col("team_count") > 1)
    return duplicate_names.select(
        *LEAGUE_KEY, "name_key", "team_count", "spellings", "team_ids"
    )
