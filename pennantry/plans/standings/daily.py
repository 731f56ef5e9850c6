"""Metrics from daily team scores. Rows are not deduplicated, and null points count as 0."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    lit,
    max_by,
    when,
    zeroifnull,
)

from pennantry.functions.facts import is_dated_daily
from pennantry.functions.points import (
    from_hundredths,
    to_hundredths,
    total_points,
    cast_decimals_to_double,
)
from pennantry.functions.results import leading_team_id, is_team_on_side
from pennantry.keys import DAY_COLUMN, LEAGUE_TEAM_KEY, LEAGUE_WEEK_KEY, TEAM_DAY_KEY
from pennantry.operators.games import filter_head_to_head
from pennantry.operators.skew import repartition_by_keys
from pennantry.operators.weeks import by_matchup, with_league
from pennantry.sources.season import Season, Source


def matchup_comebacks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each matchup's lead changes and comeback metrics from its daily scores.

    ``deficit_overcome`` is the winner's largest end-of-day deficit, and ``decided_day`` is the day
    the winner last took the lead. Both are null if the matchup ends in a tie.
    """
    season = Season.open(spark, source)
    facts = season.team_facts.where(is_dated_daily()).select(*TEAM_DAY_KEY, "points")
    return (
        by_matchup(facts, filter_head_to_head(season.schedule))
        .each(_compute_comebacks)
        .rows
    )


def _compute_comebacks(facts: DataFrame) -> DataFrame:
    is_home = is_team_on_side("home")
    is_away = is_team_on_side("away")
    signed_points = when(is_home, col("points")).otherwise(-col("points"))
    daily_margins = (
        facts.where(is_home | is_away)
        .groupBy(
            "matchup_id", *LEAGUE_WEEK_KEY, "home_team_id", "away_team_id", DAY_COLUMN
        )
        .agg(
            total_points(signed_points).alias("swing"),
            bool_or(is_home).alias("has_home"),
            bool_or(is_away).alias("has_away"),
        )
    )

    matchup_window = Window.partitionBy("matchup_id").orderBy(DAY_COLUMN)
    prior_days_window = matchup_window.rowsBetween(Window.unboundedPreceding, -1)
    lead, leader = col("lead"), col("leader")
    lead_change_flags = {
        "overtakes": leader != last(leader, ignorenulls=True).over(prior_days_window),
        "goes_ahead": ~leader.eqNullSafe(lag(leader).over(matchup_window)),
    }
    running_leads = (
        daily_margins.withColumn("lead", F.sum("swing").over(matchup_window))
        .withColumn("leader", leading_team_id(lead))
        .withColumns(lead_change_flags)
    )
    winner = max_by(leader, DAY_COLUMN)
    deficit = when(winner == col("home_team_id"), -F.min(lead)).otherwise(F.max(lead))
    decided_day = F.max(when(col("goes_ahead"), col(DAY_COLUMN)))
    return cast_decimals_to_double(
        running_leads.groupBy("matchup_id", *LEAGUE_WEEK_KEY, "home_team_id")
        .agg(
            (bool_or("has_home") & bool_or("has_away")).alias("has_both"),
            count("*").alias("days"),
            count_if("overtakes").alias("lead_changes"),
            winner.alias("winner_team_id"),
            when(winner.isNotNull(), greatest(deficit, lit(0))).alias(
                "deficit_overcome"
            ),
            when(winner.isNotNull(), decided_day).alias("decided_day"),
        )
        .where("has_both")
        .drop("home_team_id", "has_both")
    )


def team_rolling_form(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's rolling point totals for the last seven days and the prior seven days.

    Windows are range-based on day number and cross week boundaries, so a missing day does not
    pull an earlier day into the window.
    """
    season = Season.open(spark, source)
    daily_facts = season.team_facts.where(is_dated_daily()).select(
        "league_id", *TEAM_DAY_KEY, "points"
    )
    facts_by_team = repartition_by_keys(
        with_league(daily_facts, season.schedule), LEAGUE_TEAM_KEY
    )
    return cast_decimals_to_double(facts_by_team.each(_compute_rolling_form).rows)


def _compute_rolling_form(facts: DataFrame) -> DataFrame:
    hundredths = F.sum(zeroifnull(to_hundredths("points"))).alias("hundredths")
    daily_totals = facts.groupBy(*LEAGUE_TEAM_KEY, DAY_COLUMN).agg(hundredths)
    team_window = Window.partitionBy(*LEAGUE_TEAM_KEY).orderBy(DAY_COLUMN)

    def sum_points_between(start: int, end: int) -> Column:
        return from_hundredths(
            F.sum("hundredths").over(team_window.rangeBetween(start, end))
        )

    return daily_totals.select(
        *LEAGUE_TEAM_KEY,
        DAY_COLUMN,
        from_hundredths(col("hundredths")).alias("day_points"),
        sum_points_between(-6, 0).alias("last_7_points"),
        count("*").over(team_window.rangeBetween(-6, 0)).alias("last_7_days"),
        sum_points_between(-13, -7).alias("prior_7_points"),
        sum_points_between(Window.unboundedPreceding, 0).alias("season_points"),
    )
