"""Daily scores and box scores for each team and week.

A "day" here is a row number within the team's daily rows, not a weekday: a missing day shifts
later days earlier, and each duplicate row gets its own position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    expr,
    flatten,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from pennantry.functions.facts import is_daily
from pennantry.functions.points import sum_points
from pennantry.keys import DAY_COLUMN, LEAGUE_WEEK_KEY, TEAM_WEEK_KEY
from pennantry.operators.ordering import nulls_last, with_positions
from pennantry.operators.skew import repeat_rows
from pennantry.operators.weeks import aggregate_by_week
from pennantry.sources.season import Season

# Days in the longest scheduled week, which sets the fixed width of the box score reports.
REPORT_DAYS = 14
PLAYER_SUMS = ["total", "offense", "pitching"]


def build_daily_score_runs(season: Season) -> DataFrame:
    """Run-length encode known teams' daily scores: duplicates span ``first_day`` to ``last_day``."""
    facts = season.team_facts.where(is_daily()).withColumn("copies", lit(1))
    runs = aggregate_by_week(
        facts, season.schedule, [*TEAM_WEEK_KEY, DAY_COLUMN, "points"], copies=F.sum
    )
    sort_keys = [*nulls_last(DAY_COLUMN), *nulls_last("points")]
    positioned_runs = with_positions(
        runs, TEAM_WEEK_KEY, sort_keys, {"days": col("copies")}
    )
    return positioned_runs.select(
        *runs.columns,
        (col("days_before") + 1).alias("first_day"),
        (col("days_before") + col("copies")).alias("last_day"),
    ).join(season.teams, "team_id")


def explode_runs_to_days(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per team and day."""
    return repeat_rows(runs).select(
        *LEAGUE_WEEK_KEY,
        (col("first_day") + col("copy_no")).alias("day_of_week"),
        "team_id",
        "team_name",
        col("points").alias("point_total"),
    )


def pivot_runs_to_day_columns(runs: DataFrame) -> DataFrame:
    """Pivot each team-week to 14 day columns, ``num_days``, and ``later_points`` for extra days."""
    day_columns = [
        expr(
            f"MAX(IF({day} BETWEEN first_day AND last_day, points, NULL)) AS day_{day}"
        )
        for day in range(1, REPORT_DAYS + 1)
    ]
    last_day = col("last_day")
    later_points = when(
        last_day > REPORT_DAYS, col("points") * least("copies", last_day - REPORT_DAYS)
    )
    return runs.groupBy(*TEAM_WEEK_KEY, "team_name").agg(
        *day_columns,
        F.max(last_day).alias("num_days"),
        sum_points(later_points).alias("later_points"),
    )


def collect_day_arrays(runs: DataFrame) -> DataFrame:
    """Return one row per team-week with ``num_days`` and all daily points in the array ``days``."""
    run = struct(
        "first_day", array_repeat("points", col("copies").cast("int")).alias("days")
    )
    daily_points = flatten(sort_array(collect_list(run))["days"])
    return runs.groupBy(*TEAM_WEEK_KEY, "team_name").agg(
        daily_points.alias("days"), F.max("last_day").alias("num_days")
    )


def build_box_scores(daily_scores: DataFrame, team_summaries: DataFrame) -> DataFrame:
    """Join player sums to ``daily_scores``, dropping teams that lack a hitter or a pitcher."""
    player_sums = team_summaries.where("has_both_positions").select(
        *TEAM_WEEK_KEY, *PLAYER_SUMS
    )
    return daily_scores.join(player_sums, TEAM_WEEK_KEY)


def build_team_reports(daily_scores: DataFrame, team_summaries: DataFrame) -> DataFrame:
    """Return each team's top and worst performers, with its box score, if any, as struct ``box``."""
    day_fields = [
        name
        for name in daily_scores.columns
        if name not in (*TEAM_WEEK_KEY, "team_name")
    ]
    has_box_score = col("has_both_positions") & col("has_days")
    return team_summaries.join(
        daily_scores.withColumn("has_days", lit(True)), TEAM_WEEK_KEY, "left"
    ).select(
        *TEAM_WEEK_KEY,
        when(has_box_score, struct(*day_fields, *PLAYER_SUMS)).alias("box"),
        "top_hitters",
        "top_pitchers",
        "worst",
    )
