"""Queries for the current week and its matchups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from pennantry.functions.markup import text
from pennantry.functions.points import cast_decimals_to_double
from pennantry.functions.results import SIDES
from pennantry.keys import LEAGUE_WEEK_KEY, TEAM_WEEK_KEY
from pennantry.operators import box_scores, performers
from pennantry.operators.weeks import (
    get_current_weeks,
    get_named_matchups,
    restrict_to_current_week,
)
from pennantry.sources.season import LeagueIds, Season, Source


def current_week(
    spark: SparkSession, source: Source, league_ids: LeagueIds = None
) -> DataFrame:
    """Return each league's latest complete week.

    A week is complete once the team facts for its matchups cover seven distinct days, across all
    teams and both grains. Leagues without a complete week are excluded and get no report.
    """
    return get_current_weeks(Season.open(spark, source, league_ids))


def matchups(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Return the current week's matchups with both team names, excluding byes and unknown teams."""
    return get_named_matchups(
        restrict_to_current_week(Season.open(spark, source, league_ids, week))
    )


def matchup_summaries(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Return the title, box score and performer lists for both sides of each current matchup.

    Teams are joined on id, so teams with the same name stay separate. Sides without data are kept.
    """
    season = restrict_to_current_week(Season.open(spark, source, league_ids, week))
    daily_scores = box_scores.pivot_runs_to_day_columns(
        box_scores.build_daily_score_runs(season)
    )
    performer_summaries = performers.summarize_performers(
        performers.compute_named_totals(season), season.rules
    )
    return cast_decimals_to_double(
        summarize_sides(
            season, box_scores.build_team_reports(daily_scores, performer_summaries)
        )
    )


def summarize_sides(season: Season, reports: DataFrame) -> DataFrame:
    """Unpivot the season's matchups to one row per side and left join the team reports."""
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(f"{side}_team_id").alias("team_id"),
            col(f"{side}_team_name").alias("team_name"),
        )
        for side in SIDES
    ]
    title = text(col("home_team_name"), " vs ", col("away_team_name"))
    sides = get_named_matchups(season).select(
        *LEAGUE_WEEK_KEY,
        "matchup_id",
        title.alias("title"),
        inline(array(side_structs)),
    )
    return sides.join(reports, TEAM_WEEK_KEY, "left").select(
        *sides.columns, "box.*", "top_hitters", "top_pitchers", "worst"
    )
