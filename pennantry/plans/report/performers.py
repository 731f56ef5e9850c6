"""Player scoring reports for each league's current week."""

from pyspark.sql import DataFrame, SparkSession

from pennantry.functions.points import total_points, cast_decimals_to_double
from pennantry.keys import TEAM_WEEK_KEY
from pennantry.operators import performers
from pennantry.operators.weeks import restrict_to_current_week
from pennantry.sources.season import LeagueIds, Season, Source


def player_weekly_points(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Sum each player's points in scoring slots for the current week, by team and position.

    A player who both hit and pitched, or who changed teams, has one row per team and position. A
    total is null only if all of its input points are null.
    """
    season = Season.open(spark, source, league_ids, week)
    return _format_performers(season, _get_current_totals(season))


def top_performers(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Return each team's top three hitters and top three pitchers for the current week.

    Null totals sort last, and ties are broken by lowest player id.
    """
    season = Season.open(spark, source, league_ids, week)
    return _format_performers(
        season,
        performers.best(_get_current_totals(season), season.rules.top_performers),
    )


def worst_performers(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Return each team's lowest-scoring player for the current week, across both positions."""
    season = Season.open(spark, source, league_ids, week)
    lowest_totals = performers.get_worst_performers(
        _get_current_totals(season), season.rules.worst_performers
    )
    return _format_performers(season, lowest_totals)


def team_totals(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Sum player points by team for the current week."""
    return _sum_by(Season.open(spark, source, league_ids, week), TEAM_WEEK_KEY)


def position_totals(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Sum player points by team and position (hitter or pitcher) for the current week."""
    return _sum_by(
        Season.open(spark, source, league_ids, week), [*TEAM_WEEK_KEY, "position"]
    )


def performer_lines(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Format each team's top hitters, top pitchers and worst player as HTML-safe display text.

    Entries look like ``Ann Able (12.00 pts)`` and are joined with ``<br>``; an empty list is null.
    """
    season = Season.open(spark, source, league_ids, week)
    performer_summaries = performers.summarize_performers(
        _get_current_totals(season), season.rules
    )
    return performer_summaries.join(season.teams, "team_id").select(
        *TEAM_WEEK_KEY, "top_hitters", "top_pitchers", "worst"
    )


def _get_current_totals(season: Season) -> DataFrame:
    return performers.compute_named_totals(restrict_to_current_week(season))


def _format_performers(season: Season, totals: DataFrame) -> DataFrame:
    return cast_decimals_to_double(performers.with_team_names(totals, season.teams))


def _sum_by(season: Season, keys: list[str]) -> DataFrame:
    point_total = total_points("point_total").alias("point_total")
    totals = _get_current_totals(season).groupBy(*keys).agg(point_total)
    return cast_decimals_to_double(
        totals.join(season.teams, "team_id").select(*keys, "point_total")
    )
