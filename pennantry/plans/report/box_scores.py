"""Daily team scores and box scores for each league's current week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennantry.functions.points import cast_decimals_to_double
from pennantry.keys import TEAM_WEEK_KEY
from pennantry.operators import box_scores, performers
from pennantry.operators.weeks import restrict_to_current_week
from pennantry.runtime import materialize
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.season import LeagueIds, Season, Source


def team_daily_points(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Return each team's daily scores for the current week, with a 1-based ``day_of_week``."""
    score_runs = box_scores.build_daily_score_runs(
        restrict_to_current_week(Season.open(spark, source, league_ids, week))
    )
    return cast_decimals_to_double(box_scores.explode_runs_to_days(score_runs))


def daily_pivot(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    width: int | None = None,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Pivot each team's current-week scores to one column per day and publish the table.

    The published ``daily_pivot`` table has ``width`` day columns, defaulting to the length of the
    longest team-week. A ``width`` that would truncate scores raises ``ValueError``. The returned
    DataFrame uses the fixed report schema: fourteen day columns and ``later_points``.
    """
    season = restrict_to_current_week(Season.open(spark, source, league_ids, week))
    score_runs = materialize(box_scores.build_daily_score_runs(season))
    max_days = score_runs.agg(F.max("last_day")).first()[0] or 0
    if width is None:
        width = max_days
    elif width < max_days:
        raise ValueError(
            f"width is {width}, but one team has {max_days} daily scores in its week"
        )

    day_exprs = (f"get(days, {index}) AS day_{index + 1}" for index in range(width))
    pivoted = box_scores.collect_day_arrays(score_runs).selectExpr(
        *TEAM_WEEK_KEY, "team_name", *day_exprs, "num_days"
    )
    ReleaseStore(spark, resolve_output_folder(spark, output, "daily_pivot")).publish(
        {"daily_pivot": pivoted}
    )
    return cast_decimals_to_double(box_scores.pivot_runs_to_day_columns(score_runs))


def team_scoring(
    spark: SparkSession,
    source: Source,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Return each team's current-week box score: daily, total, offense and pitching points.

    Daily scores come from the team facts and the three totals from the player facts, so they may
    not reconcile. Teams that started no hitter or no pitcher are excluded.
    """
    season = restrict_to_current_week(Season.open(spark, source, league_ids, week))
    daily_scores = box_scores.pivot_runs_to_day_columns(
        box_scores.build_daily_score_runs(season)
    )
    performer_summaries = performers.summarize_performers(
        performers.compute_named_totals(season), season.rules
    )
    return cast_decimals_to_double(
        box_scores.build_box_scores(daily_scores, performer_summaries)
    )
