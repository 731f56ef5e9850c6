"""Detect changes to previously sent recaps caused by late-arriving player scores."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when

from pennantry.functions.points import sum_points, total_points, cast_decimals_to_double
from pennantry.functions.results import sums
from pennantry.keys import DAY_COLUMN, LEAGUE_WEEK_KEY, TEAM_WEEK_KEY
from pennantry.operators.ordering import first_rows
from pennantry.operators.performers import PERFORMER_KEY, filter_scoring_facts
from pennantry.operators.skew import join_group_values, skew_join_lookup
from pennantry.operators.weeks import aggregate_by_week
from pennantry.rules import HITTER, PITCHER
from pennantry.runtime import materialize_as_table
from pennantry.sources.season import LeagueIds, Season, Source

METRIC_COLUMNS = ["total", "top_hitter_id", "top_pitcher_id", "worst_player_id"]


def recap_errata(
    spark: SparkSession,
    source: Source,
    send_delay: timedelta = timedelta(hours=12),
    league_ids: LeagueIds = None,
) -> DataFrame:
    """Find team totals and performers in past recaps that changed due to late-arriving scores.

    A recap is considered sent ``send_delay`` after its week became complete. Returns one row per
    team-week whose total, top hitter, top pitcher or worst player has since changed, with both
    versions and the ``late_rows`` count. The ``sent_`` metrics are null if the team had no score
    at send time. As in the report, duplicate and restated facts are all included; corrections are
    not applied.
    """
    season = Season.open(spark, source, league_ids)
    sent_at = (col("completed_at") + lit(send_delay)).alias("sent_at")
    send_times = join_group_values(
        season.schedule, _get_week_completion_times(season), LEAGUE_WEEK_KEY
    )
    send_times = materialize_as_table(
        send_times.select("matchup_id", *LEAGUE_WEEK_KEY, sent_at)
    )
    is_on_time = col("loaded_at") <= col("sent_at")
    comparison_columns = [
        col(version)[name].alias(f"{prefix}{name}")
        for name in METRIC_COLUMNS
        for version, prefix in (("sent", "sent_"), ("present", ""))
    ]
    return cast_decimals_to_double(
        skew_join_lookup(
            filter_scoring_facts(season).drop("league_id"), send_times, ["matchup_id"]
        )
        .groupBy(*TEAM_WEEK_KEY, "sent_at", *PERFORMER_KEY)
        .agg(
            sum_points().alias("points"),
            sum_points(when(is_on_time, col("points"))).alias("sent_points"),
            bool_or(is_on_time).alias("was_listed"),
            count_if(~is_on_time).alias("late_rows"),
        )
        .join(season.players, "player_id")
        .groupBy(*TEAM_WEEK_KEY, "sent_at")
        .agg(
            *sums("late_rows"),
            _aggregate_metrics(col("sent_points"), col("was_listed")).alias("sent"),
            _aggregate_metrics(col("points"), lit(True)).alias("present"),
        )
        .where(~col("sent").eqNullSafe(col("present")))
        .join(season.teams, "team_id")
        .select(*TEAM_WEEK_KEY, "sent_at", "late_rows", *comparison_columns)
    )


def _get_week_completion_times(season: Season) -> DataFrame:
    """Return the time at which each complete league-week first had its required days loaded."""
    required_days = season.rules.complete_week_days
    dated_facts = season.team_facts.dropna(subset=DAY_COLUMN)
    day_load_times = aggregate_by_week(
        dated_facts, season.schedule, [*LEAGUE_WEEK_KEY, DAY_COLUMN], loaded_at=F.min
    )
    return (
        first_rows(
            day_load_times, LEAGUE_WEEK_KEY, ["loaded_at"], required_days, "place"
        )
        .where(col("place") == required_days)
        .select(*LEAGUE_WEEK_KEY, col("loaded_at").alias("completed_at"))
    )


def _aggregate_metrics(points: Column, is_listed: Column) -> Column:
    """Aggregate a team's listed players into a ``METRIC_COLUMNS`` struct. Null points sort last."""

    def first_player_id(condition: Column, sort_key: Column) -> Column:
        return F.min(when(condition, struct(sort_key.isNull(), sort_key, "player_id")))[
            "player_id"
        ]

    top_player_ids = (
        first_player_id(is_listed & (col("position") == position), -points)
        for position in (HITTER, PITCHER)
    )
    metrics = (
        total_points(points),
        *top_player_ids,
        first_player_id(is_listed, points),
    )
    fields = (metric.alias(name) for name, metric in zip(METRIC_COLUMNS, metrics))
    return when(bool_or(is_listed), struct(*fields))
