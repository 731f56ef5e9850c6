"""Weekly player totals and each team's best and worst performers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    col,
    desc_nulls_last,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from pennantry.functions.facts import is_daily
from pennantry.functions.markup import escape_html, concat_ordered, text
from pennantry.functions.points import format_points, sum_points, total_points
from pennantry.keys import TEAM_WEEK_KEY
from pennantry.operators.ordering import first_rows
from pennantry.operators.sizes import materialize_with_broadcast_hint
from pennantry.operators.skew import Split
from pennantry.operators.weeks import aggregate_by_week, aggregate_by_week_partitioned
from pennantry.rules import HITTER, PITCHER, Rules
from pennantry.sources.season import Season

PERFORMER_KEY = ["player_id", "position"]


def filter_scoring_facts(season: Season) -> DataFrame:
    """Return the daily player facts in scoring slots, with their ``position``."""
    rules = season.rules
    started_facts = season.player_facts.where(is_daily() & rules.is_started())
    return started_facts.withColumn("position", rules.position())


def compute_player_totals(season: Season) -> DataFrame:
    """Compute each player's ``point_total`` per team, week and position; null if all points are null."""
    keys = [*TEAM_WEEK_KEY, *PERFORMER_KEY]
    totals = aggregate_by_week(
        filter_scoring_facts(season), season.schedule, keys, points=sum_points
    )
    return totals.withColumnRenamed("points", "point_total")


def compute_partitioned_totals(partition_keys: Sequence[str], season: Season) -> Split:
    """Compute player totals, partitioned by league or team for downstream steps to reuse."""
    facts = filter_scoring_facts(season).withColumnRenamed("points", "point_total")
    keys = [*TEAM_WEEK_KEY, *PERFORMER_KEY]
    return aggregate_by_week_partitioned(
        partition_keys, facts, season.schedule, keys, point_total=sum_points
    )


def compute_named_totals(
    season: Season, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute known players' totals with ``player_name``, partitioned by any ``partition_keys``."""
    if partition_keys:
        return compute_partitioned_totals(partition_keys, season).rows.join(
            materialize_with_broadcast_hint(season.players), "player_id"
        )
    return compute_player_totals(season).join(season.players, "player_id")


def with_team_names(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name``, dropping unknown teams, and order columns for the performer reports."""
    leading_columns = [
        *TEAM_WEEK_KEY,
        "team_name",
        "player_id",
        "player_name",
        "position",
        "point_total",
    ]
    other_columns = [name for name in totals.columns if name not in leading_columns]
    return totals.join(teams, "team_id").select(*leading_columns, *other_columns)


def best(totals: DataFrame, limit: int) -> DataFrame:
    """Return the highest totals per team-week and position, ranked as ``performer_rank``."""
    return first_rows(
        totals,
        [*TEAM_WEEK_KEY, "position"],
        _best_first_order(),
        limit,
        "performer_rank",
    )


def get_worst_performers(totals: DataFrame, limit: int) -> DataFrame:
    """Return the lowest totals per team-week across positions, ranked as ``performer_rank``."""
    return first_rows(
        totals, TEAM_WEEK_KEY, _worst_first_order(), limit, "performer_rank"
    )


def with_ranks(totals: DataFrame) -> DataFrame:
    """Add ``best_rank`` and ``worst_rank`` within each team-week, using a single shuffle."""
    position_window = Window.partitionBy(*TEAM_WEEK_KEY, "position").orderBy(
        *_best_first_order()
    )
    team_window = Window.partitionBy(*TEAM_WEEK_KEY).orderBy(*_worst_first_order())
    return totals.repartition(*TEAM_WEEK_KEY).withColumns(
        {
            "best_rank": row_number().over(position_window),
            "worst_rank": row_number().over(team_window),
        }
    )


def summarize_performers(totals: DataFrame, rules: Rules) -> DataFrame:
    """Summarize player performance for reports, with one row per team-week.

    Select only the columns you need; Spark prunes the rest.
    """
    return summarize_ranked_performers(with_ranks(totals), rules)


def summarize_ranked_performers(ranked: DataFrame, rules: Rules) -> DataFrame:
    """Build the ``summarize_performers`` output from totals already ranked by ``with_ranks``."""
    is_hitter = col("position") == HITTER
    is_pitcher = col("position") == PITCHER
    is_top = col("best_rank") <= rules.top_performers
    is_first = col("best_rank") == 1
    points = col("point_total")
    player_id = col("player_id")
    player_label = text(
        escape_html("player_name"), " (", format_points(points), " pts)"
    )

    def format_player_list(is_listed: Column, rank_col: str) -> Column:
        return nullif(
            concat_ordered([rank_col], when(is_listed, player_label), "<br>"), lit("")
        )

    return ranked.groupBy(*TEAM_WEEK_KEY).agg(
        total_points(points).alias("total"),
        total_points(when(is_hitter, points)).alias("offense"),
        total_points(when(is_pitcher, points)).alias("pitching"),
        (bool_or(is_hitter) & bool_or(is_pitcher)).alias("has_both_positions"),
        format_player_list(is_hitter & is_top, "best_rank").alias("top_hitters"),
        format_player_list(is_pitcher & is_top, "best_rank").alias("top_pitchers"),
        format_player_list(
            col("worst_rank") <= rules.worst_performers, "worst_rank"
        ).alias("worst"),
        F.max(when(is_hitter & is_first, player_id)).alias("top_hitter_id"),
        F.max(when(is_pitcher & is_first, player_id)).alias("top_pitcher_id"),
        F.max(when(col("worst_rank") == 1, player_id)).alias("worst_player_id"),
    )


def best_player(is_eligible: Column) -> Column:
    """Aggregate to the top eligible row's ``points`` and ``player_id``, breaking ties by lowest id."""
    return F.min(when(is_eligible, struct(-col("points"), "player_id", "points")))


def _best_first_order() -> list[Column]:
    return [desc_nulls_last("point_total"), asc("player_id")]


def _worst_first_order() -> list[Column]:
    return [asc_nulls_last("point_total"), asc("player_id"), asc("position")]
