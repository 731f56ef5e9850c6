"""Lineup efficiency metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    grouping,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pennantry.functions.facts import (
    day_bitmap_columns,
    is_daily,
    is_dated_daily,
    latest_version,
)
from pennantry.functions.points import (
    from_hundredths,
    to_hundredths,
    total_points,
    cast_decimals_to_double,
)
from pennantry.functions.results import is_team_on_side
from pennantry.keys import (
    DAY_COLUMN,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    MATCHUP_TEAM_KEY,
    PLAYER_DAY_KEY,
    TEAM_WEEK_KEY,
)
from pennantry.operators.games import filter_head_to_head
from pennantry.operators.lineups import compute_optimal_lineups
from pennantry.operators.performers import best_player, filter_scoring_facts
from pennantry.operators.sizes import (
    broadcast_if_small,
    has_small_inputs,
    estimate_task_count,
)
from pennantry.operators.skew import join_group_values, split_hot_keys
from pennantry.operators.weeks import aggregate_by_week, with_matchup
from pennantry.runtime import materialize_as_table, limit_scan_partition_size
from pennantry.sources.season import Season, Source

# Partition key that co-locates a team's days in a matchup, up to one block, for one task to sum.
TEAM_BLOCK = [*MATCHUP_TEAM_KEY, "day_block"]


def bench_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's weekly bench points and its highest-scoring benched player."""
    season = Season.open(spark, source)
    rules = season.rules
    # Keep player_id only for benched players, so a team-week's starters aggregate into one row.
    facts = season.player_facts.where(is_daily() & rules.is_available()).withColumn(
        "player_id", when(rules.is_benched(), col("player_id"))
    )
    is_benched = col("player_id").isNotNull()
    points = col("points")
    best_bench_player = best_player(is_benched)
    return cast_decimals_to_double(
        aggregate_by_week(
            facts, season.schedule, [*TEAM_WEEK_KEY, "player_id"], points=total_points
        )
        .groupBy(*TEAM_WEEK_KEY)
        .agg(
            total_points(when(~is_benched, points)).alias("started_points"),
            total_points(when(is_benched, points)).alias("bench_points"),
            best_bench_player["player_id"].alias("best_bench_player_id"),
            best_bench_player["points"].alias("best_bench_points"),
        )
    )


def best_lineup_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's matchup score had it set the optimal legal lineup every day.

    Each day, the team's uninjured players are assigned to the slots it actually filled. A player
    is eligible for any slot they ever held for any team. Player-days are deduplicated to their
    latest version, so the rows per day are bounded by the roster size.
    """
    return cast_decimals_to_double(_compute_lineup_totals(Season.open(spark, source)))


def bench_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Return matchups that a team lost but would have won with its optimal lineups.

    Both teams' scores are computed from player facts, as in ``best_lineup_points``.
    """
    season = Season.open(spark, source)
    schedule = filter_head_to_head(season.schedule)
    team_result = struct("actual_points", "best_points", "team_id")
    loser, winner = col("loser"), col("winner")
    return cast_decimals_to_double(
        with_matchup(_compute_lineup_totals(season), season.player_facts, schedule)
        .where(is_team_on_side("home") | is_team_on_side("away"))
        .groupBy("matchup_id", *LEAGUE_WEEK_KEY)
        .agg(F.min(team_result).alias("loser"), F.max(team_result).alias("winner"))
        .where(loser["actual_points"] < winner["actual_points"])
        .where(loser["best_points"] > winner["actual_points"])
        .select(
            "matchup_id",
            *LEAGUE_WEEK_KEY,
            "loser.team_id",
            "loser.actual_points",
            "loser.best_points",
            winner["team_id"].alias("opponent_team_id"),
            winner["actual_points"].alias("opponent_points"),
        )
    )


def slot_points_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up points by league, position and lineup slot, with subtotals and a grand total."""
    season = Season.open(spark, source)
    rollup_cols = [*LEAGUE_KEY, "position", "lineup_slot_id"]
    facts = filter_scoring_facts(season).withColumns(
        {"row_count": lit(1), "scored": col("points").isNotNull().cast("int")}
    )
    # Pre-aggregate player-days by player, because the rollup duplicates each row once per level.
    player_totals = aggregate_by_week(
        facts,
        season.schedule,
        [*LEAGUE_KEY, "lineup_slot_id", "player_id"],
        row_count=F.sum,
        scored=F.sum,
        points=total_points,
    ).withColumn("position", season.rules.position())
    level = (
        when(grouping("league_id") == 1, "all")
        .when(grouping("position") == 1, "league")
        .when(grouping("lineup_slot_id") == 1, "position")
        .otherwise("slot")
    )
    metrics = {
        "row_count": F.sum("row_count"),
        "players": count_distinct("player_id"),
        "point_total": total_points(),
        "mean_points": try_divide(total_points().cast("double"), F.sum("scored")),
    }
    return cast_decimals_to_double(
        player_totals.rollup(*rollup_cols)
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .where(col("row_count") > 0)
        .select("level", *rollup_cols, *metrics)
    )


def _compute_lineup_totals(season: Season) -> DataFrame:
    rules = season.rules
    slot = col("lineup_slot_id")
    points = col("points")
    # Put the columns that usually repeat within a lineup first; they compress best when adjacent.
    facts = (
        season.player_facts.where(is_dated_daily() & slot.isNotNull())
        .withColumn("points", zeroifnull(to_hundredths(points)))
        .withColumns(day_bitmap_columns())
        .select(*TEAM_BLOCK, DAY_COLUMN, "loaded_at", "player_id", slot, points)
    )
    # Deduplication and lineup optimization share one shuffle. Hot keys are deduplicated before it.
    num_partitions = estimate_task_count(facts)
    split = split_hot_keys(facts, TEAM_BLOCK)
    facts = split.each(lambda df: df, if_large=_get_latest_versions).rows
    latest_facts = _get_latest_versions(facts.repartition(num_partitions, *TEAM_BLOCK))
    eligibility = (
        latest_facts.where(rules.is_started())
        .select("player_id", slot)
        .distinct()
        .groupBy("player_id")
        .agg(collect_list(slot).alias("slots"))
    )
    # Bound the lookup size with a single-column scan; counting it would repeat the full shuffle.
    player_count = season.player_facts.select("player_id").distinct().count()
    eligibility = broadcast_if_small(eligibility, player_count)
    candidates = join_group_values(
        latest_facts.where(rules.is_available()), eligibility, ["player_id"]
    )
    daily_lineups = compute_optimal_lineups(
        candidates.withColumn("is_started", rules.is_started()),
        num_partitions,
        TEAM_BLOCK,
    )
    totals = daily_lineups.groupBy(*MATCHUP_TEAM_KEY).agg(
        count("*").alias("days"),
        from_hundredths(F.sum("actual")).alias("actual_points"),
        from_hundredths(F.sum("best")).alias("best_points"),
    )
    if has_small_inputs(facts):
        return totals
    with limit_scan_partition_size(season.spark, num_partitions):
        return materialize_as_table(totals)


def _get_latest_versions(facts: DataFrame) -> DataFrame:
    latest = latest_version("points", "lineup_slot_id").alias("latest")
    player_days = facts.groupBy(*PLAYER_DAY_KEY, "day_block").agg(latest)
    return player_days.select("*", "latest.*").select(facts.columns)
