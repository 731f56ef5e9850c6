"""Player scoring statistics, restricted to scoring lineup slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    zeroifnull,
)

from pennantry.functions.facts import count_days, day_bitmap_columns
from pennantry.functions.points import total_points, cast_decimals_to_double
from pennantry.keys import LEAGUE_KEY, LEAGUE_TEAM_KEY, LEAGUE_WEEK_KEY
from pennantry.operators.ordering import first_rows, with_median
from pennantry.operators.performers import (
    PERFORMER_KEY,
    compute_player_totals,
    filter_scoring_facts,
    compute_partitioned_totals,
    with_ranks,
)
from pennantry.operators.skew import skew_join_lookup
from pennantry.operators.weeks import aggregate_by_week
from pennantry.sources.season import Season, Source

PERCENTILES = (10, 50, 90, 99)


def season_player_leaders(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return each league's ``top_n`` hitters and pitchers by season points, with their teams.

    A player who scored for multiple teams is ranked separately for each team.
    """
    season = Season.open(spark, source)
    group_key = [*LEAGUE_TEAM_KEY, *PERFORMER_KEY]
    scoring_facts = filter_scoring_facts(season).withColumns(day_bitmap_columns())
    totals = (
        aggregate_by_week(
            scoring_facts,
            season.schedule,
            [*group_key, "day_block"],
            points=total_points,
            day_bits=bit_or,
        )
        .groupBy(*group_key)
        .agg(total_points().alias("point_total"), count_days().alias("days"))
    )
    partition_key = [*LEAGUE_KEY, "position"]
    sort_order = [desc("point_total"), "player_id", "team_id"]
    return cast_decimals_to_double(
        first_rows(totals, partition_key, sort_order, top_n, "leader_rank").select(
            *partition_key, "leader_rank", "player_id", "team_id", "point_total", "days"
        )
    )


def season_honours(spark: SparkSession, source: Source) -> DataFrame:
    """Count each player's best, top-three and worst ranks on a team, over all leagues and weeks."""
    season = Season.open(spark, source)
    totals = (
        compute_player_totals(season)
        .join(season.players.select("player_id"), "player_id")
        .join(season.teams, "team_id")
    )
    count_exprs = {
        "entries": count("*"),
        "times_first": count_if(col("best_rank") == 1),
        "times_top_three": count_if(col("best_rank") <= 3),
        "times_worst": count_if(col("worst_rank") == 1),
    }
    return (
        with_ranks(totals)
        .groupBy("player_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(season.players, "player_id")
        .select("player_id", "player_name", *count_exprs)
    )


def player_value_over_median(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's points above the league median for their position.

    The baseline is the exact median of the weekly totals, computed per league, week and position,
    so long weeks and high-scoring league settings don't inflate the result.
    """
    season = Season.open(spark, source)
    points_over_median = col("point_total") - col("baseline")

    def aggregate_season_totals(player_weeks: DataFrame) -> DataFrame:
        return player_weeks.groupBy(*LEAGUE_TEAM_KEY, *PERFORMER_KEY).agg(
            count("*").alias("weeks"),
            total_points("point_total").alias("point_total"),
            F.sum(points_over_median).alias("value_over_median"),
            count_if(points_over_median > 0).alias("weeks_above"),
        )

    weekly_totals = compute_partitioned_totals(LEAGUE_KEY, season).each(
        lambda totals: totals.withColumn("point_total", zeroifnull("point_total"))
    )
    totals_with_baseline = with_median(
        weekly_totals, [*LEAGUE_WEEK_KEY, "position"], "point_total", "baseline"
    )
    return cast_decimals_to_double(
        totals_with_baseline.each(aggregate_season_totals).rows
    )


def approx_points_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of daily player points by league and position.

    The quantiles come from mergeable sketches. Each is an observed score with a relative rank
    error of at most ``1 / accuracy``. The count, minimum and maximum are exact.
    """
    season = Season.open(spark, source)
    scoring_facts = (
        filter_scoring_facts(season).where(col("points").isNotNull()).drop("league_id")
    )
    points = col("points").cast("double")
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        skew_join_lookup(
            scoring_facts,
            season.schedule.select("matchup_id", *LEAGUE_KEY),
            ["matchup_id"],
        )
        .groupBy(*LEAGUE_KEY, "position")
        .agg(
            count("*").alias("row_count"),
            F.min(points).alias("min_points"),
            F.max(points).alias("max_points"),
            percentile_approx(points, probabilities, accuracy).alias("quantiles"),
        )
        .withColumns(
            {
                f"p{percentile}": col("quantiles")[index]
                for index, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("quantiles")
    )
