"""Game results, head-to-head records, streaks and weekly awards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from pennantry.functions.points import cast_decimals_to_double
from pennantry.functions.results import leading_team_id
from pennantry.keys import LEAGUE_TEAM_KEY, LEAGUE_WEEK_KEY
from pennantry.operators.games import (
    get_scored_games,
    aggregate_head_to_head,
    unpivot_game_sides,
)
from pennantry.operators.ordering import with_positions
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.season import Season, Source


def game_results(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish one row per played matchup with both scores, the winner and the margin.

    The winner is null for a tie. Byes and matchups with a missing score are excluded.
    """
    home_margin = col("home_points") - col("away_points")
    results = get_scored_games(Season.open(spark, source)).withColumns(
        {"winner_team_id": leading_team_id(home_margin), "margin": F.abs(home_margin)}
    )
    release_store = ReleaseStore(
        spark, resolve_output_folder(spark, output, "game_results")
    )
    return cast_decimals_to_double(
        release_store.publish({"game_results": results}).read("game_results")
    )


def head_to_head_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's season record against each opponent it has played."""
    return cast_decimals_to_double(
        aggregate_head_to_head(
            unpivot_game_sides(get_scored_games(Season.open(spark, source)))
        )
    )


def result_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's longest winning streak, longest losing streak and current streak.

    A tie breaks a streak; a week without a game does not.
    """
    margin = col("points") - col("opponent_points")
    result = col("result")
    results = unpivot_game_sides(
        get_scored_games(Season.open(spark, source))
    ).withColumn("result", when(margin > 0, "W").when(margin < 0, "L").otherwise("T"))
    weights = {
        "rows": lit(1),
        **{f"not_{outcome}": (result != outcome).cast("int") for outcome in "WLT"},
    }

    def max_streak_length(outcome: str) -> Column:
        return zeroifnull(F.max(when(result == outcome, col("length"))))

    # Gaps and islands: the count of prior games with a different result is constant in a streak.
    streak_id = coalesce(
        *(when(result == outcome, col(f"not_{outcome}_before")) for outcome in "WLT")
    )
    streaks = (
        with_positions(results, LEAGUE_TEAM_KEY, ["week_num", "matchup_id"], weights)
        .groupBy(*LEAGUE_TEAM_KEY, result, streak_id)
        .agg(count("*").alias("length"), F.max("rows_before").alias("last_game"))
    )
    return streaks.groupBy(*LEAGUE_TEAM_KEY).agg(
        max_streak_length("W").alias("longest_win_streak"),
        max_streak_length("L").alias("longest_loss_streak"),
        max_by("result", "last_game").alias("current_result"),
        max_by("length", "last_game").alias("current_length"),
    )


def weekly_awards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the award winners for each league and week.

    Awards cover the highest and lowest scores, the biggest and narrowest wins, the lowest winning
    score and the highest losing score. Ties are broken by lowest team id, then matchup id.
    """
    points, margin = col("points"), col("margin")
    any_result = lit(True)
    is_win = margin > 0
    is_loss = margin < 0
    # Map each award to (eligibility condition, sort key). The lowest sort key wins.
    award_rules = {
        "high_score": (any_result, -points),
        "low_score": (any_result, points),
        "biggest_win": (is_win, -margin),
        "narrowest_win": (is_win, margin),
        "lucky_win": (is_win, points),
        "unlucky_loss": (is_loss, -points),
    }
    output_cols = ["team_id", "matchup_id", "points", "margin"]
    winner_aggs = [
        F.min(when(is_eligible, struct(sort_key.cast("double"), *output_cols))).alias(
            award
        )
        for award, (is_eligible, sort_key) in award_rules.items()
    ]
    return cast_decimals_to_double(
        unpivot_game_sides(get_scored_games(Season.open(spark, source)))
        .withColumn("margin", points - col("opponent_points"))
        .groupBy(*LEAGUE_WEEK_KEY)
        .agg(*winner_aggs)
        .unpivot(LEAGUE_WEEK_KEY, list(award_rules), "award", "holder")
        .where(col("holder").isNotNull())
        .select(*LEAGUE_WEEK_KEY, "award", *(f"holder.{name}" for name in output_cols))
    )
