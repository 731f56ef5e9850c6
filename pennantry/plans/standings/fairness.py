"""Measure the effect of the schedule on each team's record."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, try_divide, when

from pennantry.functions.facts import latest_version
from pennantry.functions.results import RECORD_COLUMNS, sums
from pennantry.keys import (
    LEAGUE_OPPONENT_KEY,
    LEAGUE_TEAM_KEY,
    LEAGUE_WEEK_KEY,
    TEAM_WEEK_KEY,
)
from pennantry.operators.games import (
    rename_as_opponent,
    filter_head_to_head,
    get_scored_games,
    get_latest_scores,
    aggregate_head_to_head,
    unpivot_game_sides,
)
from pennantry.operators.ordering import weight_after, with_positions
from pennantry.operators.skew import join_group_values
from pennantry.operators.weeks import scheduled_sides, with_week
from pennantry.operators.win_counts import compute_win_count_probabilities
from pennantry.runtime import materialize
from pennantry.sources.season import Season, Source


def all_play_records(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's record as if it played every other team in its league every week.

    Bye weeks are included. Wins are counted from each score's sort position to avoid a self-join.
    """
    season = Season.open(spark, source)
    scores = (
        with_week(get_latest_scores(season), season.schedule)
        .groupBy(*TEAM_WEEK_KEY)
        .agg(latest_version("points")["points"].alias("points"))
    )
    wins, losses, ties = map(col, RECORD_COLUMNS)
    return (
        with_positions(scores, LEAGUE_WEEK_KEY, ["points"])
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            F.count("*").alias("weeks"),
            F.sum("rows_before").alias("wins"),
            F.sum(weight_after()).alias("losses"),
            F.sum(col("rows_tied") - 1).alias("ties"),
        )
        .withColumn("win_share", try_divide(wins + ties / 2, wins + losses + ties))
    )


def record_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's expected wins and the tail probabilities of its actual win count.

    A score's win probability is the fraction of other scores it beats in the same league and week.
    A low ``chance_at_least`` indicates a lucky team, and a low ``chance_at_most`` an unlucky one.
    """
    scores = unpivot_game_sides(get_scored_games(Season.open(spark, source)))
    trials = with_positions(scores, LEAGUE_WEEK_KEY, ["points"]).select(
        *LEAGUE_TEAM_KEY,
        (col("rows_before") / (col("rows_total") - 1)).alias("chance"),
        (col("points") > col("opponent_points")).alias("won"),
    )
    return compute_win_count_probabilities(trials)


def schedule_swap_records(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's hypothetical record under the schedule of each rival it has played.

    For each week in which both played, the team's best score is compared with the scores of the
    rival's opponents. Where that opponent is the team itself, the rival's score is used instead.
    """
    team_games = unpivot_game_sides(
        materialize(get_scored_games(Season.open(spark, source)))
    )
    points = col("points")
    opponent_points = col("opponent_points")
    best_points = col("best")
    team_rival_key = [*LEAGUE_TEAM_KEY, "rival_team_id"]
    weekly_stats = (
        team_games.groupBy(*TEAM_WEEK_KEY)
        .agg(
            F.max(points).alias("best"),
            count_if(points > opponent_points).alias("actual_wins"),
        )
        .withColumn(
            "actual_wins",
            F.sum("actual_wins").over(Window.partitionBy(*LEAGUE_TEAM_KEY)),
        )
    )
    rival_games = team_games.withColumnRenamed("opponent_team_id", "rival_team_id")

    # Rank a team's score among its rival's opponents to count results without a pairwise join.
    team_scores = join_group_values(
        rival_games.select(*team_rival_key).distinct(), weekly_stats, LEAGUE_TEAM_KEY
    )
    rival_opponent_scores = team_games.select(
        *LEAGUE_WEEK_KEY,
        col("team_id").alias("rival_team_id"),
        opponent_points.alias("best"),
    )
    ranked = with_positions(
        team_scores.drop("actual_wins").unionByName(
            rival_opponent_scores, allowMissingColumns=True
        ),
        [*LEAGUE_WEEK_KEY, "rival_team_id"],
        [best_points],
        {"rows": col("team_id").isNull().cast("int")},
    )
    base_records = (
        ranked.where(col("team_id").isNotNull())
        .select(*team_rival_key, "rows_before", weight_after(), "rows_tied")
        .toDF(*team_rival_key, *RECORD_COLUMNS)
    )

    def build_result_flags(score: Column) -> list[Column]:
        return [
            outcome.cast("long")
            for outcome in (
                best_points > score,
                best_points < score,
                best_points == score,
            )
        ]

    # In head-to-head games, replace the result against the team's own score with the result
    # against the rival's score.
    replacements = zip(
        RECORD_COLUMNS, build_result_flags(opponent_points), build_result_flags(points)
    )
    adjustments = join_group_values(rival_games, weekly_stats, TEAM_WEEK_KEY).select(
        *team_rival_key,
        "actual_wins",
        *((new - old).alias(name) for name, new, old in replacements),
    )
    return (
        adjustments.unionByName(base_records, allowMissingColumns=True)
        .groupBy(*team_rival_key)
        .agg(*sums(*RECORD_COLUMNS), F.max("actual_wins").alias("actual_wins"))
    )


def strength_of_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's past and remaining strength of schedule from opponents' mean scores.

    A past opponent's mean excludes its games against the team, so the team's own games do not
    bias the metric. Remaining opponents are those scheduled after the team's last game.
    """
    season = Season.open(spark, source)
    head_to_head = materialize(
        aggregate_head_to_head(unpivot_game_sides(get_scored_games(season)))
    )
    team_totals = head_to_head.groupBy(*LEAGUE_TEAM_KEY).agg(
        *sums("games", "points_for", "points_against"),
        F.max("last_week").alias("last_week"),
    )

    def safe_mean(points: Column, count: Column) -> Column:
        return try_divide(points.cast("double"), count)

    team_schedule = scheduled_sides(filter_head_to_head(season.schedule))
    remaining_matchups = join_group_values(
        team_schedule,
        team_totals.select(*LEAGUE_TEAM_KEY, "last_week"),
        LEAGUE_TEAM_KEY,
    ).where(col("week_num") > col("last_week"))
    all_matchups = head_to_head.unionByName(
        remaining_matchups, allowMissingColumns=True
    )
    games_played = col("games")
    opponent_points = col("opponent_points_for")
    opponent_games = col("opponent_games")
    opponent_mean_vs_others = safe_mean(
        opponent_points - col("points_against"), opponent_games - games_played
    )
    weight = when(opponent_mean_vs_others.isNotNull(), games_played)
    return (
        join_group_values(
            all_matchups,
            rename_as_opponent(team_totals, "games", "points_for"),
            LEAGUE_OPPONENT_KEY,
        )
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            F.sum(games_played).alias("games"),
            safe_mean(F.sum("points_for"), F.sum(games_played)).alias("mean_for"),
            safe_mean(F.sum("points_against"), F.sum(games_played)).alias(
                "mean_against"
            ),
            safe_mean(
                F.sum(opponent_mean_vs_others * games_played), F.sum(weight)
            ).alias("past_strength"),
            avg(
                when(games_played.isNull(), safe_mean(opponent_points, opponent_games))
            ).alias("coming_strength"),
        )
    )
