"""Game results, deduplicated to one row per matchup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from pennantry.functions.facts import is_weekly, latest_version
from pennantry.functions.points import sum_points, total_points
from pennantry.functions.results import (
    SIDES,
    count_wins_losses_ties,
    game_outcome_score,
    is_team_on_side,
)
from pennantry.keys import LEAGUE_TEAM_KEY, LEAGUE_WEEK_KEY, MATCHUP_TEAM_KEY
from pennantry.operators.weeks import scheduled_sides, with_matchup, with_weeks_ago
from pennantry.sources.season import Season


def get_latest_scores(season: Season) -> DataFrame:
    """Return the latest non-null weekly ``points`` per matchup and team, with its ``loaded_at``."""
    return (
        season.team_facts.where(is_weekly() & col("points").isNotNull())
        .groupBy(*MATCHUP_TEAM_KEY)
        .agg(latest_version("points").alias("latest"))
        .select(*MATCHUP_TEAM_KEY, "latest.*")
    )


def filter_head_to_head(schedule: DataFrame) -> DataFrame:
    """Keep only matchups between two different teams."""
    return schedule.where(col("home_team_id") != col("away_team_id"))


def get_scored_games(season: Season) -> DataFrame:
    """Return the head-to-head matchups that have both ``home_points`` and ``away_points``."""
    schedule = filter_head_to_head(season.schedule)
    score_columns = [
        F.max(when(is_team_on_side(side), col("points"))).alias(f"{side}_points")
        for side in SIDES
    ]
    return (
        with_matchup(get_latest_scores(season), season.team_facts, schedule)
        .groupBy(*schedule.columns)
        .agg(*score_columns)
        .dropna(subset=["home_points", "away_points"])
    )


def unpivot_game_sides(games: DataFrame) -> DataFrame:
    """Unpivot each game into one row per team, with its own and its opponent's id and points."""
    side_structs = [
        struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{opponent_side}_team_id").alias("opponent_team_id"),
            col(f"{side}_points").alias("points"),
            col(f"{opponent_side}_points").alias("opponent_points"),
            lit(side == "home").alias("is_home"),
        )
        for side, opponent_side in (("home", "away"), ("away", "home"))
    ]
    return games.select("matchup_id", *LEAGUE_WEEK_KEY, inline(array(*side_structs)))


def aggregate_head_to_head(game_sides: DataFrame) -> DataFrame:
    """Aggregate each team's record and points against each opponent it has played."""
    return game_sides.groupBy(*LEAGUE_TEAM_KEY, "opponent_team_id").agg(
        count("*").alias("games"),
        *count_wins_losses_ties(),
        sum_points("points").alias("points_for"),
        sum_points("opponent_points").alias("points_against"),
        F.max("week_num").alias("last_week"),
    )


def rename_as_opponent(team_stats: DataFrame, *columns: str) -> DataFrame:
    """Select team columns as ``opponent_<column>`` for a join on ``LEAGUE_OPPONENT_KEY``."""
    return team_stats.select(
        "league_id",
        *(col(name).alias(f"opponent_{name}") for name in ("team_id", *columns)),
    )


def compute_standings_to_date(
    schedule: DataFrame, game_sides: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Compute every scheduled team's standing through its league's week in ``weeks``.

    ``table_points`` awards 2 per win and 1 per tie, ``points_for`` sums the team's scores, and
    ``remaining`` counts its future head-to-head matchups.
    """
    schedule_and_results = scheduled_sides(schedule).unionByName(
        game_sides, allowMissingColumns=True
    )
    is_past = col("weeks_ago") >= 0
    has_score = col("points").isNotNull()
    is_head_to_head = col("opponent_team_id") != col("team_id")
    table_points = (2 * game_outcome_score("points", "opponent_points")).cast("long")
    return (
        with_weeks_ago(schedule_and_results, weeks)
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            zeroifnull(F.sum(when(is_past, table_points))).alias("table_points"),
            total_points(when(is_past, col("points"))).alias("points_for"),
            count_if(~is_past & ~has_score & is_head_to_head).alias("remaining"),
        )
    )
