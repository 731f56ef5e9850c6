"""Streaming jobs for live scores, top performers and standings. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pennantry.functions.facts import (
    is_daily,
    is_dated_daily,
    is_weekly,
    latest_version,
)
from pennantry.functions.points import sum_points, total_points, cast_decimals_to_double
from pennantry.functions.results import SIDES, winning_side, is_team_on_side, sums
from pennantry.keys import DAY_COLUMN, LEAGUE_KEY, LEAGUE_WEEK_KEY, TEAM_WEEK_KEY
from pennantry.operators import luck, performers
from pennantry.operators.skew import join_group_values, repartition_by_keys
from pennantry.operators.weeks import by_matchup
from pennantry.runtime import temporary_tables
from pennantry.sources.schemas import PLAYER_FACTS, TEAM_FACTS
from pennantry.sources.season import Source
from pennantry.streaming.feed import StreamingJob, AggregateStateStore, Pace

WEEK_PARTITION_COLUMNS = ["week_num"]
MATCHUP_KEY = ["matchup_id", *LEAGUE_WEEK_KEY]


def stream_live_scores(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a scoreboard of every matchup as daily scores arrive and are restated.

    Team-days are deduplicated to their latest version. Each batch upserts the affected matchups.
    """
    job = StreamingJob(spark, source, output, pace)
    team_day_key = [*MATCHUP_KEY, "is_home", "is_away", DAY_COLUMN]

    def get_latest_versions(df: DataFrame) -> DataFrame:
        latest = df.groupBy(*team_day_key).agg(latest_version("points").alias("latest"))
        return latest.select(*team_day_key, "latest.*")

    def get_latest_by_side(df: DataFrame) -> DataFrame:
        df = df.withColumns({f"is_{side}": is_team_on_side(side) for side in SIDES})
        return get_latest_versions(df.where(col("is_home") | col("is_away")))

    state = AggregateStateStore(
        job.table("team_days", MATCHUP_KEY, WEEK_PARTITION_COLUMNS), get_latest_versions
    )
    scoreboard = job.table("scoreboard", ["matchup_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        team_days = (
            by_matchup(batch_df, job.season().schedule).each(get_latest_by_side).rows
        )
        scoreboard.replace(_compute_live_scores(state.add(team_days, batch_id)))

    facts = job.stream(TEAM_FACTS).where(is_dated_daily()).drop("league_id")
    return cast_decimals_to_double(job.run(facts, process_batch, scoreboard))


def stream_top_performers(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each team's top three hitters and pitchers per week.

    The state holds every player's total, not just the top ones, because totals can also decrease.
    """
    job = StreamingJob(spark, source, output, pace)
    group_key = [*TEAM_WEEK_KEY, *performers.PERFORMER_KEY]

    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*group_key).agg(
            sum_points("point_total").alias("point_total")
        )

    state = AggregateStateStore(
        job.table("player_totals", TEAM_WEEK_KEY, WEEK_PARTITION_COLUMNS), merge_totals
    )
    rankings = job.table("top_performers", TEAM_WEEK_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        season = job.season(**{PLAYER_FACTS: batch_df})
        with temporary_tables(spark):
            batch_totals = performers.compute_named_totals(season, ["team_id"]).join(
                season.teams, "team_id"
            )
            totals = state.add(batch_totals.select(*group_key, "point_total"), batch_id)
        top_n = season.rules.top_performers
        top_players = (
            repartition_by_keys(totals, TEAM_WEEK_KEY)
            .each(lambda df: performers.best(df, top_n))
            .rows
        )
        rankings.replace(
            top_players.select(
                *TEAM_WEEK_KEY, "position", "performer_rank", "player_id", "point_total"
            )
        )

    facts = (
        job.stream(PLAYER_FACTS)
        .where(is_daily())
        .drop("league_id", DAY_COLUMN, "loaded_at")
    )
    return cast_decimals_to_double(job.run(facts, process_batch, rankings))


def stream_luck_standings(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the luck standings incrementally as weekly scores arrive.

    A new score changes the median and ranks of its league-week. Only that week is re-ranked;
    the league's standings are then re-aggregated from its stored weekly tallies.
    """
    job = StreamingJob(spark, source, output, pace)

    def merge_score_counts(scores: DataFrame) -> DataFrame:
        return scores.groupBy(*TEAM_WEEK_KEY, "opponent_team_id", "points").agg(
            *sums("copies")
        )

    state = AggregateStateStore(
        job.table("scores", LEAGUE_WEEK_KEY, WEEK_PARTITION_COLUMNS), merge_score_counts
    )
    tallies = job.table("weekly_tallies", LEAGUE_WEEK_KEY)
    standings = job.table("standings", LEAGUE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        season = job.season(**{TEAM_FACTS: batch_df})
        scores = state.add(luck.get_weekly_scores(season), batch_id)
        updated = tallies.replace(luck.compute_weekly_tallies(scores))
        affected = join_group_values(
            tallies.read(),
            updated.select(LEAGUE_KEY).distinct(),
            LEAGUE_KEY,
            "left_semi",
        )
        standings.replace(luck.aggregate_season_tallies(affected, season.teams))

    facts = job.stream(TEAM_FACTS).where(is_weekly()).drop(DAY_COLUMN, "loaded_at")
    return job.run(facts, process_batch, standings)


def _compute_live_scores(team_days: DataFrame) -> DataFrame:
    scores = {
        f"{side}_points": total_points(when(col(f"is_{side}"), col("points")))
        for side in SIDES
    }
    totals = team_days.groupBy(*MATCHUP_KEY).agg(
        *(score.alias(name) for name, score in scores.items()),
        F.max(DAY_COLUMN).alias("last_day"),
        F.max("loaded_at").alias("updated_at"),
    )
    leader = winning_side(*scores, "level").alias("leader")
    return totals.select(*MATCHUP_KEY, *scores, leader, "last_day", "updated_at")
