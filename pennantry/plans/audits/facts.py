"""Audit the fact tables for invalid rows, outliers and late-arriving data."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_seconds, when

from pennantry.functions.facts import is_daily, is_dated_daily, is_weekly
from pennantry.functions.points import cast_decimals_to_double
from pennantry.keys import (
    DAY_COLUMN,
    LEAGUE_KEY,
    MATCHUP_TEAM_KEY,
    PLAYER_DAY_KEY,
    TEAM_DAY_KEY,
)
from pennantry.operators.bloom import BloomFilter
from pennantry.operators.ordering import medians, value_at, with_positions
from pennantry.operators.sizes import has_small_inputs
from pennantry.operators.skew import join_group_values, count_copies, skew_join_lookup
from pennantry.operators.weeks import aggregate_by_week, scheduled_sides
from pennantry.runtime import (
    materialize,
    materialize_as_table,
    ensure_repeatable_reads,
    temporary_tables,
)
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.schemas import PLAYER_FACTS, TEAM_FACTS
from pennantry.sources.season import Season, Source

FACT_TABLES = {"team": TEAM_FACTS, "player": PLAYER_FACTS}
LEAGUE_MATCHUP_TEAM = [*LEAGUE_KEY, *MATCHUP_TEAM_KEY]
OPENING_DAY = datetime(2025, 3, 27, tzinfo=timezone.utc)
SECONDS_PER_DAY = 86_400


def fact_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate both fact tables and quarantine rows that a report would drop or misattribute.

    Valid rows are written under their original table name. Invalid rows are written in full to
    ``quarantined_team`` and ``quarantined_player``, each with the first ``reason`` that applies.
    Duplicates are not considered invalid. Returns the quarantined rows of both tables.
    """
    season = Season.open(spark, source)
    release_store = ReleaseStore(
        spark, resolve_output_folder(spark, output, "fact_quarantine")
    )
    with temporary_tables(spark):
        tables = {}
        for fact_type, table_name in FACT_TABLES.items():
            tables[table_name], tables[f"quarantined_{fact_type}"] = _validate_facts(
                season, table_name
            )
        release = release_store.publish(tables)
    team_rows, player_rows = (
        release.read(f"quarantined_{fact_type}").withColumn("source", lit(fact_type))
        for fact_type in FACT_TABLES
    )
    return cast_decimals_to_double(
        player_rows.unionByName(team_rows, allowMissingColumns=True).select(
            "source", "reason", *LEAGUE_KEY, *PLAYER_DAY_KEY, "agg_type", "points"
        )
    )


def daily_score_outliers(
    spark: SparkSession, source: Source, deviations: int = 6
) -> DataFrame:
    """Return daily team scores that are outliers within their league.

    A score is flagged when it is more than ``deviations`` median absolute deviations (MAD) from its
    league's median. Both medians are exact. Leagues with a MAD of 0 are skipped.
    """
    season = Season.open(spark, source)
    scores = season.team_facts.where(is_daily() & col("points").isNotNull())
    abs_deviation = F.abs(col("points") - col("league_median"))

    weighted_scores = scores.withColumn("copies", lit(1))
    histogram = materialize(
        aggregate_by_week(
            weighted_scores, season.schedule, [*LEAGUE_KEY, "points"], copies=F.sum
        )
    )
    league_medians = medians(histogram, LEAGUE_KEY, "points", "league_median", "copies")
    score_deviations = join_group_values(
        histogram, league_medians, LEAGUE_KEY
    ).withColumn("distance", abs_deviation)
    league_mads = medians(
        score_deviations,
        [*LEAGUE_KEY, "league_median"],
        "distance",
        "league_mad",
        "copies",
    )

    matchups = season.schedule.select("matchup_id", *LEAGUE_KEY)
    stats_lookup = materialize_as_table(
        join_group_values(
            matchups, league_mads.where(col("league_mad") > 0), LEAGUE_KEY
        )
    )
    return cast_decimals_to_double(
        skew_join_lookup(scores.drop("league_id"), stats_lookup, ["matchup_id"])
        .where(abs_deviation > deviations * col("league_mad"))
        .select(*LEAGUE_KEY, *TEAM_DAY_KEY, "points", "league_median", "league_mad")
    )


def load_delay_by_day(
    spark: SparkSession, source: Source, opening_day: datetime = OPENING_DAY
) -> DataFrame:
    """Summarize the load delay of player scores, in seconds after the end of each day.

    Returns the exact median, 99th percentile and maximum, and the number of rows more than a day
    late, to help schedule the recap safely. Day 1 begins at ``opening_day``.
    """
    day_end = (
        int(opening_day.timestamp()) + col(DAY_COLUMN).cast("long") * SECONDS_PER_DAY
    )
    delay = (unix_seconds("loaded_at") - day_end).alias("delay")
    delays = (
        Season.open(spark, source)
        .player_facts.where(is_dated_daily())
        .select(DAY_COLUMN, delay)
    )
    ranked_delays = with_positions(
        count_copies(delays), [DAY_COLUMN], ["delay"], {"rows": col("copies")}
    )

    def percentile(percent: int) -> Column:
        return value_at("delay", expr(f"({percent} * rows_total + 99) DIV 100"))

    late_count = when(col("delay") > SECONDS_PER_DAY, col("copies")).otherwise(0)
    return ranked_delays.groupBy(DAY_COLUMN).agg(
        F.sum("copies").alias("row_count"),
        F.sum(late_count).alias("late_rows"),
        percentile(50).alias("median_delay"),
        percentile(99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def _validate_facts(season: Season, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Split a fact table into valid rows and invalid rows with a rejection reason.

    Rows known to be valid go straight from the scan to the output. For the rest, one join checks
    the (league, matchup, team) key against the schedule, and further joins determine the reason.
    """
    df = facts = ensure_repeatable_reads(season.table(table_name))
    if table_name == PLAYER_FACTS:
        players = season.players.select("player_id", lit(True).alias("has_player"))
        df = skew_join_lookup(df, players, ["player_id"], "left")
    scheduled_teams = scheduled_sides(season.schedule).join(
        season.teams, "team_id", "left_semi"
    )
    valid_keys = scheduled_teams.select(
        *LEAGUE_MATCHUP_TEAM, lit(True).alias("is_in_place")
    )
    df = df.withColumn("reason", _get_rejection_reason(season, table_name))
    known_valid_rows = facts.limit(0)
    if not has_small_inputs(facts):
        valid_keys = materialize_as_table(valid_keys)
        unmatched_keys = (
            facts.select(LEAGUE_MATCHUP_TEAM)
            .distinct()
            .join(valid_keys, LEAGUE_MATCHUP_TEAM, "left_anti")
        )
        df = BloomFilter(
            materialize_as_table(unmatched_keys), *LEAGUE_MATCHUP_TEAM
        ).mark(df, "may_be_misplaced")
        is_suspect = col("may_be_misplaced") | col("reason").isNotNull()
        known_valid_rows = df.where(~is_suspect).select(facts.columns)
        df = materialize_as_table(df.where(is_suspect))
    df = skew_join_lookup(df, valid_keys, LEAGUE_MATCHUP_TEAM, "left")
    is_valid = col("is_in_place").isNotNull() & col("reason").isNull()

    reason = (
        when(col("scheduled_league").isNull(), "unknown_matchup")
        .when(col("scheduled_league") != col("league_id"), "wrong_league")
        .when(col("has_team").isNull(), "unknown_team")
        .when(col("is_in_place").isNull(), "team_not_in_matchup")
        .otherwise(col("reason"))
    )
    schedule = season.schedule.withColumnRenamed("league_id", "scheduled_league")
    invalid_rows = skew_join_lookup(
        materialize(df.where(~is_valid)), schedule, ["matchup_id"], "left"
    )
    invalid_rows = skew_join_lookup(
        invalid_rows,
        season.teams.withColumn("has_team", lit(True)),
        ["team_id"],
        "left",
    )
    valid_rows = known_valid_rows.union(df.where(is_valid).select(facts.columns))
    return valid_rows, invalid_rows.select(*facts.columns, reason.alias("reason"))


def _get_rejection_reason(season: Season, table_name: str) -> Column:
    is_unknown_player = lit(False)
    is_missing_slot = lit(False)
    requires_points = lit(True)
    if table_name == PLAYER_FACTS:
        is_unknown_player = col("has_player").isNull()
        is_missing_slot = col("lineup_slot_id").isNull()
        requires_points = season.rules.is_started()
    return (
        when(is_unknown_player, "unknown_player")
        .when(~is_daily() & ~is_weekly(), "bad_agg_type")
        .when(is_daily() & col(DAY_COLUMN).isNull(), "missing_day")
        .when(is_missing_slot, "missing_slot")
        .when(requires_points & col("points").isNull(), "missing_points")
    )
