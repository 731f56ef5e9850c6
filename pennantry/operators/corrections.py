"""Apply late-arriving corrections to daily player facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from pennantry.functions.facts import DAILY, is_daily
from pennantry.functions.points import total_points
from pennantry.keys import DAY_COLUMN, MATCHUP_TEAM_KEY, PLAYER_DAY_KEY
from pennantry.operators.bloom import BloomFilter
from pennantry.operators.sizes import has_small_inputs
from pennantry.operators.skew import skew_join_lookup
from pennantry.runtime import materialize_as_table
from pennantry.sources.schemas import PLAYER_FACTS, SCHEMAS
from pennantry.sources.season import Season

UPSERT = "upsert"
DELETE = "delete"

# Merge key that matches a correction to the player facts it replaces.
FACT_KEY = [*PLAYER_DAY_KEY, "agg_type"]


def is_upsert() -> Column:
    return col("change_type") == UPSERT


def get_rejection_reason() -> Column:
    """Return the reason a correction is invalid, or null if it is valid."""
    change_type = col("change_type")
    return (
        when(change_type.isNull(), "missing_change_type")
        .when(~change_type.isin(UPSERT, DELETE), "unknown_change_type")
        .when(col(DAY_COLUMN).isNull(), "missing_day")
    )


def get_latest_corrections(season: Season) -> DataFrame:
    """Return the latest valid correction per ``FACT_KEY``, breaking ties by highest id.

    The result is unaffected by out-of-order or duplicate delivery.
    """
    version = struct(
        "issued_at", "correction_id", "change_type", "lineup_slot_id", "points"
    )
    return (
        season.table("score_correction")
        .where(get_rejection_reason().isNull())
        .groupBy(*PLAYER_DAY_KEY)
        .agg(F.max(version).alias("last"))
        .select(*PLAYER_DAY_KEY, lit(DAILY).alias("agg_type"), "last.*")
    )


def find_replaced_days(season: Season, corrections: DataFrame) -> DataFrame:
    """Return the player-days that ``corrections`` replace or delete, with their old ``points``.

    For large inputs, a Bloom filter drops nearly all unaffected facts during the scan. Spark pushes
    the join below the aggregation if ``corrections`` can be broadcast. Otherwise, partial
    aggregation collapses duplicate keys first, and the aggregation and join share one shuffle.
    """
    started_points = when(season.rules.is_started(), col("points"))
    facts = season.player_facts.where(is_daily())
    if not has_small_inputs(facts):
        facts = BloomFilter(corrections, *PLAYER_DAY_KEY).possible(facts)
    return (
        facts.groupBy(*PLAYER_DAY_KEY)
        .agg(total_points(started_points).alias("points"))
        .join(corrections.select(PLAYER_DAY_KEY), PLAYER_DAY_KEY, "left_semi")
    )


def compute_score_changes(season: Season) -> DataFrame:
    """Return the nonzero ``change`` that corrections make to started points per matchup and team."""
    corrections = materialize_as_table(get_latest_corrections(season))
    added = corrections.where(is_upsert() & season.rules.is_started()).select(
        *MATCHUP_TEAM_KEY, "points"
    )
    removed = find_replaced_days(season, corrections).select(
        *MATCHUP_TEAM_KEY, -col("points")
    )
    changes = (
        added.union(removed)
        .groupBy(*MATCHUP_TEAM_KEY)
        .agg(total_points().alias("change"))
    )
    return changes.where(col("change") != 0)


def build_upserted_facts(season: Season, corrections: DataFrame) -> DataFrame:
    """Convert the upserts in ``corrections`` to player facts, taking the league from the schedule."""
    return (
        corrections.where(is_upsert())
        .join(season.schedule, "matchup_id", "left")
        .withColumnRenamed("issued_at", "loaded_at")
        .select(SCHEMAS[PLAYER_FACTS].names)
    )


def apply_corrections(season: Season, corrections: DataFrame) -> Season:
    """Return the season with the upserts and deletes in ``corrections`` applied to player facts.

    For large inputs, a Bloom filter lets nearly all unaffected facts bypass the join.
    """
    facts = season.player_facts
    correction_keys = corrections.select(FACT_KEY)
    if has_small_inputs(facts):
        unchanged = facts.join(correction_keys, FACT_KEY, "left_anti")
    else:
        bloom_filter = BloomFilter(correction_keys, *PLAYER_DAY_KEY)
        unchanged = skew_join_lookup(
            bloom_filter.possible(facts), correction_keys, FACT_KEY, "left_anti"
        )
        unchanged = unchanged.unionByName(bloom_filter.impossible(facts))
    upserted = build_upserted_facts(season, corrections)
    return season.with_tables(
        **{PLAYER_FACTS: unchanged.select(upserted.columns).union(upserted)}
    )
