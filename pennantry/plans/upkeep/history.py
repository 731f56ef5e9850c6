"""Build the SCD Type 2 history of each player-day across loads and corrections."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from pennantry.functions.facts import is_daily
from pennantry.functions.points import cast_decimals_to_double
from pennantry.functions.times import timestamp_literal
from pennantry.keys import PLAYER_DAY_KEY
from pennantry.operators import corrections
from pennantry.operators.ordering import with_lag_and_lead, with_positions
from pennantry.operators.repeats import split_duplicate_candidates
from pennantry.operators.skew import repartition_by_keys
from pennantry.runtime import materialize_as_table, temporary_tables
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.season import Season, Source

HISTORY_TABLE = "player_fact_history"
STATE_COLUMNS = ["is_present", "points", "lineup_slot_id"]
# Tie-breakers for events with the same player-day and timestamp; the highest values win.
EVENT_COLUMNS = ["is_correction", "correction_id", *STATE_COLUMNS]


def player_fact_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write each daily player fact's history as validity periods ``[valid_from, valid_to)``.

    The state at any time comes from the latest valid correction issued by then, falling back to
    the latest loaded version. A fact has no period while deleted, and open periods have a null
    ``valid_to``. ``origin`` records whether a fact or a correction started the period. Returns
    the published history, which each run replaces.

    With ``as_of``, nothing is written: ``source`` is the output folder of an earlier run, and the
    result is a point-in-time view of the player-days.
    """
    season = Season.open(spark, source)
    if as_of:
        return cast_decimals_to_double(
            get_history_as_of(season.table(HISTORY_TABLE), as_of)
        )
    with temporary_tables(spark):
        # Nearly all player-days are loaded once and never change, so they can skip the shuffle.
        unique, candidates = split_duplicate_candidates(
            _build_change_events(season), PLAYER_DAY_KEY, reused=True
        )
        unique = unique.where("is_present").withColumn("version_no", lit(1))
        revised = repartition_by_keys(
            materialize_as_table(candidates), PLAYER_DAY_KEY, estimate=True
        )
        revised = revised.each(
            partial(_build_validity_periods, groups_fit=True),
            if_large=_build_validity_periods,
        )
        periods = revised.rows.unionByName(unique, allowMissingColumns=True)
        origin = (
            when(col("is_correction"), "correction").otherwise("fact").alias("origin")
        )
        history = periods.select(
            *PLAYER_DAY_KEY,
            "version_no",
            "lineup_slot_id",
            "points",
            origin,
            "valid_from",
            "valid_to"
        )
        release = ReleaseStore(
            spark, resolve_output_folder(spark, output, HISTORY_TABLE)
        ).publish({HISTORY_TABLE: history})
    return cast_decimals_to_double(release.read(HISTORY_TABLE))


def get_history_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the periods valid at ``as_of``, using a filter that is pushed down to the scan."""
    is_unexpired = col("valid_to").isNull() | (
        col("valid_to") > timestamp_literal(as_of)
    )
    return history.where((col("valid_from") <= timestamp_literal(as_of)) & is_unexpired)


def _build_change_events(season: Season) -> DataFrame:
    """Union daily facts and valid corrections into change events, each with its resulting state."""
    facts = season.player_facts.where(is_daily()).withColumns(
        {
            "valid_from": col("loaded_at"),
            "is_correction": lit(False),
            "is_present": lit(True),
        }
    )
    valid_corrections = season.table("score_correction").where(
        corrections.get_rejection_reason().isNull()
    )
    correction_events = valid_corrections.withColumnRenamed(
        "issued_at", "valid_from"
    ).withColumns({"is_correction": lit(True), "is_present": corrections.is_upsert()})
    events = facts.unionByName(correction_events, allowMissingColumns=True)
    return events.select(*PLAYER_DAY_KEY, "valid_from", *EVENT_COLUMNS)


def _build_validity_periods(events: DataFrame, groups_fit: bool = False) -> DataFrame:
    valid_from = col("valid_from")
    state = struct(*STATE_COLUMNS)
    is_correction = col("is_correction")
    events = (
        events.groupBy(*PLAYER_DAY_KEY, valid_from)
        .agg(F.max(struct(*EVENT_COLUMNS)).alias("event"))
        .select(*PLAYER_DAY_KEY, valid_from, "event.*")
    )
    window_args = {
        "keys": PLAYER_DAY_KEY,
        "order": [valid_from],
        "groups_fit": groups_fit,
    }
    overrides_facts = (is_correction & valid_from.isNotNull()).cast("int")
    effective_events = with_positions(
        events, weights={"corrections": overrides_facts}, **window_args
    )
    effective_events = effective_events.where(
        is_correction | (col("corrections_before") == 0)
    ).select(events.columns)
    changes = with_lag_and_lead(effective_events, value=state, **window_args)
    changes = changes.where(~state.eqNullSafe(col("previous"))).select(events.columns)
    periods = with_lag_and_lead(changes, value=valid_from, **window_args).where(
        "is_present"
    )
    return with_positions(periods, **window_args).withColumns(
        {"valid_to": col("following"), "version_no": col("rows_before") + 1}
    )
