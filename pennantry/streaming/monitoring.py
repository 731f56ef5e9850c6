"""Streaming jobs that monitor ingestion: completed weeks, load sessions and corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from pennantry.functions.facts import calendar_period, is_daily, is_dated_daily
from pennantry.functions.points import cast_decimals_to_double
from pennantry.functions.results import sums
from pennantry.keys import DAY_COLUMN, LEAGUE_KEY, LEAGUE_WEEK_KEY, PLAYER_DAY_KEY
from pennantry.operators import corrections
from pennantry.operators.bloom import BloomFilter
from pennantry.operators.ordering import with_positions
from pennantry.operators.sizes import has_small_inputs
from pennantry.operators.skew import join_group_values
from pennantry.operators.weeks import aggregate_by_week
from pennantry.runtime import materialize
from pennantry.sources.schemas import PLAYER_FACTS, TEAM_FACTS
from pennantry.sources.season import Source
from pennantry.streaming.feed import (
    StreamingJob,
    AggregateStateStore,
    Pace,
    append_idempotent,
    build_partition_filter,
    read_matching_rows,
)


def stream_complete_weeks(
    spark: SparkSession, source: Source, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Emit one notice per league-week as soon as it is complete and its recap can run.

    The ``notices`` table gets one immutable row per league-week. The result table keeps being
    updated: ``completed_at`` is when the week's seventh day was first loaded.
    """
    job = StreamingJob(spark, source, output, pace)

    def get_first_loads(days: DataFrame) -> DataFrame:
        return days.groupBy(*LEAGUE_WEEK_KEY, DAY_COLUMN).agg(
            F.min("loaded_at").alias("loaded_at")
        )

    state = AggregateStateStore(
        job.table("first_loads", LEAGUE_WEEK_KEY, ["week_num"]), get_first_loads
    )
    notices = job.table("notices", LEAGUE_WEEK_KEY)
    weeks = job.table("complete_weeks", LEAGUE_WEEK_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        season = job.season()
        required_days = season.rules.complete_week_days
        days = aggregate_by_week(
            batch_df, season.schedule, [*LEAGUE_WEEK_KEY, DAY_COLUMN], loaded_at=F.min
        )
        completed_at = get(sort_array(collect_list("loaded_at")), required_days - 1)
        completed_weeks = weeks.replace(
            state.add(days, batch_id)
            .groupBy(*LEAGUE_WEEK_KEY)
            .agg(count("*").alias("num_days"), completed_at.alias("completed_at"))
            .where(col("num_days") >= required_days)
        )
        if notices.exists():
            completed_weeks = completed_weeks.join(
                notices.read(), LEAGUE_WEEK_KEY, "left_anti"
            )
        notices.replace(
            completed_weeks.drop("num_days").withColumn("batch_id", lit(batch_id))
        )

    facts = (
        job.stream(TEAM_FACTS)
        .select("matchup_id", DAY_COLUMN, "loaded_at")
        .dropna(subset=DAY_COLUMN)
    )
    is_current = col("week_num") == F.max("week_num").over(
        Window.partitionBy(*LEAGUE_KEY)
    )
    return job.run(facts, process_batch, weeks).withColumn("is_current", is_current)


def stream_load_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = Pace(),
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each league's incoming team facts by load time, including open sessions.

    A session continues while consecutive rows are at most ``gap`` apart. A late row can extend a
    stored session or merge two sessions.
    """
    job = StreamingJob(spark, source, output, pace)
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *sums("row_count", "null_points"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]

    def merge_sessions(intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy(*LEAGUE_KEY).orderBy("started_at")
        max_prior_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = unix_micros("started_at") - unix_micros(max_prior_end)
        return (
            intervals.withColumn("is_new", idle_micros > _to_microseconds(gap))
            .withColumn("run", count_if("is_new").over(window))
            .groupBy(*LEAGUE_KEY, "run")
            .agg(*agg_exprs)
            .drop("run")
        )

    sessions = AggregateStateStore(job.table("sessions", LEAGUE_KEY), merge_sessions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rows in the same gap-sized time bucket always share a session. Pre-aggregating leaves
        # at most one interval per league and bucket, regardless of the row count.
        time_bucket = floor(unix_micros("started_at") / _to_microseconds(gap)).alias(
            "stretch"
        )
        sessions.add(
            batch_df.groupBy(*LEAGUE_KEY, time_bucket).agg(*agg_exprs).drop("stretch"),
            batch_id,
        )

    day = when(is_daily(), col(DAY_COLUMN))
    events = job.stream(TEAM_FACTS).select(
        *LEAGUE_KEY,
        col("loaded_at").alias("started_at"),
        col("loaded_at").alias("ended_at"),
        lit(1).alias("row_count"),
        col("points").isNull().cast("int").alias("null_points"),
        day.alias("first_day"),
        day.alias("last_day"),
    )
    return job.run(events, process_batch, sessions.table)


def stream_correction_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = Pace(),
    look_back: timedelta = timedelta(days=7),
) -> DataFrame:
    """Upsert one alert per incoming correction, reporting the old and new points.

    A correction is matched to the latest version of its player-day loaded within ``look_back``
    before it was issued. A fact that arrives after its correction updates the alert.

    Loads and corrections are stored in append-only logs. Each batch looks up the corrections for
    its player-days, then reads the loads for only those corrected days.
    """
    job = StreamingJob(spark, source, output, pace)
    log_key = [*PLAYER_DAY_KEY, "period"]
    load_log = job.table("loads", log_key, ["period"])
    change_log = job.table("corrections", log_key, ["period"])
    alerts = job.table("alerts", ["correction_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_load = col("correction_id").isNull()
        new_events = append_idempotent(load_log, batch_df.where(is_load), batch_id)
        new_events = new_events.union(
            append_idempotent(change_log, batch_df.where(~is_load), batch_id)
        )
        if not has_small_inputs(new_events):
            # Few player-days have a correction, so filter out the rest before any shuffle.
            corrected = change_log.read(build_partition_filter(change_log, new_events))
            new_events = BloomFilter(corrected, *PLAYER_DAY_KEY).possible(new_events)
        affected = materialize(read_matching_rows(change_log, new_events).distinct())
        alerts.replace(
            _build_alerts(affected, read_matching_rows(load_log, affected), look_back)
        )

    loads = (
        job.stream(PLAYER_FACTS)
        .where(is_dated_daily())
        .select(*PLAYER_DAY_KEY, "points", col("loaded_at").alias("happened_at"))
    )
    changes = (
        job.stream("score_correction")
        .where(corrections.get_rejection_reason().isNull())
        .withColumnRenamed("issued_at", "happened_at")
        .drop("lineup_slot_id")
    )
    events = loads.unionByName(changes, allowMissingColumns=True)
    events = events.withColumn("period", calendar_period())
    return cast_decimals_to_double(job.run(events, process_batch, alerts))


def _build_alerts(
    changes: DataFrame, loads: DataFrame, look_back: timedelta
) -> DataFrame:
    """Build alerts with an as-of join from each correction to its player-day's latest load.

    Joining on a load sequence number avoids pairing each correction with every load, and lets a
    skewed player-day be distributed across tasks.
    """
    is_load = col("correction_id").isNull()
    versions = loads.groupBy(*PLAYER_DAY_KEY, "happened_at").agg(
        F.max("points").alias("points")
    )
    events = changes.unionByName(versions, allowMissingColumns=True)
    sequenced = with_positions(
        events, PLAYER_DAY_KEY, ["happened_at"], {"loads": is_load.cast("int")}
    )
    sequenced = sequenced.withColumn("load_no", col("loads_before") + col("loads_tied"))
    join_key = [*PLAYER_DAY_KEY, "load_no"]
    numbered_loads = sequenced.where(is_load).select(
        *join_key, struct("happened_at", "points").alias("load")
    )
    age_micros = unix_micros("happened_at") - unix_micros("load.happened_at")
    is_matched = coalesce(age_micros <= _to_microseconds(look_back), lit(False))
    return join_group_values(
        sequenced.where(~is_load), numbered_loads, join_key, "left"
    ).select(
        "correction_id",
        *PLAYER_DAY_KEY,
        "change_type",
        is_matched.alias("matched"),
        when(is_matched, col("load.points")).alias("old_points"),
        when(corrections.is_upsert(), col("points")).alias("new_points"),
    )


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
