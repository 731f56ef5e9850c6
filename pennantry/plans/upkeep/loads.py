"""Incrementally load both fact tables into an append-only store.

Each load is one release containing its new rows and a per-matchup summary. The store is the
union of all releases, so they must not be deleted and are never rewritten.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, timestamp_micros, when

from pennantry.functions.results import sums
from pennantry.functions.times import MICROSECOND, timestamp_literal, unix_micros
from pennantry.keys import LEAGUE_WEEK_KEY, PLAYER_DAY_KEY, TEAM_DAY_KEY
from pennantry.operators.bloom import BloomFilter
from pennantry.operators.pruning import MatchupFilter
from pennantry.operators.sizes import has_small_inputs
from pennantry.operators.skew import repartition_by_keys, repeat_rows
from pennantry.runtime import materialize_as_table, setting, temporary_tables
from pennantry.sources.releases import Release, ReleaseStore, resolve_output_folder
from pennantry.sources.schemas import PLAYER_FACTS, SCHEMAS, TEAM_FACTS
from pennantry.sources.season import Season, Source

# Each table's label in the results, and the key columns that identify a fact.
SOURCES = {TEAM_FACTS: "team", PLAYER_FACTS: "player"}
FACT_KEYS = {
    TEAM_FACTS: [*TEAM_DAY_KEY, "agg_type"],
    PLAYER_FACTS: [*PLAYER_DAY_KEY, "agg_type"],
}
LOOKBACK_WINDOW = timedelta(hours=1)
# Parquet predicate pushdown works with this timestamp type, but not with Spark's default, INT96.
TIMESTAMP_PUSHDOWN_SETTING = (
    "spark.sql.parquet.outputTimestampType",
    "TIMESTAMP_MICROS",
)
# The JVM won't JIT-compile methods above this size, which a filter on many id ranges would exceed.
CODEGEN_LIMIT_SETTING = ("spark.sql.codegen.hugeMethodLimit", "8000")


class FactStore:
    """A folder of incremental fact loads. Query it with ``season.with_tables(**store.tables())``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._releases = ReleaseStore(spark, f"{folder}/loads")

    def tables(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in SOURCES}

    def read(self, table: str) -> DataFrame:
        loads = list(self._releases.newest_first())
        if not loads:
            raise FileNotFoundError(f"Nothing is loaded in {self._releases.folder}")
        return self._read(table, loads)

    def load(
        self,
        source: Source,
        cut_off: datetime | None = None,
        look_back: timedelta = LOOKBACK_WINDOW,
    ) -> int:
        """Append new facts with ``loaded_at`` before ``cut_off`` and return the load number.

        The source is read from ``look_back`` before the high watermark, the latest stored
        ``loaded_at``. Source and stored row counts are compared in that overlap, so rows arriving
        up to ``look_back`` late are loaded exactly once. If a future-dated fact pushes the
        watermark past the time processed so far, the lookback uses that time to avoid skipping rows.
        """
        processed_until = min(
            unix_micros(time) for time in (datetime.now(timezone.utc), cut_off) if time
        )
        season = Season.open(self._spark, source, check=True)
        new_facts = {
            table: season.table(table).select(SCHEMAS[table].names) for table in SOURCES
        }
        if cut_off:
            new_facts = {
                name: new_facts[name].where(
                    col("loaded_at") < timestamp_literal(cut_off)
                )
                for name in new_facts
            }
        last_load, stored_facts = self._releases.latest(), {}
        if last_load:
            watermarks = self._marks()
            stored_facts = {
                table: df for table, df in self.tables().items() if watermarks[table]
            }
            for table in stored_facts:
                end = max(watermark for _, watermark in watermarks[table])
                start = (
                    min(end, last_load.notes.get("reached", end))
                    - look_back // MICROSECOND
                )
                recent_loads = [
                    load
                    for load, watermark in watermarks[table]
                    if watermark >= min(start, end)
                ]
                new_facts[table] = _find_new_facts(
                    new_facts[table], self._read(table, recent_loads), start, end
                )
            processed_until = max(
                processed_until, last_load.notes.get("reached", processed_until)
            )
        load_no = last_load.notes["load_no"] + 1 if last_load else 1
        draft = self._releases.draft(load_no=load_no, reached=processed_until)
        with draft as release, temporary_tables(self._spark):
            with setting(self._spark, *TIMESTAMP_PUSHDOWN_SETTING):
                release.write(new_facts)
            table_summaries = (
                _summarize_load(table, release.read(table), stored_facts.get(table))
                for table in SOURCES
            )
            summary = reduce(DataFrame.union, table_summaries)
            release.write(
                {"summary": summary.withColumn("load_no", lit(load_no).cast("long"))}
            )
        return load_no

    def _read(self, table: str, loads: Sequence[Release]) -> DataFrame:
        return self._releases.read_together(table, loads).drop("release")

    def _marks(self) -> dict[str, list[tuple[Release, int]]]:
        """Return each table's non-empty loads with their high watermarks in microseconds."""
        loads = {load.notes["load_no"]: load for load in self._releases.newest_first()}
        max_loaded_at = F.unix_micros(F.max("newest")).alias("newest")
        watermarks = (
            self.read("summary")
            .groupBy("source", "load_no")
            .agg(max_loaded_at)
            .collect()
        )
        return {
            table: [
                (loads[row.load_no], row.newest)
                for row in watermarks
                if row.source == source
            ]
            for table, source in SOURCES.items()
        }


def facts_incremental_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut_off: datetime | Sequence[datetime | None] | None = None,
    look_back: timedelta = LOOKBACK_WINDOW,
) -> DataFrame:
    """Incrementally load both fact tables, appending only rows that aren't already stored.

    A load includes the facts loaded before ``cut_off``, or all facts if it is omitted; a sequence
    runs one load per cut-off. Facts are stored unchanged, including duplicates. Loads are
    idempotent and atomic. Returns, per load, table and affected league-week, the number of rows
    added, how many of them restate a previously loaded fact, and the cumulative row count. League
    and week are null for unknown matchups.
    """
    season = Season.open(spark, source, check=True)
    store = FactStore(
        spark, resolve_output_folder(spark, output, "facts_incremental_load")
    )
    cut_offs = cut_off if isinstance(cut_off, Sequence) else [cut_off]
    load_numbers = [
        store.load(season, load_cut_off, look_back) for load_cut_off in cut_offs
    ]
    cumulative_window = Window.partitionBy("source", *LEAGUE_WEEK_KEY).orderBy(
        "load_no"
    )
    return (
        store.read("summary")
        .join(season.schedule, "matchup_id", "left")
        .groupBy("load_no", "source", *LEAGUE_WEEK_KEY)
        .agg(*sums("added_rows", "reloaded_rows"))
        .withColumn("stored_rows", F.sum("added_rows").over(cumulative_window))
        .where(col("load_no").isin(load_numbers))
    )


def _find_new_facts(
    facts: DataFrame, stored_facts: DataFrame, start: int, end: int
) -> DataFrame:
    """Return the facts after ``end``, plus those in the overlap that aren't stored yet.

    Only the overlap, ``start`` to ``end`` in microseconds, is shuffled, as aggregated counts.
    """
    loaded_at = col("loaded_at")
    watermark = timestamp_micros(lit(end))
    in_overlap = loaded_at.between(timestamp_micros(lit(start)), watermark)
    missing_counts = (
        facts.where(in_overlap)
        .withColumn("copies", lit(1))
        .union(stored_facts.where(in_overlap).withColumn("copies", lit(-1)))
        .groupBy(*facts.columns)
        .agg(*sums("copies"))
    )
    return facts.where(loaded_at > watermark).union(
        repeat_rows(missing_counts).drop("copy_no")
    )


def _summarize_load(
    table: str, new_facts: DataFrame, stored_facts: DataFrame | None
) -> DataFrame:
    """Return the added and reloaded row counts and the latest ``loaded_at`` for each matchup."""

    def aggregate_by_matchup(df: DataFrame) -> DataFrame:
        max_loaded_at = F.max("newest").alias("newest")
        return df.groupBy("matchup_id").agg(
            *sums("added_rows", "reloaded_rows"), max_loaded_at
        )

    row_metrics = {
        "added_rows": lit(1),
        "reloaded_rows": lit(0),
        "newest": col("loaded_at"),
    }
    counts = aggregate_by_matchup(new_facts.withColumns(row_metrics))
    if stored_facts is not None:
        keys = FACT_KEYS[table]
        counts = materialize_as_table(counts)
        reloaded = _find_reloaded_keys(
            new_facts.select(keys),
            stored_facts.select(keys),
            counts.select("matchup_id"),
        )
        counts = aggregate_by_matchup(
            counts.unionByName(reloaded, allowMissingColumns=True)
        )
    return counts.select(lit(SOURCES[table]).alias("source"), "*")


def _find_reloaded_keys(
    incoming_keys: DataFrame, stored_keys: DataFrame, affected_matchups: DataFrame
) -> DataFrame:
    """Return the keys present in both inputs, with their incoming row count as ``reloaded_rows``.

    ``affected_matchups`` holds the matchups of the incoming rows. Large inputs are pruned with
    Bloom filters, so only rows with a team-day on both sides and a few false positives are shuffled.
    """
    keys = incoming_keys.columns
    was_stored = col("was_stored")
    candidates = MatchupFilter(affected_matchups)(stored_keys).dropna(
        subset="matchup_id"
    )
    if not (has_small_inputs(incoming_keys) and has_small_inputs(stored_keys)):
        with setting(incoming_keys.sparkSession, *CODEGEN_LIMIT_SETTING):
            candidates = materialize_as_table(
                BloomFilter(incoming_keys, *TEAM_DAY_KEY).possible(candidates)
            )
        incoming_keys = materialize_as_table(
            BloomFilter(candidates, *TEAM_DAY_KEY).possible(incoming_keys)
        )
    combined = incoming_keys.withColumn("was_stored", lit(False))
    combined = combined.unionByName(candidates.withColumn("was_stored", lit(True)))

    def count_reloaded_rows(df: DataFrame) -> DataFrame:
        reloaded_count = when(bool_or(was_stored), count_if(~was_stored))
        return df.groupBy(*keys).agg(reloaded_count.alias("reloaded_rows"))

    return (
        repartition_by_keys(combined, keys)
        .each(count_reloaded_rows)
        .rows.where(col("reloaded_rows") > 0)
    )
