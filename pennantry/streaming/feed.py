"""Shared components for streaming jobs: file streams, aggregate state and the micro-batch loop.

Scores arrive weeks late and must still count, so a watermark could never evict Spark's state.
State is therefore kept in a table on shared storage. Each micro-batch pre-aggregates its rows,
merges them into the affected groups of that table, and recomputes results for only those groups.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, lit

from pennantry.operators.bloom import BloomFilter
from pennantry.operators.sizes import fits_broadcast
from pennantry.runtime import materialize, concurrent_partition_writes
from pennantry.sources.keyed_table import KeyedTable
from pennantry.sources.releases import resolve_output_folder
from pennantry.sources.schemas import SCHEMAS
from pennantry.sources.season import Season, Source


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval. Set ``every`` (e.g. ``"5 minutes"``) to run indefinitely."""

    files_per_batch: int | None = None
    every: str | None = None


@dataclass(frozen=True)
class AggregateStateStore:
    """Mergeable aggregates of all rows seen so far. Updates replace whole key groups."""

    table: KeyedTable
    merge: Callable[[DataFrame], DataFrame]

    def add(self, aggregates: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch into the state and return all rows of the affected groups.

        The batch id is committed together with the rows, so a batch that Spark replays after a
        restart is detected and not merged twice.
        """
        if not self.table.exists():
            return self.table.replace(self.merge(aggregates), batch_id=batch_id)
        aggregates = materialize(aggregates)
        existing = read_matching_rows(self.table, aggregates)
        if self.table.note("batch_id") == batch_id:
            return existing
        return self.table.replace(
            self.merge(existing.unionByName(aggregates)), batch_id=batch_id
        )


def read_matching_rows(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Read the stored rows whose keys appear in ``df``, scanning only the relevant partitions."""
    keys = materialize(df.select(table.keys).distinct())
    partition_filter = build_partition_filter(table, keys)
    if fits_broadcast(keys, keys.count()):
        return table.read(partition_filter, only=broadcast(keys))
    return table.read(
        partition_filter, only=keys, prune=BloomFilter(keys, *table.keys).possible
    )


def build_partition_filter(table: KeyedTable, df: DataFrame) -> Column:
    """Build a predicate that prunes ``table`` to the partition values present in ``df``."""
    predicate = lit(True)
    for column in table.partition_by:
        predicate &= col(column).isin(df.agg(collect_set(column)).first()[0])
    return predicate


def append_idempotent(table: KeyedTable, df: DataFrame, batch_id: int) -> DataFrame:
    """Append a batch unless it is a replay after a restart, and return its stored rows."""
    if table.note("batch_id") == batch_id:
        return table.layers()[0].read("rows")
    with concurrent_partition_writes(df.sparkSession):
        return table.append(df, batch_id=batch_id)


class StreamingJob:
    """A streaming job with its source folder, output folder and trigger settings."""

    def __init__(
        self, spark: SparkSession, source: Source, output: str | None, pace: Pace
    ):
        self.spark = spark
        self.source = Season.open(spark, source)
        if self.source.folder is None:
            raise ValueError(
                "A stream needs a plain folder of table files as its source"
            )
        self.output = resolve_output_folder(spark, output, "stream")
        self.pace = pace

    def stream(self, table_name: str) -> DataFrame:
        # By default Spark would skip a file that is a week older than the newest it has seen.
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFileAge", "36500d"
        )
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        # Use a glob pattern so the path can match either a single file or a directory.
        return reader.parquet(f"{self.source.folder}/{{{table_name}.parquet}}")

    def season(self, **batches: DataFrame) -> Season:
        """Reload the static tables and substitute the given micro-batches for the streamed ones."""
        return self.source.reopened().with_tables(**batches)

    def table(
        self, name: str, keys: Sequence[str], partition_by: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/{name}", keys, partition_by)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        sink: KeyedTable,
    ) -> DataFrame:
        """Run ``process_batch`` on every micro-batch, then return the contents of ``sink``."""
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()
        if not sink.exists():
            # No files have arrived yet, so process an empty batch to create the tables.
            process_batch(self.spark.createDataFrame([], stream.schema).limit(0), -1)
        return sink.read()
