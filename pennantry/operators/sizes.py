"""Size checks for choosing between a fast path for small data and a safe plan for large data."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pennantry.runtime import materialize, rows_per_task

# Stored size of a broadcast row with a few id columns.
BYTES_PER_KEY_ROW = 16
# Tables this small, such as lists of hot keys, are broadcast regardless of the threshold.
ALWAYS_BROADCAST_ROWS = 1000
# Lower bound on the stored bytes of facts aggregated into one summary row, such as a team-week.
BYTES_PER_SUMMARY_ROW = 32


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` if its known row count bound, ``max_rows``, fits Spark's threshold."""
    return broadcast(df) if fits_broadcast(df, max_rows) else df


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    return max_rows <= max(
        ALWAYS_BROADCAST_ROWS, _get_broadcast_threshold(df) // BYTES_PER_KEY_ROW
    )


def materialize_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Materialize and count ``df``, and add a broadcast hint if it is small.

    Adaptive execution would also choose a broadcast, but only after shuffling the other side.
    """
    df = materialize(df)
    return broadcast_if_small(df, df.count())


def will_broadcast(df: DataFrame) -> bool:
    """Return whether Spark estimates ``df`` to be small enough for an automatic broadcast join."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= _get_broadcast_threshold(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is too small for any group to overload a task.

    The default limit is 16 MB, an eighth of what one scan task reads. A source of unknown size,
    such as a database, is never considered small.
    """
    max_bytes = rows_per_task(df.sparkSession) * BYTES_PER_SUMMARY_ROW
    return all(size_bytes <= max_bytes for size_bytes in iter_table_sizes(df))


def estimate_task_count(
    df: DataFrame, task_size_factor: int = 1, estimated_rows: int | None = None
) -> int:
    """Return the task count for stored ``df`` at ``task_size_factor`` times the usual rows per task.

    There is always at least one task per core. Passing ``estimated_rows`` avoids a count.
    """
    spark = df.sparkSession
    if estimated_rows is None:
        num_tasks = (
            1
            if has_small_inputs(df)
            else df.count() / (task_size_factor * rows_per_task(spark))
        )
    else:
        num_tasks = estimated_rows / (task_size_factor * rows_per_task(spark))
    return max(math.ceil(num_tasks), spark.sparkContext.defaultParallelism)


def is_bucketed_by(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the first source table of ``df`` is bucketed by a subset of ``keys``."""
    leaf = df._jdf.queryExecution().analyzed().collectLeaves().head()
    if leaf.nodeName() != "LogicalRelation" or leaf.catalogTable().isEmpty():
        return False
    bucket_spec = leaf.catalogTable().get().bucketSpec()
    if bucket_spec.isEmpty():
        return False
    return set(bucket_spec.get().bucketColumnNames().mkString(",").split(",")) <= set(
        keys
    )


def iter_table_sizes(df: DataFrame) -> Iterator[int]:
    """Yield each source table's stored size in bytes, or Spark's very large default if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        _get_stored_bytes(df, leaves.apply(index)) for index in range(leaves.size())
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _get_stored_bytes(df: DataFrame, leaf) -> int:
    if leaf.nodeName() != "LogicalRDD" or leaf.rdd().getCheckpointFile().isEmpty():
        return leaf.stats().sizeInBytes()
    # A checkpoint's statistics are only an inherited estimate, so measure its files instead.
    spark = df.sparkSession
    checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
        leaf.rdd().getCheckpointFile().get()
    )
    fs = checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getContentSummary(checkpoint_path).getLength()
