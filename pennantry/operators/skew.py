"""Utilities for skewed data, where one league, domain or duplicated row dominates."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, zeroifnull

from pennantry.operators.sizes import (
    broadcast_if_small,
    is_bucketed_by,
    has_small_inputs,
    estimate_task_count,
    will_broadcast,
)
from pennantry.runtime import materialize, rows_per_task, get_shuffle_partitions

SAMPLED_ROWS_PER_TASK = 400

Transform = Callable[[DataFrame], DataFrame]


class Split(NamedTuple):
    """A DataFrame and its two subsets: groups that fit in one task, and oversized groups."""

    rows: DataFrame
    small: DataFrame
    large: DataFrame | None = None
    large_keys: DataFrame | None = None
    large_groups: int = 0
    large_tasks: int = 0
    estimated_rows: int | None = None

    def each(self, transform: Transform, if_large: Transform | None = None) -> "Split":
        """Apply a transform to both subsets. It must not combine rows from different groups."""
        small = transform(self.small)
        if self.large is None:
            return Split(small, small)
        large = (if_large or transform)(self.large)
        return self._replace(rows=small.union(large), small=small, large=large)


def join_group_values(
    rows: DataFrame, group_values: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values, such as a league's median, onto the rows of each group.

    A plain join would share its partitioning with the upstream aggregate and downstream steps, but
    adaptive execution only splits a skewed partition when the join has its own shuffles. Null-safe
    join keys force those shuffles, and cost nothing if ``group_values`` is broadcast.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        group_values.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def skew_join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Join stored facts, including duplicates, to a lookup table that is unique on ``keys``.

    If the join needs a shuffle, facts with hot keys skip it and their few lookup rows are
    broadcast. Adaptive execution misses skew caused by duplicates because it measures bytes, and
    duplicates compress to almost nothing. For aggregated facts, also pass the source facts as
    ``stored``, where hot keys are cheaper to detect.
    """
    keys = list(keys)
    if has_small_inputs(facts) or will_broadcast(lookup):
        return facts.join(lookup, keys, how)
    sample_source = facts if stored is None else stored
    split = _split(facts, keys, rows_per_task(facts.sparkSession), sample_source)
    return join_split(split, lookup, keys, how).rows


def join_split(
    split: Split, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> Split:
    """Join ``lookup`` to rows split by ``keys``, broadcasting the lookup rows for hot keys."""

    def join_hot_keys(rows: DataFrame) -> DataFrame:
        hot_key_lookup = join_group_values(lookup, split.large_keys, keys, "left_semi")
        return rows.join(
            broadcast_if_small(hot_key_lookup, split.large_groups), keys, how
        )

    return split.each(lambda rows: rows.join(lookup, keys, how), if_large=join_hot_keys)


def split_hot_keys(
    facts: DataFrame, keys: Sequence[str], estimate: bool = False
) -> Split:
    """Split like ``split_by_size``, for stored rows that are cheaper to rescan than materialize."""
    if has_small_inputs(facts):
        return Split(facts, facts)
    return _split(facts, keys, rows_per_task(facts.sparkSession), facts, estimate)


def repartition_by_keys(
    facts: DataFrame,
    keys: Sequence[str],
    task_size_factor: int = 1,
    estimate: bool = False,
) -> Split:
    """Repartition stored facts by ``keys``, scaling the partition count with the row count.

    Downstream steps within those groups need no further shuffle. Adaptive execution would size
    partitions by compressed bytes and put millions of these narrow rows in each. Facts with hot
    keys are not repartitioned, so partial aggregation can reduce them before a shuffle. Facts
    already bucketed by these keys are not repartitioned either.

    With ``estimate``, the hot key sample also determines the partition count, which saves a scan.
    """
    split = split_hot_keys(facts, keys, estimate)
    if is_bucketed_by(facts, keys):
        return split
    num_partitions = estimate_task_count(facts, task_size_factor, split.estimated_rows)
    return split.each(
        lambda rows: rows.repartition(num_partitions, *keys), if_large=lambda rows: rows
    )


def split_by_size(
    rows: DataFrame, keys: Sequence[str], max_group_rows: int | None = None
) -> Split:
    """Materialize ``rows`` and separate groups above ``max_group_rows`` (default: rows per task).

    Group sizes are estimated from a sample. A group near the threshold may end up in either subset,
    which changes how it is processed but not the result.
    """
    rows = materialize(rows)
    return _split(rows, keys, max_group_rows or rows_per_task(rows.sparkSession), rows)


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and count occurrences as ``copies``, combining them before the shuffle."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def repeat_rows(rows: DataFrame, count_column: str = "copies") -> DataFrame:
    """Replicate each row by its ``count_column`` value, adding a zero-based ``copy_no``.

    Very large counts are first split into chunks, which are distributed across all partitions.
    """
    spark = rows.sparkSession
    chunk_size = rows_per_task(spark)
    last_index = col(count_column) - 1
    chunk_end = least(col("_run_start") + chunk_size - 1, last_index)
    return (
        rows.where(col(count_column) > 0)
        .withColumn(
            "_run_start", explode(sequence(lit(0), last_index, lit(chunk_size)))
        )
        .repartition(get_shuffle_partitions(spark))
        .withColumn("copy_no", explode(sequence("_run_start", chunk_end)))
        .drop("_run_start", count_column)
    )


def _split(
    rows: DataFrame,
    keys: Sequence[str],
    max_group_rows: int,
    sample_source: DataFrame,
    estimate: bool = False,
) -> Split:
    sample_threshold = min(max_group_rows, SAMPLED_ROWS_PER_TASK)
    sample_counts = (
        sample_source.select(*keys)
        .sample(sample_threshold / max_group_rows, seed=0)
        .groupBy(*keys)
        .count()
    )
    is_oversized = col("count") > sample_threshold
    if estimate:
        sample_counts = materialize(sample_counts)
        oversized = sample_counts.where(is_oversized)
        estimated_rows = _estimate_rows(
            sample_counts, sample_threshold / max_group_rows
        )
    else:
        oversized = materialize(sample_counts.where(is_oversized))
        estimated_rows = None
    if oversized.isEmpty():
        return Split(rows, rows, estimated_rows=estimated_rows)
    num_groups, sampled_rows = oversized.agg(count("*"), F.sum("count")).first()
    large_keys = broadcast_if_small(oversized.select(*keys), num_groups)
    return Split(
        rows,
        join_group_values(rows, large_keys, keys, "left_anti"),
        join_group_values(rows, large_keys, keys, "left_semi"),
        large_keys,
        num_groups,
        math.ceil(sampled_rows / sample_threshold),
        estimated_rows,
    )


def _estimate_rows(sample_counts: DataFrame, fraction: float) -> int:
    """Estimate the row count from a sample, plus three standard errors to avoid oversized tasks."""
    sampled_rows = sample_counts.agg(zeroifnull(F.sum("count"))).first()[0]
    return math.ceil(
        (sampled_rows + 3 * math.sqrt(sampled_rows * (1 - fraction))) / fraction
    )
