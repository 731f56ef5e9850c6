"""Prune facts by matchup at scan time, before a join shuffles them."""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, spark_partition_id

from pennantry.operators.bloom import BloomFilter
from pennantry.operators.sizes import has_small_inputs, will_broadcast
from pennantry.runtime import get_shuffle_partitions

MAX_RANGES = 64


class MatchupFilter:
    """Pre-filter facts to the given ``matchups``, allowing a few false positives.

    Id range predicates are pushed down to the scan, so Parquet can skip row groups and a database
    can use its index. They cost the same for any number of matchups and are exact when the ids form
    contiguous runs, as is typical for one week or a few leagues. A Bloom filter then removes most
    false positives caused by scattered ids, unless the downstream join is a broadcast join anyway.
    """

    def __init__(self, matchups: DataFrame):
        self._matchups = matchups

    def __call__(self, facts: DataFrame) -> DataFrame:
        if not has_small_inputs(facts):
            facts = facts.where(self._in_ranges)
        if will_broadcast(self._matchups):
            return facts
        return BloomFilter(self._matchups, "matchup_id").possible(facts)

    @cached_property
    def _in_ranges(self) -> Column:
        return in_ranges(
            col("matchup_id"), compute_covering_ranges(self._matchups, "matchup_id")
        )


def compute_covering_ranges(
    df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` ranges covering every value of ``key``, split at the widest gaps."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    current_id = col("id")
    prev_id = col("before")
    next_id = col("after")
    window = Window.partitionBy("slice").orderBy(current_id)
    lag_lead_columns = {
        "before": lag(current_id).over(window),
        "after": lead(current_id).over(window),
    }
    # Sort partition boundary rows first, since gaps between partitions must be considered too.
    candidates = (
        df.select(col(key).alias("id"))
        .dropna()
        .distinct()
        .repartitionByRange(num_partitions, current_id)
        .withColumn("slice", spark_partition_id())
        .withColumns(lag_lead_columns)
        .orderBy(
            prev_id.isNotNull() & next_id.isNotNull(),
            prev_id.cast("double") - current_id,
            current_id,
        )
        .take(2 * num_partitions + max_ranges)
    )
    partition_mins = sorted(row.id for row in candidates if row.before is None)
    partition_maxes = sorted(row.id for row in candidates if row.after is None)
    gaps = [(row.before, row.id) for row in candidates if row.before is not None]
    widest_gaps = sorted(
        [*gaps, *zip(partition_maxes, partition_mins[1:])],
        key=lambda gap: gap[0] - gap[1],
    )[: max_ranges - 1]
    split_points = sorted((end, start) for end, start in widest_gaps if start - end > 1)
    boundaries = (
        [(None, partition_mins[0]), *split_points, (partition_maxes[-1], None)]
        if candidates
        else []
    )
    return [(start, end) for (_, start), (end, _) in pairwise(boundaries)]


def in_ranges(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a binary-search predicate over ascending ranges that can be pushed down to any source."""
    if len(ranges) < 2:
        return value.between(*ranges[0]) if ranges else lit(False)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower_half = (value <= lower[-1][1]) & in_ranges(value, lower)
    return in_lower_half | ((value >= upper[0][0]) & in_ranges(value, upper))
