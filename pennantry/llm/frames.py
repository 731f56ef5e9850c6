"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from pennantry.operators.bloom import BloomFilter
from pennantry.operators.sizes import will_broadcast
from pennantry.operators.skew import join_group_values, skew_join_lookup
from pennantry.runtime import materialize_as_table


class PrefixSums(NamedTuple):
    rows: DataFrame
    totals: dict[str, int | float]


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def restore_row(rows: DataFrame, *added: str) -> DataFrame:
    """Unpack ``row_struct`` and append the ``added`` columns, replacing any with the same name."""
    passthrough_columns = _other_columns(rows.schema["row"].dataType.names, added)
    return rows.select(*(f"row.{name}" for name in passthrough_columns), *added)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same name.

    Uses a generator expression so that a downstream filter can't make Spark evaluate them twice.
    """
    fields = inline_outer(array(struct))
    return rows.select(
        *_other_columns(rows.columns, rows.select(fields).columns), fields
    )


def prefix_sums(
    rows: DataFrame, order_by: Sequence[str], weights: Mapping[str, Column]
) -> PrefixSums:
    """Add an exclusive prefix sum column for each entry in ``weights``, named after its key.

    Ties are ordered arbitrarily. Rows are range-partitioned and sorted, each task sums within its
    partition, and the partition totals (one row each) give the offsets to add. Tied rows can be
    split across partitions, so repeated sort keys don't cause skew.
    """
    # The generated IDs are nondeterministic, so materialize them before using them as a shuffle key.
    with_ids = materialize_as_table(
        rows.withColumns({"_tie": monotonically_increasing_id(), **weights})
    )
    row_weights = {f"_own_{name}": col(name) for name in weights}
    ordered = (
        with_ids.repartitionByRange(*order_by, "_tie")
        .sortWithinPartitions(*order_by, "_tie")
        .withColumns({"_slice": lit(0).cast("long"), **row_weights})
        .drop("_tie")
    )
    names = list(weights)

    def sum_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(names, 0)
        for batch in batches:
            columns = dict(zip(batch.column_names, batch.columns))
            columns["_slice"] = np.full(len(batch), TaskContext.get().partitionId())
            for name in names:
                sums = np.cumsum(
                    np.insert(batch[name].to_numpy(), 0, running_totals[name])
                )
                columns[name], running_totals[name] = sums[:-1], sums[-1]
            yield pa.record_batch(columns, batch.schema)

    local_sums = materialize_as_table(
        ordered.mapInArrow(sum_within_partition, ordered.schema)
    )
    subtotals = local_sums.groupBy("_slice").agg(
        *(F.sum(f"_own_{name}").alias(name) for name in names)
    )
    subtotals = subtotals.toArrow().sort_by("_slice")
    sums = {
        name: np.cumsum(np.insert(subtotals[name].to_numpy(), 0, 0)) for name in names
    }
    offsets = {
        "_slice": subtotals["_slice"],
        **{f"_base_{name}": sums[name][:-1] for name in names},
    }
    with_offsets = local_sums.join(
        broadcast(rows.sparkSession.createDataFrame(pa.table(offsets))), "_slice"
    )
    global_sums = ((col(name) + col(f"_base_{name}")).alias(name) for name in names)
    totals = {name: sums[name][-1].item() for name in names}
    return PrefixSums(with_offsets.select(*rows.columns, *global_sums), totals)


def unit_weight() -> Column:
    """Return a constant weight of 1, whose prefix sums are zero-based row numbers."""
    return lit(1).cast("long")


def anti_join_keys(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against the distinct ``excluded_keys``, whose first column must be a long.

    If there are too many keys to broadcast, only the rows that match a Bloom filter are shuffled.
    """
    join_keys = excluded_keys.columns
    if will_broadcast(excluded_keys):
        return rows.join(excluded_keys, join_keys, "left_anti")
    bloom_filter = BloomFilter(excluded_keys, join_keys[0])
    false_positives = skew_join_lookup(
        bloom_filter.possible(rows), excluded_keys, join_keys, "left_anti"
    )
    return false_positives.unionByName(bloom_filter.impossible(rows))


def visit_tiles(
    hosts: DataFrame,
    visitors: DataFrame,
    party_weight: int,
    meet: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``hosts`` (build side) and ``visitors`` (probe side) by ``tile`` and apply ``meet``.

    Probe rows are salted by a hash of ``number`` into buckets whose total ``weight`` is about
    ``party_weight``, and build rows are replicated to each bucket. Tiles with no probe rows are
    skipped.
    """
    num_buckets = ceil(F.sum("weight") / party_weight).alias("parties")
    bucket_counts = materialize_as_table(visitors.groupBy("tile").agg(num_buckets))
    num_groups = bucket_counts.agg(F.sum("parties")).first()[0]
    if not num_groups:
        return hosts.sparkSession.createDataFrame([], schema).limit(0)

    def group_with_salt(rows: DataFrame, salt: Column) -> GroupedData:
        rows = (
            join_group_values(rows, bucket_counts, ["tile"])
            .withColumn("party", salt)
            .drop("parties")
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        rows = rows.toDF(*rows.columns)
        # Use more partitions than groups so that few groups run sequentially in the same task.
        return rows.repartition(3 * num_groups, "tile", "party").groupBy(
            "tile", "party"
        )

    all_salts = explode(sequence(lit(0), col("parties") - 1))
    row_salt = pmod(xxhash64("number"), "parties")
    cogrouped = group_with_salt(hosts, all_salts).cogroup(
        group_with_salt(visitors, row_salt)
    )
    return cogrouped.applyInArrow(meet, schema)


def _other_columns(columns: Sequence[str], added: Sequence[str]) -> list[str]:
    return [quote_identifier(name) for name in columns if name.lower() not in added]
