"""Mix data sources to target weights using balanced sampling.

A document's size is its word count, or 0 for null text. Documents with a null source are treated
as a separate source. Every row is a document, even with a null or duplicate id, and is never
truncated. Empty input produces empty output. Extra columns may have any name.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from pennantry.functions.results import sums
from pennantry.llm import cube
from pennantry.llm.frames import unit_weight, prefix_sums, restore_row, row_struct
from pennantry.llm.words import split_words
from pennantry.operators.ordering import first_rows
from pennantry.operators.sizes import broadcast_if_small
from pennantry.operators.skew import join_group_values, repeat_rows
from pennantry.runtime import (
    materialize_as_table,
    rows_per_task,
    get_shuffle_partitions,
)

# Documents per flight-phase cell. The few left undecided are merged across cells for the next round.
CELL_DOCUMENTS = 2048
CELLS_MERGED = CELL_DOCUMENTS // cube.LANDING_UNITS


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    ``weights`` maps sources to weights; missing sources get 0. A sequence of weights is instead
    assigned round-robin to the sources in code point order, nulls last. A total budget of
    ``epochs`` times the corpus size is split by weight. Each source is capped at ``max_epochs``
    times its own size, and any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    epochs: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def weight(self) -> Column:
        """Return the weight expression, based on the ``source`` and ``rank`` columns."""
        if not isinstance(self.weights, Mapping):
            weight_index = (col("rank") % len(self.weights)).cast("int")
            return lit([float(weight) for weight in self.weights])[weight_index]
        map_args = [
            item
            for pair in self.weights.items()
            if pair[0] is not None
            for item in pair
        ]
        weight_map = create_map(*map(lit, map_args)).cast("map<string, double>")
        null_source_weight = when(
            col("source").isNull(), float(self.weights.get(None, 0))
        )
        return coalesce(
            try_element_at(weight_map, "source"), null_source_weight, lit(0.0)
        )


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    A source's target divided by its size is the expected number of copies of each document. The
    integer part is guaranteed. The fractional part is sampled with the cube method, so each
    source's word and document counts match their targets to within one document. The flight phase
    runs on small cells, then on progressively fewer cells of undecided documents, and the landing
    phase runs on one cell per source. The result depends only on the rows and the seed, not on
    row order or partitioning.
    """
    return _compute_copy_counts(docs, config).drop("key")


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from ``plan_mix``.

    The text is shuffled once. Rows with the same id, source and text are represented by a single
    row. A second shuffle redistributes the copies only if one row's copies would overload a task.
    """
    # Unlike the id itself, its hash is never null, so the join can reuse the window's shuffle.
    join_keys = ["id_hash", "key"]
    id_hash = xxhash64("doc_id").alias("id_hash")
    copies = col("copies")
    copy_counts = (
        _compute_copy_counts(docs, config)
        .where(copies > 0)
        .groupBy(id_hash, "key")
        .agg(*sums("copies"))
    )
    copy_counts = materialize_as_table(copy_counts)
    deduplicated = first_rows(
        docs.select(row_struct(), id_hash, _row_key()), join_keys, ["key"], 1, "version"
    )
    joined = deduplicated.join(copy_counts, join_keys)
    if copy_counts.where(copies > rows_per_task(docs.sparkSession)).isEmpty():
        return restore_row(joined.withColumn("copy", explode(sequence(lit(1), copies))))
    return restore_row(repeat_rows(joined))


def compute_source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the ``rank``, ``documents``, ``source_size`` and ``target`` of each ``source``.

    Uses water-filling. With sources sorted by when they reach their cap, the allocation per unit
    of weight rises while sources are capped and falls afterwards, so its maximum is the final level.
    """
    source_stats = doc_sizes.groupBy(
        "source", col("source").isNull().alias("unnamed")
    ).agg(count("*").alias("documents"), F.sum("size").alias("source_size"))
    size = col("source_size")
    weight = col("weight")
    ranked = prefix_sums(
        source_stats,
        ["unnamed", "source"],
        {"rank": unit_weight(), "size_before": size},
    )
    cap = size * config.max_epochs
    weighted = ranked.rows.withColumn("weight", config.weight())
    cumulative = prefix_sums(
        weighted.where(weight > 0).withColumn("full_at", cap / weight),
        ["full_at", "rank"],
        {"limit_before": cap, "weight_before": weight},
    )
    remaining_budget = config.epochs * ranked.totals["size_before"] - col(
        "limit_before"
    )
    budget_per_weight = try_divide(
        remaining_budget, cumulative.totals["weight_before"] - col("weight_before")
    )
    fill_level = cumulative.rows.agg(zeroifnull(F.max(budget_per_weight))).first()[0]
    target = least(weight * fill_level, cap).alias("target")
    return weighted.select("source", "rank", "documents", "source_size", target)


def _row_key() -> Column:
    return xxhash64("doc_id", "source", isnull("source"), "text", isnull("text")).alias(
        "key"
    )


def _compute_copy_counts(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    spark = docs.sparkSession
    size = F.size(split_words(col("text"))).cast("long").alias("size")
    doc_sizes = docs.select("doc_id", "source", size, _row_key())
    # Numbering rows in hash order randomizes them and gives duplicates distinct ids.
    numbered = prefix_sums(doc_sizes, ["key"], {"unit": unit_weight()})
    targets = compute_source_targets(numbered.rows, config)
    num_sources, max_source_docs = targets.agg(
        count("*"), zeroifnull(F.max("documents"))
    ).first()

    rate = zeroifnull(try_divide("target", "source_size"))
    cell_id = pmod(xxhash64("unit"), ceil(col("documents") / CELL_DOCUMENTS))
    pending = join_group_values(
        numbered.rows, broadcast_if_small(targets, num_sources), ["source"]
    ).withColumns(
        {"copies": floor(rate), "chance": rate - floor(rate), "cell": cell_id}
    )
    num_buckets = max(
        numbered.totals["unit"] // rows_per_task(spark), get_shuffle_partitions(spark)
    )
    is_decided = col("chance").isin(0, 1)
    decided = pending.limit(0)
    num_cells = math.ceil(max_source_docs / CELL_DOCUMENTS)
    while num_cells > 1:
        flight_result = materialize_as_table(
            _run_flight_phase(pending, num_buckets, num_cells, config.seed)
        )
        decided = decided.union(flight_result.where(is_decided))
        pending = flight_result.where(~is_decided).withColumn(
            "cell", floor(col("cell") / CELLS_MERGED)
        )
        num_cells = math.ceil(num_cells / CELLS_MERGED)
    copies = (col("copies") + col("chance").cast("long")).alias("copies")
    return decided.union(
        _run_flight_phase(pending, num_buckets, 1, config.seed)
    ).select("doc_id", "key", "source", "size", "source_size", "target", copies)


def _run_flight_phase(
    df: DataFrame, num_buckets: int, num_cells: int, seed: int
) -> DataFrame:
    """Run the flight phase on each cell, plus the landing phase if every source has only one cell."""

    def sample_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("rank", "cell", "unit")]
        )
        ranks, cell_ids, sizes = (
            bucket[name].to_numpy() for name in ("rank", "cell", "size")
        )
        probabilities = bucket["chance"].to_numpy().copy()
        cell_starts = 1 + np.flatnonzero(np.diff(ranks) | np.diff(cell_ids))
        for start, stop in pairwise([0, *cell_starts, len(bucket)]):
            rng = np.random.default_rng(
                [seed, num_cells, ranks[start], cell_ids[start]]
            )
            for phase in (cube.fly, cube.land) if num_cells == 1 else (cube.fly,):
                probabilities[start:stop] = phase(
                    probabilities[start:stop], sizes[start:stop], rng
                )
        return bucket.set_column(
            bucket.column_names.index("chance"), "chance", [probabilities]
        )

    buckets = df.groupBy(pmod(xxhash64("rank", "cell"), lit(num_buckets)))
    return buckets.applyInArrow(sample_bucket, df.schema)
