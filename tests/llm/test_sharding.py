"""Test shard assignment against a brute-force search of all contiguous partitions."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from pennantry.llm.frames import unit_weight, prefix_sums
from pennantry.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import sort_rows, rows, settings


def brute_force_min_capacity(sizes, num_shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        stops = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:stop]), min_capacity(stop, remaining_shards - 1))
            for stop in stops
        )

    return min_capacity(0, num_shards)


@pytest.mark.parametrize(
    "sizes, shards",
    [
        ([int(random.Random(seed).paretovariate(1.5) * 50) for seed in range(200)], 5),
        ([1] * 30 + [500] + [1] * 30, 4),
        ([0, 0, 3, 0, 3, 0, 0, 3, 0] * 5, 3),
        ([7] * 16, 8),
        ([4, 9], 8),
        ([4, 9], 1),
    ],
)
def test_assign_shards_minimizes_max_shard_size(spark, sizes, shards):
    groups_df = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long")
    assignments = rows(assign_shards(groups_df, shards, col("size"), col("doc_id")))
    shard_sizes = Counter()
    for _, size, shard, _ in assignments:
        shard_sizes[shard] += size
    assert max(shard_sizes.values()) == brute_force_min_capacity(sizes, shards)
    assert set(shard_sizes) <= set(range(shards))
    assert [row[2:] for row in assignments] == sorted(row[2:] for row in assignments)


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(spark, output):
    data = make_edge_case_rows() + [
        (doc_id, f"text {doc_id % 7}" * 9000) for doc_id in range(10, 40)
    ]
    write_shards(with_clashing_columns(make_documents_df(spark, data)), 4, output)
    stored_df = spark.read.parquet(output)
    assert rows(stored_df, "doc_id", "text") == sort_rows(row[:2] for row in data)
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for shard, slot, text in rows(stored_df, "shard", "slot", "text"):
        shards_by_text[text].add(shard)
        slots_by_shard[shard].append(slot)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert len(slots_by_shard) == 4 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_prefix_sums_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(20_000).select(lit("same").alias("key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df, totals = prefix_sums(skewed_df, ["key"], {"number": unit_weight()})
    assert totals == {"number": 20_000}
    assert rows(numbered_df, "number") == [(number,) for number in range(20_000)]
    assert len(numbered_df.inputFiles()) == 8


def test_empty_input(spark):
    assert rows(assign_shards(make_documents_df(spark, []), 8)) == []
