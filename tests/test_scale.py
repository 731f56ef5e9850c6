"""Tests for the skew-handling operators and the physical plans of queries."""

import random
import re
import statistics
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when, xxhash64

from pennantry import Season
from pennantry.catalog import QUERIES
from pennantry.operators import box_scores, ordering, skew, weeks
from pennantry.operators.bloom import BloomFilter
from pennantry.operators.components import contract_to_stars
from pennantry.operators.sizes import has_small_inputs, will_broadcast
from pennantry.runtime import (
    ROWS_PER_TASK_CONF,
    materialize,
    materialize_as_table,
    get_shared_folder,
    temporary_tables,
)
from tests.support import (
    force_large_data_plan,
    assert_matches_reference,
    to_decimal,
    get_executed_plan,
    sort_rows,
    rows,
    settings,
    team_fact,
)

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
NO_COALESCE_OR_FORCED_SKEW_JOIN_CONF = {
    COALESCE_PARTITIONS_KEY: False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (id, group, value, weight) rows; one value makes up half of the hot group."""
    rng = random.Random(3)
    groups = ["giant"] * 300 + [None] * 60 + ["pair"] * 2 + ["single"]
    values = [None, *(to_decimal(n / 4) for n in range(-8, 30)), *[to_decimal(1)] * 40]
    return [
        (row_id, group, rng.choice(values), rng.randrange(3))
        for row_id, group in enumerate(groups)
    ]


def create_dataframe(spark, data):
    columns = dict(zip(["id", "group", "value", "weight"], zip(*data)))
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("rows_per_task", [9, 100, 10_000])
def test_positions_match_brute_force_counts(spark, lopsided, rows_per_task):
    def sum_weights(group, predicate):
        return sum(
            w
            for _, g, v, w in lopsided
            if g == group and predicate((v is None, v or 0))
        )

    expected = []
    for row_id, group, value, _ in lopsided:
        sort_key = (value is None, value or 0)
        predicates = (sort_key.__gt__, sort_key.__eq__, bool)
        expected.append(
            (row_id, *(sum_weights(group, predicate) for predicate in predicates))
        )
    with force_large_data_plan(spark, rows_per_task):
        positions_df = ordering.with_positions(
            create_dataframe(spark, lopsided),
            ["group"],
            ordering.nulls_last("value"),
            {"w": col("weight")},
        )
        assert rows(positions_df, "id", "w_before", "w_tied", "w_total") == expected


def test_lag_and_lead_cross_partition_boundaries_in_hot_group(spark, lopsided):
    group_by_id = {row_id: group for row_id, group, *_ in lopsided}
    expected = [
        (
            row_id,
            *(
                n if group_by_id.get(n, "") == group else None
                for n in (row_id - 1, row_id + 1)
            ),
        )
        for row_id, group in group_by_id.items()
    ]
    with force_large_data_plan(spark, rows_per_task=9):
        result_df = ordering.with_lag_and_lead(
            create_dataframe(spark, lopsided), ["group"], ["id"], col("id")
        )
        assert rows(result_df, "id", "previous", "following") == expected


def test_hot_group_is_split_across_partitions_when_all_values_tie(spark):
    tied_df = spark.range(20_000).withColumns({"group": lit(1), "value": lit(0)})
    with force_large_data_plan(spark, rows_per_task=500), settings(
        spark, {COALESCE_PARTITIONS_KEY: False}
    ):
        positions_df = ordering.with_positions(tied_df, ["group"], ["value"])
        partition_counts = Counter(
            rows(positions_df.select(spark_partition_id(), "rows_before", "rows_tied"))
        )
    assert {key[1:] for key in partition_counts} == {(0, 20_000)}
    assert max(partition_counts.values()) < 20_000 / 3


@pytest.mark.parametrize("rows_per_task", [9, 10_000])
def test_medians(spark, lopsided, rows_per_task):
    groups = {group for _, group, _, _ in lopsided}
    values_by_group = {
        key: [v for _, g, v, _ in lopsided if g == key and v is not None]
        for key in groups
    }
    with force_large_data_plan(spark, rows_per_task):
        actual = rows(
            ordering.medians(
                create_dataframe(spark, lopsided), ["group"], "value", "median"
            )
        )
    assert actual == sort_rows(
        (key, statistics.median(values))
        for key, values in values_by_group.items()
        if values
    )


def test_piece_numbers_stay_consecutive_after_oversized_row(spark):
    sizes_df = spark.createDataFrame(
        pa.table({"id": range(6), "size": [4, 6, 1, 500, 0, 9]})
    )
    with force_large_data_plan(spark, rows_per_task=2):
        pieces_df = ordering.split_groups_by_bytes(
            sizes_df, [], ["id"], col("size"), piece_bytes=10
        )
    assert rows(pieces_df, "piece_no", "piece_count") == [
        (piece_no, 3) for piece_no in (1, 1, 2, 3, 3, 3)
    ]


@pytest.mark.parametrize("rows_per_task", [9, 10_000])
def test_concat_ordered_texts_returns_one_row_per_group_of_any_size(
    spark, lopsided, rows_per_task
):
    text_col = when(col("weight") > 0, col("value").cast("string"))
    count_conditions = {"values": text_col.isNotNull()}
    expected = []
    for key in {group for _, group, _, _ in lopsided}:
        group_values = sorted(
            v for _, g, v, w in lopsided if g == key and w and v is not None
        )
        expected.append(
            (key, ";".join(f"{value:.2f}" for value in group_values), len(group_values))
        )
    with force_large_data_plan(spark, rows_per_task):
        concatenated_df = ordering.concat_ordered_texts(
            create_dataframe(spark, lopsided),
            ["group"],
            ["value"],
            {"all": text_col},
            ";",
            count_conditions,
        )
        assert rows(concatenated_df) == sort_rows(expected)


def test_hot_matchup_is_split_without_aqe_skew_join(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("matchup_id")
    facts_df = spark.range(0, 12_000, numPartitions=8).select(
        skewed_key, col("id").alias("team_id")
    )
    counts_df = facts_df.groupBy(*facts_df.columns).count()
    schedule_df = spark.range(12_000).toDF("matchup_id")
    with force_large_data_plan(spark, 500), settings(
        spark, NO_COALESCE_OR_FORCED_SKEW_JOIN_CONF
    ):
        joined_df = weeks.with_matchup(counts_df, facts_df, schedule_df)
        partition_counts = Counter(rows(joined_df.select(spark_partition_id())))
    assert partition_counts.total() == 12_000 and max(partition_counts.values()) < 2000


def test_heavily_restated_team_week_is_numbered_across_partitions(spark, tables):
    restated_facts = [team_fact(1, 1, 1, points) for points in range(6000)]
    source = tables(
        team=[(1, "One")], matchup=[(1, 1, 1, 1, 2)], team_facts=restated_facts
    )
    with settings(
        spark, {ROWS_PER_TASK_CONF: 200, **NO_COALESCE_OR_FORCED_SKEW_JOIN_CONF}
    ):
        runs_df = box_scores.build_daily_score_runs(Season.open(spark, source))
        actual = rows(runs_df.select("first_day", "points", spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (points + 1, points) for points in range(6000)
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 2000


def test_other_weeks_are_filtered_before_first_shuffle(spark, messy):
    with force_large_data_plan(spark, 10_000):
        plan = get_executed_plan(QUERIES["top_performers"](spark, messy))
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[[^\]]*lineup_slot_id", plan).start()
    ]
    assert "_bloom_word" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("buckets", [None, 3])
def test_snapshot_scan_prunes_partitions_to_current_week(spark, messy, output, buckets):
    QUERIES["source_snapshot"](spark, messy, output, buckets=buckets)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        performers_df = QUERIES["top_performers"](spark, output)
        scan = re.search(
            r"FileScan parquet \S*lineup_slot_id.*", get_executed_plan(performers_df)
        ).group()
    partition_filters = re.search(r"PartitionFilters: (.*), PushedFilters", scan).group(
        1
    )
    assert re.search(r"stored_age#\d+ = 0", partition_filters) and re.search(
        r"grain#\d+ = daily", partition_filters
    )
    assert_matches_reference(performers_df, messy, "top_performers")
    earlier_week_results = (
        rows(QUERIES["team_scoring"](spark, source, week=2))
        for source in (output, messy)
    )
    assert next(earlier_week_results) == next(earlier_week_results) != []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 30_000, 3).union(spark.sql("SELECT NULL"))
    probes_df = spark.range(30_000).union(spark.sql("SELECT NULL"))
    bloom = BloomFilter(keys_df, "id")
    assert keys_df.subtract(bloom.possible(probes_df)).isEmpty()
    assert 19_900 < bloom.impossible(probes_df).count() <= 20_000


def test_path_graph_contracts_to_star(spark):
    path_nodes = random.Random(1).sample(range(10, 40), 30)
    edges = [
        sorted(edge, reverse=True)
        for edge in [*zip(path_nodes, path_nodes[1:]), (2, 1), (1, 2)]
    ]
    with force_large_data_plan(spark, rows_per_task=5):
        stars_df = contract_to_stars(
            spark.createDataFrame(edges, "node long, neighbour long")
        )
        assert rows(stars_df) == [(2, 1), *((node, 10) for node in range(11, 40))]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = spark.sql(
        "VALUES ('none', 0L), ('one', 1L), ('flood', 1005L) AS t(name, copies)"
    )
    with force_large_data_plan(spark, rows_per_task=100):
        actual = rows(skew.repeat_rows(counts_df).select("*", spark_partition_id()))
    assert [row[:2] for row in actual] == [
        *(("flood", n) for n in range(1005)),
        ("one", 0),
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 400


def test_join_group_values_uses_skew_join_for_hot_key(spark):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).alias("league")
    members_df = spark.range(0, 100_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("x")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with force_large_data_plan(spark, rows_per_task=100), settings(
        spark, skew_join_conf
    ):
        joined_df = skew.join_group_values(
            members_df, members_df.groupBy("league").count(), ["league"]
        )
        plan = get_executed_plan(
            joined_df.groupBy("league").agg(F.max(col("x") % col("count")))
        )
    assert "skew=true" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_lookup_keeps_hot_keys_distributed(spark, how):
    id_col = col("id")
    skewed_key = when(id_col % 3 == 0, 0).when(id_col % 3 == 1, -1).otherwise(id_col)
    facts_df = spark.range(0, 12_000, numPartitions=12).select(
        nullif(skewed_key, lit(2)).alias("key")
    )
    lookup_df = spark.range(6000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    with force_large_data_plan(spark, 500), settings(
        spark, {COALESCE_PARTITIONS_KEY: False}
    ):
        actual = rows(
            skew.skew_join_lookup(facts_df, lookup_df, ["key"], how).select(
                "*", spark_partition_id()
            )
        )
    assert [row[:-1] for row in actual] == rows(facts_df.join(lookup_df, "key", how))
    assert max(Counter(row[-1] for row in actual).values()) < 1000


def test_size_checks_respect_spark_conf(spark, messy):
    season = Season.open(spark, messy)
    materialized_df = materialize(
        season.team_facts.join(season.schedule.drop("league_id"), "matchup_id")
    )
    assert has_small_inputs(materialized_df) and will_broadcast(season.schedule)
    with force_large_data_plan(spark, rows_per_task=100):
        assert not has_small_inputs(materialized_df) and not will_broadcast(
            season.schedule
        )


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "pennantry-") in get_shared_folder(
        spark
    )


def test_context_manager_removes_only_its_own_temporary_tables(spark):
    def check_tables_exist():
        files = (
            Path(table.inputFiles()[0].removeprefix("file://")) for table in tables
        )
        return [file.exists() for file in files]

    tables = [materialize_as_table(spark.range(1))]
    with temporary_tables(spark):
        with temporary_tables(spark):
            tables += [
                materialize_as_table(tables[0], lasting) for lasting in (False, True)
            ]
        assert check_tables_exist() == [True, False, True]
        tables.append(materialize_as_table(tables[2], lasting=True))
    assert check_tables_exist() == [True, False, False, True]


def test_cluster_never_falls_back_to_local_folder():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "name", ["top_performers", "worst_performers", "season_player_leaders"]
)
def test_top_n_queries_limit_before_shuffle_and_prune_scans(spark, messy, name):
    with force_large_data_plan(spark, 10_000), settings(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ):
        plan = get_executed_plan(QUERIES[name](spark, messy))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "EqualTo(agg_type,daily)" in plan
    assert not re.search("loaded_at|NestedLoop|Cartesian|Python|SinglePartition", plan)
    assert all(
        "_bloom_word" in join for join in re.findall("BroadcastHashJoin.*", plan)
    )
