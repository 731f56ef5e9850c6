"""Tests for scan pruning in weekly reports and partitioning of JDBC reads."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pennantry import Database, Season
from pennantry.operators import bloom, weeks
from pennantry.operators.pruning import compute_covering_ranges, in_ranges
from pennantry.plans import report, upkeep
from pennantry.sources.schemas import PLAYER_FACTS, TEAM_FACTS
from tests.support import (
    force_large_data_plan,
    assert_matches_reference,
    timestamp_at,
    get_executed_plan,
    player_fact,
    rows,
    settings,
    team_fact,
)

LONG_PLAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": 2000}


def test_snapshot_resolves_current_weeks_without_scanning_facts(spark, messy, output):
    upkeep.source_snapshot(spark, messy, output)
    assert_matches_reference(report.current_week(spark, output), messy, "current_week")
    for query in (report.current_week, report.matchups, report.top_performers):
        assert not any(TEAM_FACTS in file for file in query(spark, output).inputFiles())
    with settings(spark, LONG_PLAN_METADATA_CONF):
        plan = get_executed_plan(report.team_scoring(spark, output))
    scans = re.findall(r"FileScan parquet \S*points.*", plan)
    assert len(scans) == 2 and all(
        re.search(r"stored_age#\d+ = 0", scan) for scan in scans
    )

    def collect_variant_weeks(source):
        season = Season.open(spark, source)
        early = season.with_tables(
            **{TEAM_FACTS: season.team_facts.where("scoring_period_id < 9")}
        )
        variants = (
            season.with_rules(complete_week_days=3),
            season.for_leagues([2]),
            early,
        )
        return [rows(report.current_week(spark, variant)) for variant in variants]

    assert collect_variant_weeks(output) == collect_variant_weeks(messy)


@pytest.mark.parametrize("most", [1, 3, 1000])
def test_covering_ranges_split_at_largest_gaps(spark, most):
    ids = sorted(
        [-(2**63), *random.Random(0).sample(range(10**9), 200), *range(50), 2**63 - 1]
    )
    ids_df = spark.createDataFrame(
        [(value,) for value in [*ids, *ids[:9], None]], "id long"
    )
    ranges = compute_covering_ranges(ids_df, "id", most)
    gaps = sorted(
        (next_id - prev_id - 1 for prev_id, next_id in zip(ids, ids[1:])), reverse=True
    )
    assert len(ranges) <= most
    assert sum(upper - lower + 1 for lower, upper in ranges) == 2**64 - sum(
        gaps[: most - 1]
    )
    assert ids_df.where(in_ranges(col("id"), ranges)).distinct().count() == len(ids)
    assert compute_covering_ranges(ids_df.limit(0), "id") == []


def test_predicate_pushdown_prunes_other_weeks_when_bloom_filter_is_saturated(
    spark, tables, monkeypatch
):
    matchups = [(n, n // 500, n // 50 % 10, 1, 2) for n in range(10_000)]
    source = tables(
        matchup=matchups, team_facts=[team_fact(n, 1, 1, 0) for n in range(10_000)]
    )
    monkeypatch.setattr(bloom, "WORDS", 1)
    with force_large_data_plan(spark, rows_per_task=100), settings(
        spark, LONG_PLAN_METADATA_CONF
    ):
        season = Season.open(spark, source, week=3)
        week = weeks.restrict_to_current_week(season)
        saturated_filter = bloom.BloomFilter(week.schedule, "matchup_id")
        assert saturated_filter.possible(season.team_facts).count() == 10_000
        assert rows(week.team_facts, "matchup_id") == [
            row[:1] for row in matchups if row[2] == 3
        ]
        plan = get_executed_plan(week.team_facts)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(matchup_id", plan)


def test_jdbc_partitions_are_balanced_for_skewed_tables(spark, tables):
    rng = random.Random(0)
    hot_key_rows = [
        player_fact(7, rng.choice([1, 1, 1, 2]), n % 40, n // 40, 0, 1)
        for n in range(1000)
    ]
    sparse_rows = [
        player_fact(n if n % 50 else 10**15 + n, 1, 1, None, 0, 1) for n in range(2000)
    ]
    # Synthetic addresses. A third have a null timestamp, and a third share one import timestamp.
    times = [None, timestamp_at(days=3, microseconds=1)] * 100 + [
        timestamp_at(minutes=n**3) for n in range(100)
    ]
    email_rows = [
        (f"{n}@example.com", 1, 0, time, timestamp_at(hours=n))
        for n, time in enumerate(times)
    ]
    season = Season.open(
        spark, tables(player_facts=hot_key_rows + sparse_rows, email_list=email_rows)
    )
    url = "jdbc:derby:memory:lopsided;create=true"
    for table in (PLAYER_FACTS, "email_list", "team"):
        source_df = season.table(table)
        source_df.toDF(*map(str.upper, source_df.columns)).write.jdbc(url, table)
        jdbc_df = Database(url, connections=8).read(spark, table)
        actual = rows(jdbc_df.select("*", spark_partition_id()))
        assert [row[:-1] for row in actual] == rows(source_df)
        assert all(
            size <= 1.5 * len(actual) / 8
            for size in Counter(r[-1] for r in actual).values()
        )
