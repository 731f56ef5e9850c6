"""Tests for shuffle volume and per-task row counts in expensive jobs."""

import json
from contextlib import contextmanager
from itertools import product
from typing import NamedTuple

import pytest
from pyspark.sql.functions import col, when

from pennantry import Season
from pennantry.catalog import QUERIES, get_reference_sql
from pennantry.keys import PLAYER_DAY_KEY
from pennantry.operators import luck
from pennantry.operators.repeats import split_duplicate_candidates
from pennantry.operators.sizes import has_small_inputs
from pennantry.operators.skew import repartition_by_keys
from pennantry.plans.upkeep.compaction import get_latest_player_facts
from pennantry.runtime import materialize_as_table
from pennantry.sources.schemas import PLAYER_FACTS, TEAM_FACTS
from tests.support import (
    force_large_data_plan,
    assert_matches_reference,
    timestamp_at,
    correction,
    build_game_tables,
    player_fact,
    rows,
    settings,
    team_fact,
    write_parquet_file,
    write_tables,
)

ROWS_PER_TASK = 300
MATCHUPS = range(100)
DAYS = range(1, 8)
PLAYERS = range(8)
MATCHUP_TEAMS = [
    (matchup, matchup // 2 * 2 + side) for matchup in MATCHUPS for side in (0, 1)
]
FACT_COUNT = len(MATCHUP_TEAMS) * len(DAYS) * len(PLAYERS)


class Task(NamedTuple):
    """Record counts for one Spark task: shuffle read, shuffle write, output and input."""

    received: int
    sent: int
    stored: int
    scanned: int


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a synthetic season of two-team leagues, with daily files and a few edge-case rows."""
    folder = tmp_path_factory.mktemp("daily_loads")
    for day in DAYS:
        player_facts = [
            player_fact(
                m,
                team,
                n,
                day,
                slot,
                (team + n * day) % 9,
                m // 2,
                loaded=timestamp_at(days=day),
            )
            for (m, team), n in product(MATCHUP_TEAMS, PLAYERS)
            for slot in [(0, 1, 13, 16)[(n + day) % 4]]
        ]
        team_facts = [
            team_fact(m, team, day, (team + 3) * day % 11, m // 2)
            for m, team in MATCHUP_TEAMS
        ]
        for table, facts in ((PLAYER_FACTS, player_facts), (TEAM_FACTS, team_facts)):
            write_parquet_file(
                folder / f"{table}.parquet" / f"day-{day}.parquet", table, facts
            )
    return write_tables(
        folder,
        team=sorted({(team, f"Team {team}") for _, team in MATCHUP_TEAMS}),
        player=[(player_id, "Player", str(player_id)) for player_id in PLAYERS],
        matchup=[
            (m, m // 2, m % 2 + 1, home, home + 1) for m, home in MATCHUP_TEAMS[::2]
        ],
        team_facts=[
            *(
                team_fact(m, team, None, team % 7, m // 2, "weekly")
                for m, team in MATCHUP_TEAMS
            ),
            *(team_fact(matchup, 0, 1, 5, league=77) for matchup in (0, 999)),
        ],
        player_facts=[
            *(
                player_fact(0, 0, 1, 1, 0, n, 0, loaded=timestamp_at(days=n))
                for n in (67, 70)
            ),
            *[player_fact(0, 0, 2, None, 0, 4, 0)] * 2,
            *(
                player_fact(m, 1, 3, 2, 0, None, 77, loaded=timestamp_at(days=9))
                for m in (0, 999)
            ),
        ],
        email_list=[("fan@example.com", 1, 0, None, None)],
        score_correction=[
            correction(m, m, team, 1, 3, 0, 40, issued=timestamp_at(days=5))
            for m, team in MATCHUP_TEAMS[::2]
        ],
    )


@contextmanager
def event_log(spark, folder):
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield folder / "events"
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()


def parse_task_metrics(log_path) -> list[Task]:
    events = map(json.loads, log_path.read_text().splitlines())
    return [
        Task(
            metrics["Shuffle Read Metrics"]["Total Records Read"],
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            metrics["Output Metrics"]["Records Written"],
            metrics["Input Metrics"]["Records Read"],
        )
        for event in events
        if (metrics := event.get("Task Metrics"))
    ]


@pytest.fixture
def tasks_of(spark, source, tmp_path):
    """Provide a helper to run a query's large-data plan, verify its result and return task metrics."""

    def run_query(name: str, **options) -> list[Task]:
        expected = (
            None
            if get_reference_sql(name)
            else rows(QUERIES[name](spark, source, **options))
        )
        with force_large_data_plan(spark, ROWS_PER_TASK), event_log(
            spark, tmp_path
        ) as log_path:
            result_df = QUERIES[name](spark, source, **options)
            if expected is None:
                assert_matches_reference(result_df, source, name)
            else:
                assert rows(result_df) == expected != []
        return parse_task_metrics(log_path)

    return run_query


def test_quarantine_does_not_shuffle_valid_facts(tasks_of):
    assert sum(task.sent for task in tasks_of("fact_quarantine")) < FACT_COUNT


def test_history_writes_unchanged_days_without_shuffle(tasks_of):
    tasks = tasks_of("player_fact_history")
    assert sum(task.stored for task in tasks if task.received) < FACT_COUNT / 10


def test_history_avoids_extra_scan_for_row_count(tasks_of):
    assert (
        sum(task.scanned for task in tasks_of("player_fact_history"))
        < 5.75 * FACT_COUNT
    )


def test_reused_duplicate_filter_is_built_once(spark, source, tmp_path):
    with force_large_data_plan(spark, ROWS_PER_TASK):
        facts_df = Season.open(spark, source).player_facts
        split_dfs = split_duplicate_candidates(facts_df, PLAYER_DAY_KEY, reused=True)
        with event_log(spark, tmp_path) as log_path:
            row_count = sum(len(rows(df)) for df in split_dfs)
    assert row_count == facts_df.count()
    assert not any(task.sent for task in parse_task_metrics(log_path))


def test_single_sample_detects_hot_keys_and_sets_partition_count(spark):
    key = when(col("id") % 5 > 0, col("id")).alias("key")
    facts_df = materialize_as_table(spark.range(100_000).select(key))
    with force_large_data_plan(spark, rows_per_task=1000):
        repartitioned = repartition_by_keys(facts_df, ["key"], estimate=True)
        assert rows(repartitioned.large_keys) == [(None,)]
        assert 100_000 <= repartitioned.estimated_rows < 105_000
        assert repartitioned.small.rdd.getNumPartitions() >= 100


def test_merge_shuffles_only_corrected_days(tasks_of):
    assert (
        sum(task.sent for task in tasks_of("score_corrections_merge")) < FACT_COUNT / 2
    )


def test_imputation_does_not_shuffle_full_rows(tasks_of):
    tasks = tasks_of("missing_points_fill")
    assert sum(task.stored for task in tasks if task.received) < FACT_COUNT / 10


def test_imputation_does_not_materialize_intermediate_fact_copies(tasks_of):
    tasks = tasks_of("missing_points_fill")
    assert sum(task.stored for task in tasks) < 1.5 * FACT_COUNT
    assert sum(task.scanned for task in tasks) < 12 * FACT_COUNT


def test_imputation_avoids_extra_scan_for_null_points(spark, tables, tmp_path):
    # The null-points row is in the same file as all other facts, so Parquet can't skip any data.
    facts = [
        player_fact(m, 1, n, day, 0, n)
        for m, n, day in product(MATCHUPS, PLAYERS, DAYS)
    ]
    source = tables(
        matchup=[(m, 1, 1, 1, 2) for m in MATCHUPS],
        player_facts=[*facts, facts[0], player_fact(0, 2, 3, 1, 0, None)],
    )
    with force_large_data_plan(spark, rows_per_task=50), event_log(
        spark, tmp_path
    ) as log_path:
        assert not has_small_inputs(Season.open(spark, source).player_facts)
        assert rows(QUERIES["missing_points_fill"](spark, source), "estimate") == [(3,)]
    assert sum(task.scanned for task in parse_task_metrics(log_path)) < 8 * len(facts)


def test_reading_marked_facts_skips_unmarked_rows(spark, source, tmp_path):
    with force_large_data_plan(spark, ROWS_PER_TASK):
        latest_df = get_latest_player_facts(
            Season.open(spark, source), mark=col("points").isNull()
        )
        with event_log(spark, tmp_path) as log_path:
            assert rows(latest_df.where("is_marked"), "matchup_id", "versions") == [
                (0, 2),
                (999, 1),
            ]
    assert sum(task.scanned for task in parse_task_metrics(log_path)) < FACT_COUNT / 10


def test_compaction_shuffles_full_rows_only_for_duplicates(tasks_of):
    tasks = tasks_of("player_facts_compaction")
    assert sum(task.stored for task in tasks if task.received) < FACT_COUNT / 10


def test_alerts_shuffle_only_facts_for_corrected_days(tasks_of):
    assert (
        sum(task.sent for task in tasks_of("stream_correction_alerts")) < FACT_COUNT / 2
    )


def test_game_flips_shuffle_only_corrected_days(tasks_of):
    assert sum(task.sent for task in tasks_of("corrected_game_flips")) < FACT_COUNT / 2


def test_stream_top_performers_shuffle_read_per_task_is_bounded(tasks_of):
    assert (
        max(task.received for task in tasks_of("stream_top_performers"))
        < 3 * ROWS_PER_TASK
    )


def test_rolling_form_shuffle_read_per_task_is_bounded(tasks_of):
    assert (
        max(task.received for task in tasks_of("team_rolling_form")) < 3 * ROWS_PER_TASK
    )


def test_incremental_load_shuffles_only_days_it_may_update(tasks_of):
    tasks = tasks_of(
        "facts_incremental_load",
        cut_off=[timestamp_at(days=67), timestamp_at(days=68), None],
    )
    assert sum(task.sent for task in tasks) < FACT_COUNT


def test_incremental_load_skips_stored_facts_before_overlap_window(spark, tasks_of):
    timestamp_type_conf = "spark.sql.parquet.outputTimestampType"
    with settings(spark, {timestamp_type_conf: "INT96"}):
        original_conf = spark.conf.getAll
        tasks = tasks_of(
            "facts_incremental_load",
            cut_off=[timestamp_at(days=67), timestamp_at(days=68), None],
        )
        assert spark.conf.getAll == original_conf
    assert sum(task.scanned for task in tasks) < 5 * FACT_COUNT


def test_corrected_standings_shuffle_only_corrected_days(tasks_of):
    assert sum(task.sent for task in tasks_of("corrected_luck_standings")) < FACT_COUNT


def test_score_pairing_and_ranking_share_one_shuffle(spark, tables, tmp_path):
    games = [
        (home // 20, week, home, home * week % 13, home + 1, (home + week) % 13)
        for home, week in product(range(0, 400, 2), range(1, 11))
    ]
    scores_df = materialize_as_table(
        luck.get_weekly_scores(Season.open(spark, tables(**build_game_tables(*games))))
    )
    expected = rows(luck.compute_outcomes(scores_df))
    with force_large_data_plan(spark, ROWS_PER_TASK), event_log(
        spark, tmp_path
    ) as log_path:
        assert rows(luck.compute_outcomes(scores_df)) == expected
    tasks = parse_task_metrics(log_path)
    assert len(expected) == 2 * len(games)
    assert sum(task.sent for task in tasks) < 1.5 * len(expected)
    assert max(task.received for task in tasks) < 3 * ROWS_PER_TASK


def test_snapshot_write_parallelism_scales_with_input_size(tasks_of):
    tasks = tasks_of("source_snapshot")
    assert max(task.received for task in tasks if task.stored) < FACT_COUNT / 4


def test_comebacks_shuffle_read_per_task_is_bounded(tasks_of):
    assert (
        max(task.received for task in tasks_of("matchup_comebacks")) < 3 * ROWS_PER_TASK
    )


def test_stream_live_scores_shuffle_read_per_task_is_bounded(tasks_of):
    assert (
        max(task.received for task in tasks_of("stream_live_scores"))
        < 3 * ROWS_PER_TASK
    )


def test_bench_losses_shuffle_facts_once(tasks_of):
    assert sum(task.sent for task in tasks_of("bench_losses")) < 1.5 * FACT_COUNT


def test_best_lineups_shuffle_facts_once(tasks_of):
    assert sum(task.sent for task in tasks_of("best_lineup_points")) < 1.5 * FACT_COUNT


def test_lineup_scan_parallelism_scales_with_input_size(spark, tasks_of):
    min_partitions_conf = "spark.sql.files.minPartitionNum"
    with settings(
        spark, {min_partitions_conf: 1, "spark.sql.files.openCostInBytes": 0}
    ):
        assert (
            max(task.sent for task in tasks_of("best_lineup_points")) < FACT_COUNT / 4
        )
        assert spark.conf.get(min_partitions_conf) == "1"


def test_daily_lineup_points_are_aggregated_map_side(spark, tasks_of):
    original_conf = spark.conf.getAll
    tasks = tasks_of("best_lineup_points")
    assert sum(task.sent for task in tasks if task.received) < len(MATCHUP_TEAMS) * len(
        DAYS
    )
    assert spark.conf.getAll == original_conf


def test_long_matchup_lineup_points_are_summed_across_tasks(spark, tables):
    days = range(-70, 200, 10)
    facts = [
        player_fact(1, 1, n, day, slot, n)
        for day in days
        for n, slot in ((1, 0), (2, 16))
    ]
    source = tables(player_facts=[*facts, player_fact(2, 2, 2, 1, 0, 5)])
    with force_large_data_plan(spark, rows_per_task=20):
        best_lineup_df = QUERIES["best_lineup_points"](spark, source)
        assert rows(best_lineup_df) == [(1, 1, 27, 27.0, 54.0), (2, 2, 1, 5.0, 5.0)]


def test_lineup_uses_latest_version_of_hot_key(spark, tables):
    versions = [
        player_fact(1, 1, 1, 1, 0, n, loaded=timestamp_at(minutes=n))
        for n in range(100)
    ]
    other_facts = [player_fact(1, 1, 2, 1, 16, 150), player_fact(1, 1, 2, 2, 0, 1)]
    with force_large_data_plan(spark, rows_per_task=20):
        best_lineup_df = QUERIES["best_lineup_points"](
            spark, tables(player_facts=versions + other_facts)
        )
        assert rows(best_lineup_df) == [(1, 1, 2, 100.0, 151.0)]


def test_skewed_facts_across_days_are_deduplicated_before_lineup_selection(
    spark, tables, tmp_path
):
    versions = product(range(1, 21), range(100))
    skewed_facts = [
        player_fact(1, 1, 1, day, 0, n, loaded=timestamp_at(days=day, minutes=n))
        for day, n in versions
    ]
    with force_large_data_plan(spark, ROWS_PER_TASK), event_log(
        spark, tmp_path
    ) as log_path:
        best_lineup_df = QUERIES["best_lineup_points"](
            spark, tables(player_facts=skewed_facts)
        )
        assert rows(best_lineup_df) == [(1, 1, 20, 1980.0, 1980.0)]
    assert max(task.received for task in parse_task_metrics(log_path)) < ROWS_PER_TASK


def test_pickup_value_shuffle_read_per_task_is_bounded(tasks_of):
    assert max(task.received for task in tasks_of("pickup_value")) < 3 * ROWS_PER_TASK


def test_value_over_median_shuffle_read_per_task_is_bounded(tasks_of):
    assert (
        max(task.received for task in tasks_of("player_value_over_median"))
        < 3 * ROWS_PER_TASK
    )


def test_roster_stints_shuffle_read_per_task_is_bounded(tasks_of):
    assert max(task.received for task in tasks_of("roster_stints")) < 3 * ROWS_PER_TASK
