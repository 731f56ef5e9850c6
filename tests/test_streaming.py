"""Streaming results match the batch reference despite incremental, out-of-order input and a crash."""

import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pennantry import streaming
from pennantry.keys import LEAGUE_WEEK_KEY
from pennantry.sources.keyed_table import KeyedTable
from pennantry.sources.releases import ReleaseStore
from pennantry.sources.schemas import TEAM_FACTS
from pennantry.streaming.feed import StreamingJob, read_matching_rows
from tests.messy_season import generate_messy_tables
from tests.support import (
    TABLE_ALIASES,
    assert_matches_reference,
    timestamp_at,
    correction,
    get_executed_plan,
    player_fact,
    rows,
    stop_after_write,
    team_fact,
    write_parquet_file,
)

# Maps each job to the last table it writes, after committing the micro-batch to its ledger.
FINAL_TABLE_BY_STREAM = {
    "stream_complete_weeks": "notices",
    "stream_correction_alerts": "alerts",
    "stream_live_scores": "scoreboard",
    "stream_load_sessions": "sessions",
    "stream_luck_standings": "standings",
    "stream_top_performers": "top_performers",
}
STREAMED_TABLES = ["team_facts", "player_facts", "score_correction"]


def write_source_batch(source: str, **records_by_table) -> None:
    for name, records in records_by_table.items():
        table = TABLE_ALIASES.get(name, name)
        folder = Path(source, f"{table}.parquet")
        write_parquet_file(
            folder / f"part-{len(list(folder.iterdir()))}.parquet", table, records
        )


@pytest.mark.parametrize("name", FINAL_TABLE_BY_STREAM)
def test_stream_matches_reference_after_crash_recovery(
    spark, tables, output, monkeypatch, name
):
    job = getattr(streaming, name)
    season = generate_messy_tables()

    def get_batch(index):
        return {table: season[table][index::3] for table in STREAMED_TABLES}

    source = tables(**(season | get_batch(0)))
    job(spark, source, output)
    write_source_batch(source, **get_batch(1))
    with stop_after_write(monkeypatch, f"{output}/{FINAL_TABLE_BY_STREAM[name]}/"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, source, output)
    write_source_batch(source, **get_batch(2))
    assert_matches_reference(job(spark, source, output), source, name)
    assert_matches_reference(job(spark, source, output), source, name)


def test_week_completion_notice_is_emitted_once(spark, tables, output):
    def make_daily_facts(matchup, days, load_day):
        return [
            team_fact(matchup, 1, day, 1, loaded=timestamp_at(days=load_day))
            for day in days
        ]

    source = tables(
        matchup=[(1, 1, 1, 1, 2), (2, 1, 2, 1, 2)],
        team_facts=make_daily_facts(1, range(6), 1),
    )
    write_source_batch(source, team_facts=make_daily_facts(1, [6], 9))
    streaming.stream_complete_weeks(
        spark, source, output, streaming.Pace(files_per_batch=1)
    )
    write_source_batch(
        source,
        team_facts=make_daily_facts(1, [7], 2) + make_daily_facts(2, range(10, 17), 20),
    )
    assert rows(streaming.stream_complete_weeks(spark, source, output)) == [
        (1, 1, 8, timestamp_at(days=2), False),
        (1, 2, 7, timestamp_at(days=20), True),
    ]
    notices = KeyedTable(spark, f"{output}/notices", LEAGUE_WEEK_KEY)
    rows_per_release = [
        rows(release.read("rows")) for release in notices.releases.newest_first()
    ]
    assert rows_per_release == [
        [(1, 2, timestamp_at(days=20), 2)],
        [(1, 1, timestamp_at(days=9), 1)],
        [],
    ]


def test_late_row_merges_two_load_sessions(spark, tables, output):
    def make_fact(**time_offset):
        return team_fact(1, 1, 1, 1, loaded=timestamp_at(**time_offset))

    source = tables(
        team_facts=[
            make_fact(),
            make_fact(minutes=60),
            make_fact(minutes=90, microseconds=1),
        ]
    )
    assert len(rows(streaming.stream_load_sessions(spark, source, output))) == 3
    write_source_batch(source, team_facts=[make_fact(minutes=30)])
    sessions_df = streaming.stream_load_sessions(spark, source, output)
    assert rows(sessions_df, "ended_at", "row_count") == [
        (timestamp_at(minutes=60), 3),
        (timestamp_at(minutes=90, microseconds=1), 1),
    ]


def test_late_fact_updates_correction_alert(spark, tables, output):
    def make_fact(points, **time_offset):
        return player_fact(1, 1, 1, 1, 0, points, loaded=timestamp_at(**time_offset))

    source = tables(
        score_correction=[correction(1, 1, 1, 1, 1, 0, 5, issued=timestamp_at(days=8))],
        player_facts=[
            make_fact(1, days=1, microseconds=-1),
            make_fact(2, days=8, microseconds=1),
        ],
    )

    def run_and_collect_alerts():
        alerts_df = streaming.stream_correction_alerts(spark, source, output)
        return rows(alerts_df, "matched", "old_points", "new_points")

    assert run_and_collect_alerts() == [(False, None, 5.0)]
    write_source_batch(source, player_facts=[make_fact(3, days=1)])
    assert run_and_collect_alerts() == [(True, 3.0, 5.0)]


def test_small_late_batch_does_not_shuffle_stored_rows(spark, output):
    table = KeyedTable(spark, output, ["id", "period"], ["period"])
    for start in (0, 2000, 1000):
        table.replace(
            spark.range(start, start + 2000).selectExpr("id", "int(id % 9) AS period")
        )
    batch_df = spark.sql("VALUES (3L, 3), (1500L, 6) AS t(id, period)")
    matched_df = read_matching_rows(table, batch_df)
    assert rows(matched_df) == rows(batch_df)
    plan = get_executed_plan(matched_df)
    assert "Exchange hashpartitioning" not in plan
    assert re.search(r"PartitionFilters: \[period#\d+ IN", plan)


def test_release_listing_is_cached_across_batches(spark, output, monkeypatch):
    table = KeyedTable(spark, output, ["id"])
    for _ in range(2):
        table.append(spark.range(1))
    monkeypatch.delattr(ReleaseStore, "_numbers")
    table.append(spark.range(1))
    assert table.read().count() == 3


def test_file_with_old_modification_time_is_processed(spark, tables, output):
    source = tables(team_facts=[team_fact(1, 1, 1, 1)])
    streaming.stream_load_sessions(spark, source, output)
    write_source_batch(source, team_facts=[team_fact(1, 1, 2, 1)])
    old_mtime = timestamp_at().timestamp()
    os.utime(
        Path(source, f"{TEAM_FACTS}.parquet", "part-1.parquet"), (old_mtime, old_mtime)
    )
    assert rows(streaming.stream_load_sessions(spark, source, output), "row_count") == [
        (2,)
    ]


def test_each_batch_reads_current_schedule(spark, tables, output):
    source = tables()
    job = StreamingJob(spark, source, output, streaming.Pace())
    assert job.season().schedule.isEmpty()
    write_source_batch(source, matchup=[(1, 1, 1, 1, 2)])
    assert job.season().schedule.count() == 1


def test_stream_starts_with_empty_source_directory(spark, tmp_path, output):
    source = tmp_path / "source"
    (source / f"{TEAM_FACTS}.parquet").mkdir(parents=True)
    assert rows(streaming.stream_load_sessions(spark, source, output)) == []
    write_source_batch(source, team_facts=[team_fact(1, 1, 1, 1)])
    assert rows(streaming.stream_load_sessions(spark, source, output), "row_count") == [
        (1,)
    ]


def test_stream_supports_single_file_table(spark, data_dir):
    folder = data_dir / "sf0.001"
    assert_matches_reference(
        streaming.stream_live_scores(spark, folder), folder, "stream_live_scores"
    )
