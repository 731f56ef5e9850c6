"""Tests for incremental fact loads and archival of retired leagues."""

from datetime import datetime, timezone
from pathlib import Path

import pytest

from pennantry import Season, cli
from pennantry.plans import report, upkeep
from pennantry.plans.upkeep.loads import FactStore
from pennantry.plans.upkeep.retirement import MATCHUP_KEYED_TABLES
from pennantry.sources.schemas import SCHEMAS, TEAM_FACTS
from tests.cases import make_single_matchup
from tests.support import (
    Stopped,
    force_large_data_plan,
    timestamp_at,
    correction,
    player_fact,
    rows,
    stop_after_write,
    team_fact,
)


def test_loads_rows_exactly_once_despite_reruns_failures_and_late_data(
    spark, tables, output, monkeypatch
):
    original, restated = (
        team_fact(1, 1, 1, day, loaded=timestamp_at(days=day)) for day in (1, 2)
    )
    orphan = team_fact(9, 1, None, None, loaded=timestamp_at(days=2))
    facts = [original, original, restated, orphan]
    store = FactStore(spark, output)
    source = tables(matchup=[(1, 5, 3, 1, 2)], team_facts=facts)
    initial_load_df = upkeep.facts_incremental_load(
        spark, source, output, timestamp_at(days=2)
    )
    assert rows(initial_load_df) == [(1, "team", 5, 3, 2, 0, 2)]
    file_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(output).rglob("*.parquet")
    }

    with stop_after_write(monkeypatch), pytest.raises(Stopped):
        store.load(source)
    assert store.read(TEAM_FACTS).count() == 2
    repeated_load_df = upkeep.facts_incremental_load(
        spark, source, output, [None, None]
    )
    assert rows(repeated_load_df) == [
        (2, "team", 5, 3, 1, 1, 3),
        (2, "team", None, None, 1, 0, 1),
    ]

    # Add a duplicate of a stored row and a row that arrives slightly late.
    facts += [restated, team_fact(1, 2, 1, 4, loaded=timestamp_at(days=2, minutes=-5))]
    source = tables(matchup=[(1, 5, 3, 1, 2)], team_facts=facts)
    catch_up_load_df = upkeep.facts_incremental_load(spark, source, output)
    assert rows(catch_up_load_df) == [(4, "team", 5, 3, 2, 1, 5)]
    assert store.read(TEAM_FACTS).schema == SCHEMAS[TEAM_FACTS]
    assert rows(store.read(TEAM_FACTS)) == rows(Season.open(spark, source).team_facts)
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in file_mtimes.items())


@pytest.mark.parametrize("rows_per_task", [3, 500_000])
def test_lookback_window_spans_multiple_loads_with_null_keys_and_duplicates(
    spark, tables, output, rows_per_task
):
    # Load 3 is empty, and load 4's lookback window starts exactly at the latest fact of load 1.
    times = [timestamp_at(minutes=minute) for minute in (0, 0, 60, 90)]
    facts = [
        team_fact(matchup, None, None, 1, loaded=t)
        for matchup in (1, None)
        for t in times
    ]
    source = tables(matchup=[(1, 5, 3, 1, 2)], team_facts=facts)
    cutoffs = [
        timestamp_at(minutes=1),
        timestamp_at(minutes=61),
        timestamp_at(minutes=62),
        None,
    ]
    with force_large_data_plan(spark, rows_per_task):
        loads_df = upkeep.facts_incremental_load(spark, source, output, cutoffs)
    assert rows(
        loads_df, "league_id", "load_no", "added_rows", "reloaded_rows", "stored_rows"
    ) == [
        (5, 1, 2, 0, 2),
        (5, 2, 1, 1, 3),
        (5, 4, 1, 1, 4),
        (None, 1, 2, 0, 2),
        (None, 2, 1, 0, 3),
        (None, 4, 1, 0, 4),
    ]
    stored_df = FactStore(spark, output).read(TEAM_FACTS)
    assert rows(stored_df) == rows(Season.open(spark, source).team_facts)


def test_future_dated_fact_does_not_cause_new_rows_to_be_skipped(spark, tables, output):
    facts = [
        team_fact(1, 1, day, 1, loaded=timestamp_at(days=day)) for day in (1, 50_000)
    ]
    store = FactStore(spark, output)
    store.load(tables(team_facts=facts))
    facts.append(team_fact(1, 1, 2, 1, loaded=datetime.now(timezone.utc)))
    source = tables(team_facts=facts)
    for _ in range(2):
        store.load(source)
        assert rows(store.read(TEAM_FACTS), "scoring_period_id") == [
            (1,),
            (2,),
            (50_000,),
        ]


def test_cli_load_output_is_readable_by_reports(spark, tables, output):
    source = tables(**make_single_matchup())
    options = [
        "--source",
        source,
        "--output",
        output,
        "--cut-off",
        "2025-03-28",
        "--show",
        "0",
    ]
    cli.main(["facts_incremental_load", *options])
    season = Season.open(spark, source).with_tables(**FactStore(spark, output).tables())
    assert rows(report.team_totals(spark, season)) == [(1, 1, 1, 31.5), (1, 1, 2, 0.0)]


def test_retirement_incrementally_moves_leagues_from_live_store_to_archive(
    spark, tables, tmp_path, monkeypatch
):
    # League 1 is active, league 2 ends on day 2 and league 3 ends on day 3.
    # Team 10 plays in leagues 1 and 2; team 99 has no matchups.
    source = tables(
        league=[(1, "On", 1), (2, "Off", 0), (3, "Unset", None)],
        team=[(team, "") for team in (10, 20, 30, 31, 99)],
        matchup=[(1, 1, 1, 10, None), (2, 2, 1, 20, 10), (3, 3, 1, 30, None)],
        team_facts=[
            team_fact(n, 10 * n, 1, n, loaded=timestamp_at(days=n))
            for n in (1, 2, 2, 3, 8)
        ],
        player_facts=[player_fact(3, 31, 1, 1, 0, None)],
        score_correction=[
            correction(1, 2, 20, 1, 1, 0, 1.5, issued=timestamp_at(days=9))
        ],
    )
    live_dir = str(tmp_path / "live")
    archive_dir = str(tmp_path / "archive")
    summary_df = upkeep.league_retirement(
        spark, source, timestamp_at(days=3), live_dir, archive_dir
    )
    assert rows(summary_df.where("store = 'archive'").drop("store")) == [
        ("league", 2, 1, None),
        ("matchup", 2, 1, None),
        (TEAM_FACTS, 2, 2, 4.0),
        ("score_correction", 2, 1, 1.5),
        ("team", None, 2, None),
    ]
    with stop_after_write(monkeypatch, "live"), pytest.raises(Stopped):
        upkeep.league_retirement(
            spark, live_dir, timestamp_at(days=4), live_dir, archive_dir
        )
    for _ in range(2):
        upkeep.league_retirement(
            spark, live_dir, timestamp_at(days=4), live_dir, archive_dir
        )
    original, live, archived = (
        Season.open(spark, path) for path in (source, live_dir, archive_dir)
    )
    assert rows(archived.leagues, "league_id") == [(2,), (3,)]
    assert rows(live.teams, "team_id") == [(10,), (99,)]
    assert rows(archived.teams, "team_id") == [(10,), (20,), (30,), (31,)]
    for table in ("league", "matchup", *MATCHUP_KEYED_TABLES):
        assert rows(live.table(table).union(archived.table(table))) == rows(
            original.table(table)
        )
