"""Tests for on-demand reports and the handling of late, corrected and missing scores."""

import pytest

from pennantry import Season
from pennantry.catalog import get_reference_sql
from pennantry.plans import publishing, upkeep
from pennantry.sources.schemas import PLAYER_FACTS, SCHEMAS
from tests.cases import LUCK_GAMES, make_single_matchup
from tests.support import (
    force_large_data_plan,
    query_duckdb,
    assert_matches_reference,
    timestamp_at,
    correction,
    to_decimal,
    build_game_tables,
    player_fact,
    rows,
)

DATASETS = [
    "matchups",
    "top_performers",
    "worst_performers",
    "team_scoring",
    "matchup_summaries",
]


def get_reference_rows_for_weeks(source_dir, dataset, predicate):
    """Run a dataset's reference SQL, treating the league-weeks matching `predicate` as current."""
    current_week_sql = "SELECT league_id, max(week_num) AS week_num FROM complete_weeks GROUP BY league_id"
    selected_weeks_sql = f"SELECT DISTINCT league_id, matchup_period_id week_num FROM matchup WHERE {predicate}"
    assert current_week_sql in get_reference_sql(dataset)
    return query_duckdb(
        source_dir,
        get_reference_sql(dataset).replace(current_week_sql, selected_weeks_sql),
    ).fetchall()


def test_report_defaults_to_current_week(spark, tables):
    summaries_df = publishing.report_on_demand(spark, tables(**make_single_matchup()))
    actual = rows(summaries_df, "week_num", "is_complete", "side", "total")
    assert actual == [(1, True, "away", None), (1, True, "home", 31.5)]


def test_errata_report_facts_loaded_after_grace_period(spark, tables):
    season_data = make_single_matchup()
    cutoff = timestamp_at(hours=12)
    after_cutoff = timestamp_at(hours=12, microseconds=1)
    season_data["team"].append((3, "Latecomer"))
    season_data["player_facts"] += [
        player_fact(1, 1, 103, 5, 2, 1, loaded=cutoff),
        player_fact(1, 1, 102, 5, 1, 10, loaded=after_cutoff),
        player_fact(1, 1, 102, 6, 16, 99, loaded=after_cutoff),
        player_fact(1, 2, 201, 5, 0, None, loaded=after_cutoff),
        player_fact(1, 3, 105, 5, 13, 2, loaded=after_cutoff),
    ]
    assert rows(publishing.recap_errata(spark, tables(**season_data))) == [
        (1, 1, 1, cutoff, 1, 32.5, 42.5, 101, 102, 105, 105, 101, 101),
        (1, 1, 3, cutoff, 1, None, 2.0, None, None, None, 105, None, 105),
    ]


def test_correction_turns_unlucky_loss_into_win(spark, tables):
    # Team 2 lost 90 to 100. A player's score is corrected from 5 to 20; the bench correction is ignored.
    source = tables(
        **build_game_tables(*LUCK_GAMES[:2]),
        player_facts=[player_fact(1, 2, 7, 1, 0, 5)],
        score_correction=[
            correction(1, 1, 2, 7, 1, 0, 20),
            correction(2, 2, 4, 8, 1, 16, 50),
        ],
    )
    standings_df = upkeep.corrected_luck_standings(spark, source)
    assert rows(
        standings_df, "team_id", "wins", "luck_pts", "wins_change", "luck_change"
    ) == [
        (1, 0, -1, -1, -1),
        (2, 1, 0, 1, 1),
        (3, 1, 1, 0, 0),
        (4, 0, 0, 0, 0),
    ]


def test_player_fact_history_supports_point_in_time_queries(spark, tables, output):
    points_by_load_day = {1: 5, 2: 5, 3: 6, 5: 99}
    corrections_by_day = {
        4: (7, "upsert"),
        6: (None, "delete"),
        8: (7, "upsert"),
        9: (1, "unknown"),
    }
    source = tables(
        player_facts=[
            player_fact(1, 1, 1, 1, 0, p, loaded=timestamp_at(days=n))
            for n, p in points_by_load_day.items()
        ],
        score_correction=[
            correction(n, 1, 1, 1, 1, 0, *c, timestamp_at(days=n))
            for n, c in corrections_by_day.items()
        ],
    )
    history_df = upkeep.player_fact_history(spark, source, output)
    assert rows(
        history_df, "version_no", "points", "origin", "valid_from", "valid_to"
    ) == [
        (1, 5, "fact", timestamp_at(days=1), timestamp_at(days=3)),
        (2, 6, "fact", timestamp_at(days=3), timestamp_at(days=4)),
        (3, 7, "correction", timestamp_at(days=4), timestamp_at(days=6)),
        (4, 7, "correction", timestamp_at(days=8), None),
    ]
    for day, expected in {0: [], 2: [(5,)], 3: [(6,)], 6: [], 50: [(7,)]}.items():
        as_of_df = upkeep.player_fact_history(
            spark, output, as_of=timestamp_at(days=day)
        )
        assert rows(as_of_df, "points") == expected


@pytest.mark.parametrize("grain, change", [("daily", "upsert"), ("weekly", None)])
def test_large_history_handles_null_keys_hot_keys_and_no_events(
    spark, tables, grain, change
):
    hot_key_facts = [
        player_fact(1, 1, 1, 1, 0, n % 3, 1, grain, timestamp_at(minutes=n))
        for n in range(50)
    ]
    null_key_facts = [
        player_fact(1, team_id, 2, None, None, None, grain=grain)
        for team_id in (1, None, None)
    ]
    source = tables(
        player_facts=hot_key_facts + null_key_facts,
        score_correction=[
            correction(n, 1, 1, n, 1, 0, 7, change, timestamp_at(hours=1))
            for n in (1, 1, 3)
        ],
    )
    with force_large_data_plan(spark, rows_per_task=20):
        assert_matches_reference(
            upkeep.player_fact_history(spark, source), source, "player_fact_history"
        )


def test_imputed_points_are_scaled_by_league(spark, tables, output):
    # League 3 scores twice as much as the others. Player 3 has only null points.
    points_by_player = {1: [3, 3, 6], 2: [1, 2.25, None], 3: [None]}
    facts = [
        player_fact(n, 1, p, 1, 0, points)
        for p in points_by_player
        for n, points in enumerate(points_by_player[p], 1)
    ]
    source = tables(
        matchup=[(league_id, league_id, 1, 1, 2) for league_id in (1, 2, 3)],
        player_facts=[*facts, *facts[:2], player_fact(3, 2, 2, 1, 16, None)],
    )
    estimates_df = upkeep.missing_points_fill(spark, source, output)
    actual = rows(estimates_df, "player_id", "peer_count", "par", "scale", "estimate")
    assert actual == [
        (2, 2, 1.625, 2, 3.25),
        (3, 0, None, pytest.approx(4 / 4.625), None),
    ]
    stored_df = Season.open(spark, output).player_facts
    assert (
        stored_df.drop("is_estimated").schema == SCHEMAS[PLAYER_FACTS]
        and stored_df.count() == 8
    )
    assert rows(stored_df.where("is_estimated"), "player_id", "points") == [
        (2, to_decimal(3.25))
    ]


@pytest.mark.parametrize("rows_per_task", [3, 500_000])
def test_imputation_handles_null_keys_and_duplicate_ids(
    spark, tables, output, rows_per_task
):
    # Matchup 2 is scheduled twice, so its facts count twice. Matchup 9 is not in the schedule.
    scored_facts = [
        player_fact(n, 1, player_id, 1, 0, 2 * n)
        for n in (1, 2, 9)
        for player_id in (1, None)
    ]
    unscored_facts = [
        player_fact(n, team_id, 1, 1, 0, None)
        for n, team_id in ((1, 2), (1, None), (9, 2))
    ]
    unscored_facts += [
        player_fact(1, 2, None, 1, 0, None),
        player_fact(1, 1, 1, None, 0, None),
    ]
    source = tables(
        matchup=[(league_id, league_id, 1, 1, 2) for league_id in (1, 2, 2)],
        player_facts=[
            *scored_facts,
            *unscored_facts,
            unscored_facts[0],
            player_fact(1, 2, 1, 1, 0, 50, loaded=timestamp_at(days=-1)),
        ],
    )
    with force_large_data_plan(spark, rows_per_task):
        estimates_df = upkeep.missing_points_fill(spark, source, output)
    assert rows(
        estimates_df, "team_id", "player_id", "peer_count", "par", "scale", "estimate"
    ) == [
        (2, 1, 3, 4, 0.5, 2),
        (2, None, 0, None, 0.5, None),
        (None, 1, 3, 4, 0.5, 2),
    ]
    stored_df = Season.open(spark, output).player_facts
    assert stored_df.count() == len(scored_facts) + len(unscored_facts)
    assert rows(stored_df.where("is_estimated"), "matchup_id", "team_id", "points") == [
        (1, 2, 2)
    ]


def test_facts_with_unknown_eligibility_are_stored_once_without_imputation(
    spark, tables, output
):
    # Players 2 to 4 have a null slot, grain or day. A later load supersedes player 5's null points.
    facts = [
        player_fact(1, 1, 1, 1, 0, 4),
        player_fact(1, 2, 1, 1, 0, None),
        player_fact(1, 1, 2, 1, None, None),
        player_fact(1, 1, 3, 1, 0, None, grain=None),
        player_fact(1, 1, 4, None, 0, None),
        player_fact(1, 1, 5, 1, 0, None),
        player_fact(1, 1, 5, 1, 0, 7, loaded=timestamp_at(days=1)),
    ]
    source = tables(matchup=[(1, 1, 1, 1, 2)], player_facts=facts)
    with force_large_data_plan(spark, rows_per_task=20):
        upkeep.missing_points_fill(spark, source, output)
    assert rows(
        Season.open(spark, output).player_facts, "player_id", "points", "is_estimated"
    ) == [
        (1, 4, False),
        (1, 4, True),
        *((player_id, None, False) for player_id in (2, 3, 4)),
        (5, 7, False),
    ]
