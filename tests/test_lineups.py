"""Tests for lineup optimization against a brute-force reference."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from pennantry.operators.lineups import solve_slot_assignment
from pennantry.plans import players
from tests.support import query_duckdb, player_fact, rows, settings

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
DEDUPLICATED_ROWS_SQL = """
SELECT matchup_id, team_id, scoring_period_id, player_id, lineup_slot_id,
       coalesce(points, 0) AS score
FROM matchup_scoring_period_player
WHERE agg_type = 'daily' AND scoring_period_id IS NOT NULL AND lineup_slot_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY matchup_id, team_id, player_id, scoring_period_id
                           ORDER BY loaded_at DESC, score DESC, lineup_slot_id DESC) = 1
"""


def brute_force_best_total(open_slots, candidates):
    """Return the best total of (points, slots) candidates, or None if the slots can't be filled."""
    if not open_slots:
        return 0
    totals = []
    for index, (points, eligible_slots) in enumerate(candidates):
        if open_slots[0] in eligible_slots:
            subtotal = brute_force_best_total(
                open_slots[1:], candidates[:index] + candidates[index + 1 :]
            )
            totals += [] if subtotal is None else [points + subtotal]
    return max(totals, default=None)


@hypothesis_settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-5, 9), st.lists(st.integers(0, 4), min_size=1), st.booleans()
        ),
        max_size=7,
    )
)
def test_slot_assignment_is_optimal(roster):
    open_slots = [slots[-1] for _, slots, is_starter in roster if is_starter]
    candidates = sorted((candidate[:2] for candidate in roster), reverse=True)
    points = [candidate[0] for candidate in candidates]
    eligible_slots = [c[1] for c in candidates]
    assert solve_slot_assignment(
        open_slots, points, eligible_slots
    ) == brute_force_best_total(open_slots, candidates)


@pytest.mark.parametrize("batch_rows", [50, 10_000])
def test_best_lineup_points_match_brute_force(spark, messy, batch_rows):
    daily_rosters = defaultdict(list)
    eligible_slots = defaultdict(set)
    for matchup, team, day, player, slot, points in query_duckdb(
        messy, DEDUPLICATED_ROWS_SQL
    ).fetchall():
        eligible_slots[player].add(slot)
        if slot != 17:
            daily_rosters[matchup, team, day].append((player, slot, points))
    totals = defaultdict(list)
    for (matchup, team, _), roster in daily_rosters.items():
        starters = [(slot, points) for _, slot, points in roster if slot != 16]
        if starters:
            open_slots, scores = zip(*starters)
            best = brute_force_best_total(
                open_slots,
                [(points, eligible_slots[player]) for player, _, points in roster],
            )
            totals[matchup, team].append((1, sum(scores), best))
    expected = [
        (*key, *(float(sum(col)) for col in zip(*days))) for key, days in totals.items()
    ]

    with settings(spark, {ARROW_BATCH_SIZE_KEY: batch_rows}):
        assert rows(players.best_lineup_points(spark, messy)) == sorted(expected)


def test_starter_is_reassigned_to_free_slot_for_bench_player(spark, tables):
    # On day 2, player 3 can only take slot 0, which frees player 1 to replace player 2 in slot 5.
    day_1 = [(1, 1, 5, 0), (3, 1, 0, 0)]
    day_2 = [(1, 2, 0, 6), (2, 2, 5, -1), (3, 2, 16, 4), (4, 2, 16, 9)]
    source = tables(player_facts=[player_fact(1, 1, *row) for row in day_1 + day_2])
    with settings(spark, {ARROW_BATCH_SIZE_KEY: 1}):
        assert rows(players.best_lineup_points(spark, source)) == [(1, 1, 2, 5.0, 10.0)]


def test_bench_losses(spark, tables):
    # The home team's starters score 3 and its bench scores 6. The opponent scores 2, 3, 5 or 6.
    facts = [player_fact(9, 1, 2, 1, 0, 0)]
    for score in (2, 3, 5, 6):
        lineups = [
            (1, 1, 1, 0, 3),
            (1, 2, 1, 16, 6),
            (2, 3, 1, 0, score),
            (7, 4, 1, 0, 4),
        ]
        facts += [player_fact(score, *row) for row in lineups]
    source = tables(
        player_facts=facts, matchup=[(n, 1, n, 1, 2) for n in (2, 3, 5, 6, 9)]
    )
    assert rows(players.bench_losses(spark, source)) == [(5, 1, 5, 1, 3.0, 6.0, 2, 5.0)]
