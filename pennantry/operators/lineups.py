"""Optimize daily lineups by solving a small assignment problem per team and day."""

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc

from pennantry.keys import TEAM_DAY_KEY

DAY_SCHEMA = (
    "matchup_id long, team_id long, scoring_period_id int, actual long, best long"
)


def compute_optimal_lineups(
    candidates: DataFrame, num_partitions: int, keys: Sequence[str] = TEAM_DAY_KEY
) -> DataFrame:
    """Compute the ``actual`` and ``best`` possible points for each team-day that has a starter.

    Each candidate row has integer ``points``, a ``lineup_slot_id``, an ``is_started`` flag and the
    player's eligible ``slots``. The starters' slots define the lineup to fill that day.
    Sorted rows stream through Python in batches, so a task holds at most one batch plus one day.
    Candidates are hashed into ``num_partitions`` by ``keys``, which must colocate each team-day.
    If they are already partitioned that way, they are not shuffled again.
    """
    slots = concat_ws(",", col("slots").cast("array<string>")).alias("slots")
    return (
        candidates.repartition(num_partitions, *keys)
        .select(*TEAM_DAY_KEY, "points", "lineup_slot_id", "is_started", slots)
        .sortWithinPartitions(*TEAM_DAY_KEY, desc("points"), desc("is_started"))
        .mapInPandas(
            lambda batches: map(_score_days, _rebatch_by_day(batches)), DAY_SCHEMA
        )
    )


def solve_slot_assignment(
    lineup_slots: Sequence[int],
    points: Sequence[int],
    eligible_slots: Sequence[Collection[int]],
) -> int:
    """Return the maximum points from assigning a distinct eligible player to each lineup slot.

    ``points`` and ``eligible_slots`` have one entry per player and must be sorted by points
    descending. The sets of players that can be assigned together form a matroid, so greedy
    assignment is optimal. A player is assigned if an eligible slot is open, or can be opened by
    reassigning earlier players along an augmenting path.
    """
    assignments: dict[int, list[int | None]] = {}
    for slot in lineup_slots:
        assignments.setdefault(slot, []).append(None)

    def try_assign(player: int, visited: set[int]) -> bool:
        for slot in eligible_slots[player]:
            if slot in assignments and slot not in visited:
                visited.add(slot)
                for index, assigned_player in enumerate(assignments[slot]):
                    if assigned_player is None or try_assign(assigned_player, visited):
                        assignments[slot][index] = player
                        return True
        return False

    return sum(
        score for player, score in enumerate(points) if try_assign(player, set())
    )


def _find_day_offsets(rows: pd.DataFrame) -> np.ndarray:
    keys = rows[TEAM_DAY_KEY].to_numpy()
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))


def _rebatch_by_day(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield whole team-days, buffering each batch's last one as it may continue in the next."""
    buffered = None
    for batch in batches:
        rows = pd.concat([buffered, batch])
        last_day_offset = _find_day_offsets(rows)[-1]
        if last_day_offset:
            yield rows.iloc[:last_day_offset]
        buffered = rows.iloc[last_day_offset:]
    if buffered is not None:
        yield buffered


def _score_days(rows: pd.DataFrame) -> pd.DataFrame:
    day_starts = _find_day_offsets(rows)
    day_ends = np.append(day_starts[1:], len(rows))
    points, slot_ids, is_started = (
        rows[name].to_numpy() for name in ("points", "lineup_slot_id", "is_started")
    )
    parsed_slots = {
        text: tuple(map(int, text.split(","))) for text in rows["slots"].unique()
    }
    eligible_slots = [parsed_slots[text] for text in rows["slots"]]
    actual = np.add.reduceat(points * is_started, day_starts)
    best = actual.copy()

    # A lineup can be improved only if a benched player sorts ahead of a starter.
    follows_bench = is_started & ~np.roll(is_started, 1)
    follows_bench[day_starts] = False
    for day in np.flatnonzero(np.logical_or.reduceat(follows_bench, day_starts)):
        day_slice = slice(day_starts[day], day_ends[day])
        lineup_slots = slot_ids[day_slice][is_started[day_slice]]
        best[day] = solve_slot_assignment(
            lineup_slots.tolist(), points[day_slice].tolist(), eligible_slots[day_slice]
        )
    day_scores = rows[TEAM_DAY_KEY].iloc[day_starts].assign(actual=actual, best=best)
    return day_scores[np.logical_or.reduceat(is_started, day_starts)]
