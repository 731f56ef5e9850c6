"""League rules used by the reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

HITTER = "hitter"
PITCHER = "pitcher"


@dataclass(frozen=True)
class Rules:
    """Lineup slots, week length and ranking limits for a points league."""

    pitcher_slots: tuple[int, ...] = (13, 14, 15)
    bench_slot: int = 16
    injured_slot: int = 17
    complete_week_days: int = 7
    top_performers: int = 3
    worst_performers: int = 1
    playoff_teams: int = 4

    def is_started(self) -> Column:
        """Whether the player is in a scoring slot. A null slot yields null, so filters drop it."""
        return ~col("lineup_slot_id").isin(self.bench_slot, self.injured_slot)

    def is_benched(self) -> Column:
        return col("lineup_slot_id") == self.bench_slot

    def is_available(self) -> Column:
        """Whether the player could have been started: in the lineup or on the bench."""
        return col("lineup_slot_id") != self.injured_slot

    def is_pitching(self) -> Column:
        return col("lineup_slot_id").isin(*self.pitcher_slots)

    def position(self) -> Column:
        """Derive the position from the day's slot, so a player can be both hitter and pitcher."""
        return when(self.is_pitching(), PITCHER).otherwise(HITTER)
