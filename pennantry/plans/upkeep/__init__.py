"""Maintenance jobs that copy, compact and correct the stored tables."""

from pennantry.plans.upkeep.compaction import (
    player_facts_compaction,
    team_facts_compaction,
)
from pennantry.plans.upkeep.copies import league_sample, source_snapshot
from pennantry.plans.upkeep.corrections import (
    corrected_game_flips,
    corrected_luck_standings,
    performers_refresh,
    score_corrections_merge,
)
from pennantry.plans.upkeep.estimates import missing_points_fill
from pennantry.plans.upkeep.history import player_fact_history
from pennantry.plans.upkeep.loads import facts_incremental_load
from pennantry.plans.upkeep.retirement import league_retirement

__all__ = [
    "corrected_game_flips",
    "corrected_luck_standings",
    "facts_incremental_load",
    "league_retirement",
    "league_sample",
    "missing_points_fill",
    "performers_refresh",
    "player_fact_history",
    "player_facts_compaction",
    "score_corrections_merge",
    "source_snapshot",
    "team_facts_compaction",
]
