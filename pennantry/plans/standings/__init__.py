"""Queries for team results, standings and recent form.

Unless noted otherwise, queries operate on games: matchups between two different teams that both
have a weekly score. Each score comes from the team's most recently loaded non-null row.
"""

from pennantry.plans.standings.daily import matchup_comebacks, team_rolling_form
from pennantry.plans.standings.fairness import (
    all_play_records,
    record_odds,
    schedule_swap_records,
    strength_of_schedule,
)
from pennantry.plans.standings.results import (
    game_results,
    head_to_head_records,
    result_streaks,
    weekly_awards,
)
from pennantry.plans.standings.tables import (
    cross_league_ranking,
    playoff_race,
    standings_by_week,
)

__all__ = [
    "all_play_records",
    "cross_league_ranking",
    "game_results",
    "head_to_head_records",
    "matchup_comebacks",
    "playoff_race",
    "record_odds",
    "result_streaks",
    "schedule_swap_records",
    "standings_by_week",
    "strength_of_schedule",
    "team_rolling_form",
    "weekly_awards",
]
