"""Data quality checks for source data issues that would silently distort a report."""

from pennantry.plans.audits.facts import (
    daily_score_outliers,
    fact_quarantine,
    load_delay_by_day,
)
from pennantry.plans.audits.reconciliation import (
    missing_team_days,
    team_player_mismatches,
    weekly_daily_mismatches,
)
from pennantry.plans.audits.schedule import schedule_faults, team_name_clashes

__all__ = [
    "daily_score_outliers",
    "fact_quarantine",
    "load_delay_by_day",
    "missing_team_days",
    "schedule_faults",
    "team_name_clashes",
    "team_player_mismatches",
    "weekly_daily_mismatches",
]
