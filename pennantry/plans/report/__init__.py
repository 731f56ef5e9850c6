"""Weekly report datasets."""

from pennantry.plans.report.ad_hoc import named_parameter_query
from pennantry.plans.report.box_scores import (
    daily_pivot,
    team_daily_points,
    team_scoring,
)
from pennantry.plans.report.luck import (
    luck_adjusted_standings,
    luck_by_week,
    luck_chart,
    luck_standings,
    weekly_outcomes,
    weekly_scoreboard,
)
from pennantry.plans.report.performers import (
    performer_lines,
    player_weekly_points,
    position_totals,
    team_totals,
    top_performers,
    worst_performers,
)
from pennantry.plans.report.schedule import current_week, matchup_summaries, matchups

__all__ = [
    "current_week",
    "daily_pivot",
    "luck_adjusted_standings",
    "luck_by_week",
    "luck_chart",
    "luck_standings",
    "matchup_summaries",
    "matchups",
    "named_parameter_query",
    "performer_lines",
    "player_weekly_points",
    "position_totals",
    "team_daily_points",
    "team_scoring",
    "team_totals",
    "top_performers",
    "weekly_outcomes",
    "weekly_scoreboard",
    "worst_performers",
]
