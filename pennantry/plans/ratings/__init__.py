"""Team ratings adjusted for opponent strength."""

from pennantry.plans.ratings.elo import elo_ratings
from pennantry.plans.ratings.groups import schedule_groups
from pennantry.plans.ratings.margins import margin_ratings
from pennantry.plans.ratings.prestige import victory_rank

__all__ = ["elo_ratings", "margin_ratings", "schedule_groups", "victory_rank"]
