"""Models trained on season-to-date data. Evaluation periods are held out from training."""

from pennantry.plans.forecasts.pickups import pickup_recommendations
from pennantry.plans.forecasts.playoffs import playoff_odds
from pennantry.plans.forecasts.scores import (
    matchup_win_forecast,
    player_points_forecast,
    team_score_forecast,
)
from pennantry.plans.forecasts.styles import team_style_clusters

__all__ = [
    "matchup_win_forecast",
    "pickup_recommendations",
    "player_points_forecast",
    "playoff_odds",
    "team_score_forecast",
    "team_style_clusters",
]
