"""Season-level player, lineup and roster analytics."""

from pennantry.plans.players.lineups import (
    bench_losses,
    bench_points,
    best_lineup_points,
    slot_points_rollup,
)
from pennantry.plans.players.rosters import (
    approx_player_reach,
    pickup_value,
    player_moves,
    player_ownership,
    roster_stints,
    trade_balances,
)
from pennantry.plans.players.scoring import (
    approx_points_quantiles,
    player_value_over_median,
    season_honours,
    season_player_leaders,
)

__all__ = [
    "approx_player_reach",
    "approx_points_quantiles",
    "bench_losses",
    "bench_points",
    "best_lineup_points",
    "pickup_value",
    "player_moves",
    "player_ownership",
    "player_value_over_median",
    "roster_stints",
    "season_honours",
    "season_player_leaders",
    "slot_points_rollup",
    "trade_balances",
]
