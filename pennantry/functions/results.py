"""Column expressions for wins, losses and ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, signum, when

RECORD_COLUMNS = ["wins", "losses", "ties"]
SIDES = ("home", "away")


def is_team_on_side(side: str) -> Column:
    """Return whether a row's team is on the given ``side`` (home or away) of its matchup."""
    return col("team_id").eqNullSafe(col(f"{side}_team_id"))


def leading_team_id(home_lead: Column) -> Column:
    """Return the id of the leading team, or null if neither team leads."""
    return when(home_lead > 0, col("home_team_id")).when(
        home_lead < 0, col("away_team_id")
    )


def count_wins_losses_ties(
    team_col: str = "points", opponent_col: str = "opponent_points"
) -> list[Column]:
    """Aggregates: counts of rows where ``team_col`` is above, below and equal to ``opponent_col``."""
    return [
        count_if(col(team_col) > col(opponent_col)).alias("wins"),
        count_if(col(team_col) < col(opponent_col)).alias("losses"),
        count_if(col(team_col) == col(opponent_col)).alias("ties"),
    ]


def sums(*columns: str) -> list[Column]:
    """Aggregates: the sum of each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def format_record(
    wins: Column | str, losses: Column | str, ties: Column | str
) -> Column:
    """Format a win-loss-tie record, such as ``3-1-0``."""
    return concat_ws("-", wins, losses, ties)


def game_outcome_score(team_col: str, opponent_col: str) -> Column:
    """Return 1 for a win, 0.5 for a tie and 0 for a loss."""
    return (signum(col(team_col) - col(opponent_col)) + 1) / 2


def winning_side(home_col: str, away_col: str, tie_label: str) -> Column:
    """Return ``'home'`` or ``'away'`` for the higher score, or ``tie_label`` for a tie."""
    return (
        when(col(home_col) > col(away_col), "home")
        .when(col(home_col) < col(away_col), "away")
        .otherwise(tie_label)
    )
