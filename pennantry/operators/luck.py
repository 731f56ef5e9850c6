"""Weekly scores, their results against the opponent and the median, and luck points.

Each score is paired with every score its opponent has that week, so duplicate rows fan out. The
pairs are counted without being materialized: duplicates collapse to one row with a ``copies`` count.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, shiftright, struct, when

from pennantry.functions.facts import is_weekly
from pennantry.functions.results import RECORD_COLUMNS, format_record, sums
from pennantry.keys import (
    LEAGUE_KEY,
    LEAGUE_TEAM_KEY,
    LEAGUE_WEEK_KEY,
    MATCHUP_TEAM_KEY,
    TEAM_WEEK_KEY,
)
from pennantry.operators.ordering import nulls_last, weight_after, with_positions
from pennantry.operators.sizes import has_small_inputs
from pennantry.operators.skew import count_copies, repartition_by_keys
from pennantry.runtime import materialize
from pennantry.sources.season import Season

MEDIAN_RECORD = ["luck_wins", "luck_losses", "luck_ties"]
TALLY_COLUMNS = [*RECORD_COLUMNS, *MEDIAN_RECORD, "luck_pts"]


def get_weekly_scores(season: Season) -> DataFrame:
    """Return the weekly scores of known teams whose league and matchup match the schedule."""
    facts = season.team_facts.where(is_weekly()).select(
        "league_id", *MATCHUP_TEAM_KEY, "points"
    )
    is_home = col("team_id") == col("home_team_id")
    opponent = when(is_home, col("away_team_id")).otherwise(col("home_team_id"))
    return (
        count_copies(facts)
        .join(season.schedule, ["league_id", "matchup_id"])
        .join(season.teams, "team_id", "left_semi")
        .select(*TEAM_WEEK_KEY, opponent.alias("opponent_team_id"), "points", "copies")
    )


def compute_outcomes(scores: DataFrame) -> DataFrame:
    """Compute ``pairs``, ``week_rank``, ``num_teams`` and tallies for each score with an opponent.

    The median covers all scores, including byes, while ranks count only the pairs.
    A win from the lower half of the ranking adds luck points and a loss from the upper half
    subtracts them, one point per rank of distance from the other half.

    For league-weeks that fit in one task, pairing and ranking share a single shuffle. Only larger
    ones need a separate size check and range partitioning for each step.
    """
    if not has_small_inputs(scores):
        scores = materialize(scores)
    league_weeks = repartition_by_keys(scores, LEAGUE_WEEK_KEY)
    return league_weeks.each(
        partial(_compute_outcomes, groups_fit=True), if_large=_compute_outcomes
    ).rows


def _compute_outcomes(scores: DataFrame, groups_fit: bool = False) -> DataFrame:
    weights = {"pairs": col("pairs"), "scores": _zero_if_unscored(col("copies"))}
    head_to_head = _compare_with_opponents(scores, groups_fit)
    ranked = with_positions(
        head_to_head, LEAGUE_WEEK_KEY, nulls_last("points"), weights, groups_fit
    )

    # A score is above the median if and only if at least half of all scores are below it.
    above_median = 2 * col("scores_before") >= col("scores_total")
    below_median = 2 * weight_after("scores") >= col("scores_total")
    median_conditions = (above_median, below_median, ~above_median & ~below_median)

    rank = col("pairs_before") + 1
    middle_rank = shiftright("pairs_total", 1)
    luck_points = when(
        rank <= middle_rank, col("wins") * (middle_rank + 1 - rank)
    ).otherwise(col("losses") * (middle_rank - rank))
    return ranked.where(col("pairs") > 0).select(
        *TEAM_WEEK_KEY,
        "pairs",
        rank.alias("week_rank"),
        col("pairs_total").alias("num_teams"),
        *RECORD_COLUMNS,
        *(
            _zero_if_unscored(col("pairs") * condition.cast("int")).alias(name)
            for name, condition in zip(MEDIAN_RECORD, median_conditions)
        ),
        luck_points.alias("luck_pts"),
    )


def compute_weekly_tallies(scores: DataFrame) -> DataFrame:
    """Compute the head-to-head record, median record and luck points per team and week."""
    return compute_outcomes(scores).groupBy(*TEAM_WEEK_KEY).agg(*sums(*TALLY_COLUMNS))


def aggregate_season_tallies(tallies: DataFrame, teams: DataFrame) -> DataFrame:
    """Roll up tallies of any finer grain to one row per league and team, adding ``team_name``."""
    totals = tallies.groupBy(*LEAGUE_TEAM_KEY).agg(*sums(*TALLY_COLUMNS))
    return totals.join(teams, "team_id").select(
        *LEAGUE_TEAM_KEY, "team_name", *TALLY_COLUMNS
    )


def compute_standings(season: Season) -> DataFrame:
    """Compute each team's tallies over all weeks with scores, including weeks in progress."""
    return aggregate_season_tallies(
        compute_outcomes(get_weekly_scores(season)), season.teams
    )


def get_chart_columns() -> list[Column]:
    """Return the luck chart's display columns, derived from the standings."""
    return [
        col("team_name"),
        format_record(*RECORD_COLUMNS).alias("actual_record"),
        format_record(*MEDIAN_RECORD).alias("adjusted_record"),
        col("luck_pts"),
    ]


def build_chart(standings: DataFrame) -> DataFrame:
    """Format the records as text and number each league's teams by wins descending."""
    ranked = with_positions(standings, LEAGUE_KEY, [-col("wins"), "team_id"])
    chart_order = (col("rows_before") + 1).alias("chart_order")
    return ranked.select(*LEAGUE_TEAM_KEY, chart_order, *get_chart_columns())


def _compare_with_opponents(scores: DataFrame, groups_fit: bool) -> DataFrame:
    """Count each score's pairs, wins, losses and ties by ranking it among its opponent's scores."""
    role_structs = [
        struct(col(team_col).alias("among"), lit(is_probe).alias("is_guest"))
        for team_col, is_probe in (("team_id", False), ("opponent_team_id", True))
    ]
    opponent_copies = when(~col("is_guest"), col("copies"))
    ranked = with_positions(
        scores.select("*", inline(array(*role_structs))),
        [*LEAGUE_WEEK_KEY, "among"],
        ["points"],
        {"rivals": opponent_copies, "scores": _zero_if_unscored(opponent_copies)},
        groups_fit,
    )
    record_counts = (col("scores_before"), weight_after("scores"), col("scores_tied"))
    return ranked.where("is_guest").select(
        *TEAM_WEEK_KEY,
        "points",
        "copies",
        (col("copies") * col("rivals_total")).alias("pairs"),
        *(
            _zero_if_unscored(col("copies") * count).alias(name)
            for name, count in zip(RECORD_COLUMNS, record_counts)
        ),
    )


def _zero_if_unscored(count: Column) -> Column:
    """Return ``count``, or 0 where ``points`` is null, since null scores aren't comparable."""
    return when(col("points").isNotNull(), count).otherwise(0)
