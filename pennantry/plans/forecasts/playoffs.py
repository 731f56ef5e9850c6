"""Playoff and title probabilities from a Monte Carlo simulation of the remaining season."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    rint,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from pennantry.functions.draws import logistic_noise, uniform
from pennantry.keys import (
    LEAGUE_KEY,
    LEAGUE_OPPONENT_KEY,
    LEAGUE_TEAM_KEY,
    LEAGUE_WEEK_KEY,
)
from pennantry.operators.games import (
    rename_as_opponent,
    filter_head_to_head,
    get_scored_games,
    unpivot_game_sides,
    compute_standings_to_date,
)
from pennantry.operators.ordering import first_rows
from pennantry.operators.skew import join_group_values, split_by_size
from pennantry.operators.weeks import get_current_weeks, scheduled_sides, with_weeks_ago
from pennantry.runtime import (
    materialize,
    materialize_as_table,
    rows_per_task,
    get_shuffle_partitions,
)
from pennantry.sources.season import Season, Source

SKILL_COLUMNS = ["skill", "doubt"]
LEAGUE_RUN = [*LEAGUE_KEY, "run"]
# Share of score variance explained by skill: the default without data, and bounds on the estimate.
DEFAULT_SKILL_SHARE = 0.3
SKILL_SHARE_LIMITS = (0.02, 0.9)
MIN_FIXTURES_PER_TASK = 100


def playoff_odds(
    spark: SparkSession, source: Source, simulations: int = 500, seed: int = 7
) -> DataFrame:
    """Estimate each team's probability of a playoff berth, the top seed and the title.

    Results through the current week are fixed. A team's skill is estimated from its scores
    relative to its league's weekly mean. Each simulation samples that skill given its uncertainty,
    then a score for both teams in every remaining matchup. The top four are seeded by table
    points, then points scored, then a random tiebreaker, into a single-elimination bracket
    (1 vs. 4, 2 vs. 3). Simulations are represented as rows, so they are distributed across the
    cluster, and results are deterministic for a given ``seed``. Each probability has a standard
    error of at most ``0.5 / sqrt(simulations)``.
    """
    season = Season.open(spark, source)
    current_weeks = materialize_as_table(get_current_weeks(season))
    team_games = unpivot_game_sides(materialize(get_scored_games(season)))
    past_games = with_weeks_ago(team_games, current_weeks).where(col("weeks_ago") >= 0)
    teams = _with_skill(
        compute_standings_to_date(season.schedule, team_games, current_weeks),
        past_games,
    )
    matchups = with_weeks_ago(
        scheduled_sides(filter_head_to_head(season.schedule)), current_weeks
    )

    standings = _simulate_regular_season(
        teams, matchups.where(col("weeks_ago") < 0), simulations, seed
    )
    num_playoff_teams = season.rules.playoff_teams
    tiebreaker = uniform(lit(seed), lit("lot"), col("run"), col("team_id"))
    order = [desc("final_points"), desc("points_for"), tiebreaker]
    results = _simulate_bracket(
        first_rows(standings, LEAGUE_RUN, order, num_playoff_teams, "place"),
        num_playoff_teams,
        seed,
    )
    outcome_counts = {
        "playoff_chance": F.count("*"),
        "top_seed_chance": count_if(col("place") == 1),
        "title_chance": count_if("is_alive"),
    }
    probabilities = results.groupBy(*LEAGUE_TEAM_KEY).agg(
        *((count / simulations).alias(name) for name, count in outcome_counts.items())
    )
    return (
        teams.select(*LEAGUE_TEAM_KEY, "table_points", "remaining")
        .join(probabilities, LEAGUE_TEAM_KEY, "left")
        .fillna(0.0, list(outcome_counts))
    )


def _with_skill(standings: DataFrame, past_games: DataFrame) -> DataFrame:
    """Add the mean (``skill``) and standard deviation (``doubt``) of each team's latent skill.

    Both are in units of single-game noise. The share of variance due to skill is estimated from
    the covariance between a team's games. ``usual_score`` and ``unit`` convert back to points.
    """
    points = col("points").cast("double")
    weekly_stats = past_games.groupBy(*LEAGUE_WEEK_KEY).agg(
        avg(points).alias("mean"), stddev_pop(points).alias("deviation")
    )
    z_score = zeroifnull(try_divide(points - col("mean"), col("deviation")))
    team_stats = (
        join_group_values(past_games, weekly_stats, LEAGUE_WEEK_KEY)
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            F.count("*").alias("games"),
            F.sum(z_score).alias("leads"),
            F.sum(z_score**2).alias("squares"),
        )
    )
    league_stats = weekly_stats.groupBy(*LEAGUE_KEY).agg(
        avg("mean").alias("usual_score"), avg("deviation").alias("unit")
    )
    teams = join_group_values(
        standings.join(team_stats, LEAGUE_TEAM_KEY, "left"),
        league_stats,
        LEAGUE_KEY,
        "left",
    )
    teams = materialize(teams.fillna(0))

    num_games, z_sum = col("games"), col("leads")
    covariance = try_divide(
        F.sum(z_sum**2 - col("squares")), F.sum(num_games * (num_games - 1.0))
    )
    estimate = teams.agg(coalesce(covariance, lit(DEFAULT_SKILL_SHARE))).first()[0]
    skill_share = min(max(estimate, SKILL_SHARE_LIMITS[0]), SKILL_SHARE_LIMITS[1])
    posterior_precision = num_games + (1 - skill_share) / skill_share
    return teams.withColumns(
        {
            "skill": z_sum / posterior_precision / math.sqrt(1 - skill_share),
            "doubt": 1 / sqrt(posterior_precision),
            "unit": col("unit") * math.sqrt(1 - skill_share),
        }
    )


def _sample_skill(seed: int, prefix: str = "") -> Column:
    """Sample a team's skill, deterministically for a given seed, run and team."""
    seed_cols = lit(seed), lit("skill"), col("run"), col(f"{prefix}team_id")
    return col(f"{prefix}skill") + col(f"{prefix}doubt") * logistic_noise(*seed_cols)


def _simulate_regular_season(
    teams: DataFrame, remaining_matchups: DataFrame, simulations: int, seed: int
) -> DataFrame:
    """Simulate each team's ``final_points`` and ``points_for`` for every run.

    Both sides of a matchup derive the same random draws, so a team's games are simulated and
    aggregated within its partition. Range partitioning by team co-locates small leagues and splits
    large ones, so only the top teams of each run are shuffled afterwards. Teams with too many
    matchups for one task are repartitioned by matchup instead.
    """

    def sample_score(prefix: str = "") -> Column:
        seed_cols = lit(seed), col("run"), col("matchup_id"), col(f"{prefix}team_id")
        return _sample_skill(seed, prefix) + logistic_noise(*seed_cols)

    def simulate_matchups(matchups: DataFrame) -> DataFrame:
        # Round to whole hundredths so the floating-point sum is independent of row order.
        hundredths = rint(100 * (col("usual_score") + col("unit") * sample_score()))
        simulated_points = (
            zeroifnull(F.sum(when(col("matchup_id").isNotNull(), hundredths))) / 100
        )
        wins = count_if(sample_score() > sample_score("opponent_"))
        return (
            matchups.withColumn("run", explode(sequence(lit(1), lit(simulations))))
            .groupBy(*LEAGUE_TEAM_KEY, "run")
            .agg(
                (F.max("table_points") + 2 * wins).alias("final_points"),
                (F.max(col("points_for").cast("double")) + simulated_points).alias(
                    "points_for"
                ),
                *(F.max(name).alias(name) for name in SKILL_COLUMNS),
            )
        )

    spark = teams.sparkSession
    opponents = join_group_values(
        remaining_matchups,
        rename_as_opponent(teams, *SKILL_COLUMNS),
        LEAGUE_OPPONENT_KEY,
    )
    matchups_per_task = max(rows_per_task(spark) // simulations, MIN_FIXTURES_PER_TASK)
    # Add a placeholder row per team so teams with no remaining matchups still appear in every run.
    matchups = opponents.unionByName(
        teams.select(LEAGUE_TEAM_KEY), allowMissingColumns=True
    )
    split = split_by_size(
        join_group_values(matchups, teams, LEAGUE_TEAM_KEY),
        LEAGUE_TEAM_KEY,
        matchups_per_task,
    )
    num_partitions = max(
        get_shuffle_partitions(spark), split.rows.count() // matchups_per_task
    )
    standings = simulate_matchups(
        split.small.repartitionByRange(num_partitions, *LEAGUE_TEAM_KEY)
    )
    if split.large is None:
        return standings
    return standings.union(
        simulate_matchups(split.large.repartition(split.large_tasks, "matchup_id"))
    )


def _simulate_bracket(
    seeded_teams: DataFrame, num_playoff_teams: int, seed: int
) -> DataFrame:
    """Simulate the bracket, highest seed against lowest. ``is_alive`` marks the champion."""
    bracket = seeded_teams.withColumns({"line": col("place"), "is_alive": lit(True)})
    bracket_slot = col("line")
    for rounds_left in range((num_playoff_teams - 1).bit_length(), 0, -1):
        noise = logistic_noise(lit(seed), lit(rounds_left), col("run"), col("team_id"))
        matchup_window = Window.partitionBy(*LEAGUE_RUN, bracket_slot).orderBy(
            desc("is_alive"), desc(_sample_skill(seed) + noise)
        )
        bracket = bracket.withColumn(
            "line", least(bracket_slot, 2**rounds_left + 1 - bracket_slot)
        ).withColumn("is_alive", row_number().over(matchup_window) == 1)
    return bracket
