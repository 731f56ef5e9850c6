"""Predict which free agents each team is likely to sign next."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from pennantry.functions.facts import is_daily
from pennantry.keys import (
    TEAM_PLAYER_KEY,
    LEAGUE_KEY,
    LEAGUE_PLAYER_KEY,
    LEAGUE_TEAM_KEY,
    TEAM_WEEK_KEY,
)
from pennantry.operators.ordering import first_rows, with_positions
from pennantry.operators.sizes import materialize_with_broadcast_hint
from pennantry.operators.skew import join_group_values
from pennantry.operators.weeks import (
    aggregate_by_week,
    get_current_weeks,
    with_weeks_ago,
)
from pennantry.runtime import materialize
from pennantry.sources.season import Season, Source


def pickup_recommendations(
    spark: SparkSession, source: Source, suggestions: int = 5
) -> DataFrame:
    """Return the free agents each team is most likely to sign in its league (five by default).

    Two rates are estimated from all leagues' rosters before their current week: each player's
    signing rate as a free agent, and the rate at which teams re-sign dropped players, by weeks
    since the drop. ``score`` is the signing rate divided by the league's team count, plus the
    return rate. Only a team's former players and its league's highest-demand free agents can
    rank at the top, so no other candidates are scored.
    """
    season = Season.open(spark, source)
    daily_facts = season.player_facts.where(is_daily()).withColumn("days", lit(1))
    rosters = aggregate_by_week(
        daily_facts, season.schedule, [*TEAM_WEEK_KEY, "player_id"], days=F.sum
    )
    past_rosters = with_weeks_ago(rosters, get_current_weeks(season)).where(
        col("weeks_ago") > 0
    )
    stints = materialize(_find_roster_stints(past_rosters))
    demand = materialize_with_broadcast_hint(_compute_demand(stints, season.players))

    active_stints = stints.where(col("ended") == 1)
    active_teams = active_stints.select(*LEAGUE_TEAM_KEY).distinct()
    teams = active_teams.join(season.teams, "team_id", "left_semi")
    rostered_players = active_stints.select(*LEAGUE_PLAYER_KEY).distinct()
    former_players = stints.where(col("resumed").isNull() & (col("ended") > 1))
    return_candidates = (
        join_group_values(
            former_players, rostered_players, LEAGUE_PLAYER_KEY, "left_anti"
        )
        .join(teams, LEAGUE_TEAM_KEY, "left_semi")
        .withColumnRenamed("ended", "weeks_away")
    )
    candidates = (
        join_group_values(
            return_candidates,
            materialize_with_broadcast_hint(_compute_return_rates(stints)),
            ["weeks_away"],
        )
        .unionByName(
            join_group_values(
                teams,
                _get_top_free_agents(rostered_players, demand, suggestions),
                LEAGUE_KEY,
            ),
            allowMissingColumns=True,
        )
        .groupBy(*TEAM_PLAYER_KEY)
        .agg(zeroifnull(F.max("return_rate")).alias("return_rate"))
        .join(demand, "player_id")
    )
    score = col("signing_rate") / col("count") + col("return_rate")
    scored = join_group_values(
        candidates, teams.groupBy(*LEAGUE_KEY).count(), LEAGUE_KEY
    ).withColumn("score", score)
    return first_rows(
        scored,
        LEAGUE_TEAM_KEY,
        [desc("score"), "player_id"],
        suggestions,
        "suggestion_rank",
    ).select(*LEAGUE_TEAM_KEY, "suggestion_rank", "player_id", "score")


def _find_roster_stints(rosters: DataFrame) -> DataFrame:
    """Group consecutive roster weeks into stints, with start, end and next start in weeks ago."""
    weeks_ago = col("weeks_ago")
    team_player_window = Window.partitionBy(*TEAM_PLAYER_KEY)
    stint_id = weeks_ago - row_number().over(team_player_window.orderBy(weeks_ago))
    return (
        rosters.withColumn("spell", stint_id)
        .groupBy(*TEAM_PLAYER_KEY, "spell")
        .agg(F.max(weeks_ago).alias("began"), F.min(weeks_ago).alias("ended"))
        .withColumn("resumed", lag("began").over(team_player_window.orderBy("ended")))
    )


def _compute_demand(stints: DataFrame, players: DataFrame) -> DataFrame:
    """Compute and rank each known player's signing rate per league-week as a free agent."""
    weeks_per_league = stints.groupBy(*LEAGUE_KEY).agg(F.max("began").alias("weeks"))
    league_weeks = weeks_per_league.agg(F.sum("weeks")).first()[0] or 0
    # Count each league once, even if it lets several teams roster a player at the same time.
    league_players = stints.groupBy(*LEAGUE_PLAYER_KEY).agg(
        F.max(col("began") - col("ended")).alias("weeks_kept")
    )
    usage = league_players.groupBy("player_id").agg(
        count("*").alias("signings"), F.sum("weeks_kept").alias("weeks_kept")
    )
    rate = (zeroifnull("signings") + 0.5) / (
        league_weeks - zeroifnull("weeks_kept") + 1
    )
    rates = players.join(usage, "player_id", "left").select(
        "player_id", rate.alias("signing_rate")
    )
    return with_positions(rates, [], [-col("signing_rate"), "player_id"]).select(
        *rates.columns, (col("rows_before") + 1).alias("demand_rank")
    )


def _compute_return_rates(stints: DataFrame) -> DataFrame:
    """Build a life table: the re-signing hazard rate of dropped players by weeks away."""
    duration = (col("ended") - coalesce("resumed", lit(1))).alias("followed_for")
    weeks_away = col("weeks_away")
    return_count = F.sum(
        when(weeks_away == col("followed_for"), col("returns")).otherwise(0)
    )
    return (
        stints.groupBy(duration)
        .agg(count("*").alias("absences"), count("resumed").alias("returns"))
        .where(col("followed_for") >= 2)
        .withColumn("weeks_away", explode(sequence(lit(2), "followed_for")))
        .groupBy(weeks_away)
        .agg((return_count / (F.sum("absences") + 1)).alias("return_rate"))
    )


def _get_top_free_agents(
    rostered_players: DataFrame, demand: DataFrame, limit: int
) -> DataFrame:
    """Return each league's top ``limit`` free agents by demand.

    For a league with n rostered players, only the first n + ``limit`` ranks need checking.
    """
    ranks = explode(sequence(lit(1), col("count") + limit)).alias("demand_rank")
    top_players = (
        rostered_players.groupBy(*LEAGUE_KEY)
        .count()
        .select(*LEAGUE_KEY, ranks)
        .join(demand, "demand_rank")
    )
    free_agents = top_players.join(rostered_players, LEAGUE_PLAYER_KEY, "left_anti")
    return first_rows(free_agents, LEAGUE_KEY, ["demand_rank"], limit, "place").select(
        *LEAGUE_PLAYER_KEY
    )
