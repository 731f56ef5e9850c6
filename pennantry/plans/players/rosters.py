"""Player ownership and roster history derived from daily lineups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    dense_rank,
    exists,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    zeroifnull,
)

from pennantry.functions.facts import (
    calendar_period,
    count_days,
    day_bitmap_columns,
    explode_day_bitmap,
    is_daily,
    is_dated_daily,
)
from pennantry.functions.points import total_points, cast_decimals_to_double
from pennantry.keys import (
    DAY_COLUMN,
    TEAM_PLAYER_KEY,
    LEAGUE_KEY,
    LEAGUE_PLAYER_KEY,
    LEAGUE_TEAM_KEY,
    PLAYER_DAY_KEY,
    TEAM_WEEK_KEY,
)
from pennantry.operators.performers import best_player, filter_scoring_facts
from pennantry.operators.sizes import materialize_with_broadcast_hint
from pennantry.operators.skew import join_group_values
from pennantry.operators.weeks import (
    aggregate_by_week,
    aggregate_by_week_partitioned,
    with_week,
)
from pennantry.runtime import materialize
from pennantry.sources.season import Season, Source


def player_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Count the teams rostering and starting each player across all leagues, per seven-day period.

    ``holding_change`` is the change from the previous period and is null in the first period.
    """
    season = Season.open(spark, source)
    daily_facts = season.player_facts.where(
        is_daily() & (col(DAY_COLUMN) >= 1)
    ).withColumn("period", calendar_period())
    active_teams = daily_facts.groupBy("period").agg(
        count_distinct("team_id").alias("active_teams")
    )
    ownership = (
        daily_facts.groupBy("period", "player_id", "team_id")
        .agg(bool_or(season.rules.is_started()).alias("started"))
        .groupBy("period", "player_id")
        .agg(
            count("*").alias("teams_holding"),
            count_if("started").alias("teams_starting"),
        )
    )
    teams_holding = col("teams_holding")
    prev_period_window = (
        Window.partitionBy("player_id").orderBy("period").rangeBetween(-1, -1)
    )
    holding_change = teams_holding - zeroifnull(
        F.sum(teams_holding).over(prev_period_window)
    )
    return join_group_values(ownership, active_teams, ["period"]).select(
        *ownership.columns,
        (teams_holding / col("active_teams")).alias("held_share"),
        when(col("period") > 1, holding_change).alias("holding_change"),
    )


def approx_player_reach(
    spark: SparkSession, source: Source, sketch_bits: int = 13
) -> DataFrame:
    """Estimate the number of distinct teams and leagues that started each player this season.

    Theta sketches retain the ``2 ** sketch_bits`` smallest hashes, so counts up to that size are
    exact and larger ones have about 1% error. Duplicates and row order do not affect the estimates.
    """

    def estimate_distinct_count(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, sketch_bits))

    return (
        filter_scoring_facts(Season.open(spark, source))
        .groupBy("player_id")
        .agg(
            count("*").alias("row_count"),
            estimate_distinct_count("team_id").alias("teams"),
            estimate_distinct_count("league_id").alias("leagues"),
        )
    )


def roster_stints(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stint of consecutive weeks that a player spent on a team, in any slot.

    ``is_current`` is true if the stint includes the latest week for which the team has a lineup.
    """
    season = Season.open(spark, source)
    player_weeks = aggregate_by_week_partitioned(
        LEAGUE_TEAM_KEY,
        _get_rostered_days(season).withColumns(day_bitmap_columns()),
        season.schedule,
        [*TEAM_WEEK_KEY, "player_id", "day_block"],
        points=total_points,
        day_bits=bit_or,
    )
    week = col("week_num")
    # Gaps and islands: the week number minus its dense rank is constant across consecutive weeks.
    stint_id = week.cast("long") - dense_rank().over(
        Window.partitionBy(*TEAM_PLAYER_KEY).orderBy(week)
    )
    is_latest_week = week == F.max(week).over(Window.partitionBy(*LEAGUE_TEAM_KEY))
    agg_exprs = [
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
        total_points("point_total").alias("point_total"),
        bool_or("is_current").alias("is_current"),
    ]
    return cast_decimals_to_double(
        player_weeks.rows.withColumn("is_current", is_latest_week)
        .withColumn("stint", stint_id)
        .withColumns(
            {"first_week": week, "last_week": week, "point_total": col("points")}
        )
        .groupBy(*TEAM_PLAYER_KEY, "stint", "day_block")
        .agg(*agg_exprs, bit_or("day_bits").alias("day_bits"))
        .groupBy(*TEAM_PLAYER_KEY, "stint")
        .agg(*agg_exprs, count_days().alias("days"))
        .select(
            *TEAM_PLAYER_KEY,
            "first_week",
            "last_week",
            "days",
            "point_total",
            "is_current",
        )
    )


def pickup_value(
    spark: SparkSession, source: Source, opening_days: int = 7
) -> DataFrame:
    """Split each team's points between its opening roster and pickups, and find its best pickup.

    A pickup is a player who first appears at least ``opening_days`` after the team's first day.
    """
    season = Season.open(spark, source)
    rostered_days = (
        _get_rostered_days(season)
        .withColumnRenamed(DAY_COLUMN, "first_day")
        .dropna(subset="first_day")
    )
    player_totals = aggregate_by_week_partitioned(
        LEAGUE_TEAM_KEY,
        rostered_days,
        season.schedule,
        TEAM_PLAYER_KEY,
        points=total_points,
        first_day=F.min,
    ).rows
    team_first_day = (
        F.min("first_day").over(Window.partitionBy(*LEAGUE_TEAM_KEY)).cast("long")
    )
    is_pickup = col("is_pickup")
    points = col("points")
    best_pickup = best_player(is_pickup)
    return cast_decimals_to_double(
        player_totals.withColumn(
            "is_pickup", col("first_day") >= team_first_day + opening_days
        )
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            count_if(is_pickup).alias("pickups"),
            total_points(when(~is_pickup, points)).alias("opening_points"),
            total_points(when(is_pickup, points)).alias("pickup_points"),
            best_pickup["player_id"].alias("best_pickup_id"),
            best_pickup["points"].alias("best_pickup_points"),
        )
    )


def player_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Detect player moves between teams within a league and flag the trades.

    Only days on which exactly one team rosters the player are considered. A move is a trade if
    another player moved the opposite way between the same two teams in an overlapping day range.
    """
    season = Season.open(spark, source)
    daily_facts = season.player_facts.where(is_dated_daily()).withColumns(
        day_bitmap_columns()
    )
    roster_bitmaps = materialize(
        aggregate_by_week(
            daily_facts,
            season.schedule,
            [*TEAM_PLAYER_KEY, "day_block"],
            day_bits=bit_or,
        )
    )
    has_multiple_teams = (F.min("team_id") != F.max("team_id")).alias("is_shared")

    # Most players stay on one team, so only explode the day bitmaps of multi-team players.
    multi_team_players = (
        roster_bitmaps.groupBy(*LEAGUE_PLAYER_KEY)
        .agg(has_multiple_teams)
        .where("is_shared")
    )
    player_window = Window.partitionBy(*LEAGUE_PLAYER_KEY).orderBy(DAY_COLUMN)
    moves = (
        join_group_values(
            roster_bitmaps, multi_team_players, LEAGUE_PLAYER_KEY, "left_semi"
        )
        .select(*TEAM_PLAYER_KEY, explode_day_bitmap())
        .groupBy(*LEAGUE_PLAYER_KEY, DAY_COLUMN)
        .agg(F.min("team_id").alias("team_id"), has_multiple_teams)
        .where(~col("is_shared"))
        .select(
            *LEAGUE_PLAYER_KEY,
            lag("team_id").over(player_window).alias("from_team_id"),
            col("team_id").alias("to_team_id"),
            lag(DAY_COLUMN).over(player_window).alias("last_day"),
            col(DAY_COLUMN).alias("first_day"),
        )
        .where(col("from_team_id") != col("to_team_id"))
    )

    # A player's own moves never overlap, so any overlapping move belongs to another player.
    def is_reciprocal_move(other_move: Column) -> Column:
        return (
            (other_move["from_team_id"] == col("to_team_id"))
            & (other_move["last_day"] < col("first_day"))
            & (col("last_day") < other_move["first_day"])
        )

    team_columns = ["from_team_id", "to_team_id"]
    team_pair_window = Window.partitionBy(
        *LEAGUE_KEY, least(*team_columns), greatest(*team_columns)
    )
    move_intervals = collect_set(struct("from_team_id", "last_day", "first_day")).over(
        team_pair_window
    )
    return moves.withColumn("spans", move_intervals).select(
        *moves.columns, exists("spans", is_reciprocal_move).alias("is_trade")
    )


def trade_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's net points from trades, with one row per team and trade partner.

    Each time a player is traded, they contribute the points they scored for the new team from the
    day of the trade until their next move. ``balance`` is the points scored by the players a team
    received minus the points scored by the players it traded away.
    """
    season = Season.open(spark, source)
    next_move_day = lead("first_day").over(
        Window.partitionBy(*LEAGUE_PLAYER_KEY).orderBy("first_day")
    )
    acquisitions = materialize_with_broadcast_hint(
        player_moves(spark, season)
        .withColumn("next_move", next_move_day)
        .where("is_trade")
        .withColumnsRenamed(
            {"to_team_id": "team_id", "from_team_id": "partner_team_id"}
        )
        .select(*TEAM_PLAYER_KEY, "partner_team_id", "first_day", "next_move")
    )
    traded_player_days = (
        filter_scoring_facts(season)
        .groupBy(*PLAYER_DAY_KEY)
        .agg(total_points().alias("points"))
        .join(acquisitions, ["team_id", "player_id"], "left_semi")
    )
    post_trade_scores = (
        with_week(traded_player_days, season.schedule)
        .join(acquisitions, TEAM_PLAYER_KEY)
        .where(col(DAY_COLUMN) >= col("first_day"))
        .where(col("next_move").isNull() | (col(DAY_COLUMN) < col("next_move")))
    )
    trade_sides = [
        struct(
            col(team_column).alias("team_id"),
            col(partner_column).alias("partner_team_id"),
            lit(team_column == "team_id").alias("is_gain"),
        )
        for team_column, partner_column in (
            ("team_id", "partner_team_id"),
            ("partner_team_id", "team_id"),
        )
    ]
    is_gain = col("is_gain")
    is_acquisition = col(DAY_COLUMN).isNull()
    points = col("points")
    return cast_decimals_to_double(
        acquisitions.unionByName(post_trade_scores, allowMissingColumns=True)
        .select(*LEAGUE_KEY, DAY_COLUMN, points, inline(array(trade_sides)))
        .groupBy(*LEAGUE_TEAM_KEY, "partner_team_id")
        .agg(
            count_if(is_acquisition & is_gain).alias("players_received"),
            count_if(is_acquisition & ~is_gain).alias("players_given"),
            total_points(when(is_gain, points)).alias("points_received"),
            total_points(when(~is_gain, points)).alias("points_given"),
        )
        .withColumn("balance", col("points_received") - col("points_given"))
    )


def _get_rostered_days(season: Season) -> DataFrame:
    """Return daily player facts for all slots, with points set to null for non-scoring slots."""
    starter_points = when(season.rules.is_started(), col("points"))
    return season.player_facts.where(is_daily()).withColumn("points", starter_points)
