"""League standings, playoff status and cross-league rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    desc,
    explode,
    lag,
    lead,
    pmod,
    when,
)

from pennantry.functions.points import sum_points, cast_decimals_to_double
from pennantry.functions.results import RECORD_COLUMNS, count_wins_losses_ties
from pennantry.keys import LEAGUE_KEY, LEAGUE_TEAM_KEY, LEAGUE_WEEK_KEY, TEAM_WEEK_KEY
from pennantry.operators.games import (
    get_scored_games,
    unpivot_game_sides,
    compute_standings_to_date,
)
from pennantry.operators.ordering import (
    first_rows,
    medians,
    weight_after,
    with_positions,
)
from pennantry.operators.skew import join_group_values, count_copies
from pennantry.operators.weeks import get_current_weeks
from pennantry.runtime import materialize
from pennantry.sources.season import Season, Source

BASELINE_STRENGTH = 10_000


def standings_by_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return each league's standings and rank changes after every week with a game.

    Teams are ranked by standings points (2 per win, 1 per tie), then points scored, then team id.
    A team appears from its first game onward, with totals forward-filled for weeks it did not play.
    """
    games = materialize(get_scored_games(Season.open(spark, source)))
    league_weeks = games.groupBy(*LEAGUE_KEY).agg(
        collect_set("week_num").alias("weeks")
    )
    team_window = Window.partitionBy(*LEAGUE_TEAM_KEY).orderBy("week_num")
    metric_cols = [*RECORD_COLUMNS, "points_for"]
    running_totals = (
        unpivot_game_sides(games)
        .groupBy(*TEAM_WEEK_KEY)
        .agg(*count_wins_losses_ties(), sum_points().alias("points_for"))
        .select(
            *LEAGUE_TEAM_KEY,
            col("week_num").alias("since"),
            lead("week_num").over(team_window).alias("until"),
            *(F.sum(name).over(team_window).alias(name) for name in metric_cols),
        )
    )
    valid_from = col("since")
    valid_to = col("until")
    covered_weeks = F.filter(
        "weeks",
        lambda week: (week >= valid_from) & (valid_to.isNull() | (week < valid_to)),
    )
    standings = join_group_values(running_totals, league_weeks, LEAGUE_KEY).select(
        *LEAGUE_TEAM_KEY, explode(covered_weeks).alias("week_num"), *metric_cols
    )
    sort_keys = [-(2 * col("wins") + col("ties")), -col("points_for"), "team_id"]
    return cast_decimals_to_double(
        with_positions(standings, LEAGUE_WEEK_KEY, sort_keys)
        .select(*TEAM_WEEK_KEY, *metric_cols, (col("rows_before") + 1).alias("place"))
        .withColumn("places_gained", lag("place").over(team_window) - col("place"))
    )


def playoff_race(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's playoff (top-four) status after the current week.

    A team has ``clinched`` if fewer than four others can still reach its ``table_points``. It is
    ``eliminated`` if four teams already exceed its ``best_case``, and ``open`` otherwise.
    """
    season = Season.open(spark, source)
    standings = materialize(
        compute_standings_to_date(
            season.schedule,
            unpivot_game_sides(get_scored_games(season)),
            get_current_weeks(season),
        )
        .drop("points_for")
        .withColumn("best_case", col("table_points") + 2 * col("remaining"))
    )

    def get_nth_largest(column: str, n: int, output_col: str) -> DataFrame:
        top_teams = first_rows(standings, LEAGUE_KEY, [desc(column)], n, "place")
        nth_value = when(count("*") == n, F.min(column))
        return top_teams.groupBy(*LEAGUE_KEY).agg(nth_value.alias(output_col))

    # A team's own best_case is always at least its table_points, so offset that cutoff by one rank.
    playoff_spots = season.rules.playoff_teams
    cutoffs = get_nth_largest("best_case", playoff_spots + 1, "best_outsider").join(
        get_nth_largest("table_points", playoff_spots, "last_berth"), LEAGUE_KEY
    )
    clinch_cutoff = col("best_outsider")
    status = (
        when(clinch_cutoff.isNull() | (clinch_cutoff < col("table_points")), "clinched")
        .when(col("last_berth") > col("best_case"), "eliminated")
        .otherwise("open")
    )
    return join_group_values(standings, cutoffs, LEAGUE_KEY).select(
        *standings.columns, status.alias("status")
    )


def cross_league_ranking(
    spark: SparkSession, source: Source, min_games: int = 3
) -> DataFrame:
    """Rank teams across all leagues, normalizing for scoring scale and week length.

    ``par`` is the median score per league and week. ``strength`` is a team's points divided by the
    total par of its games, scaled so that 10000 equals par. Equal strengths share a rank.
    """
    scores = unpivot_game_sides(
        materialize(get_scored_games(Season.open(spark, source)))
    )
    weekly_medians = medians(scores, LEAGUE_WEEK_KEY, "points", "par")
    scaled_points = col("points_for") * BASELINE_STRENGTH
    par_points = col("par_points")
    floored_strength = call_function(
        "div", scaled_points - pmod(scaled_points, par_points), par_points
    )
    team_strengths = materialize(
        join_group_values(scores, weekly_medians, LEAGUE_WEEK_KEY)
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            count("*").alias("games"),
            sum_points().alias("points_for"),
            F.sum("par").alias("par_points"),
        )
        .where((col("games") >= min_games) & (par_points > 0))
        .withColumn("strength", floored_strength)
    )
    histogram = count_copies(team_strengths.select("strength"))
    ranks = with_positions(histogram, [], ["strength"], {"rows": col("copies")}).select(
        "strength",
        (weight_after() + 1).alias("overall_rank"),
        (col("rows_before") / col("rows_total")).alias("share_below"),
    )
    return cast_decimals_to_double(
        join_group_values(team_strengths, ranks, ["strength"])
    )
