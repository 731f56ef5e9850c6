"""Forecasts of matchup outcomes and points, returned alongside the actual values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    percentile,
    try_divide,
    when,
    zeroifnull,
)

from pennantry.functions.facts import is_daily, is_dated_daily
from pennantry.functions.results import game_outcome_score
from pennantry.keys import (
    DAY_COLUMN,
    LEAGUE_KEY,
    LEAGUE_TEAM_KEY,
    LEAGUE_WEEK_KEY,
    TEAM_WEEK_KEY,
)
from pennantry.operators import learning
from pennantry.operators.games import (
    filter_head_to_head,
    get_scored_games,
    unpivot_game_sides,
)
from pennantry.operators.ordering import weight_after, with_positions
from pennantry.operators.skew import join_group_values
from pennantry.operators.weeks import (
    aggregate_by_week,
    get_current_weeks,
    with_weeks_ago,
)
from pennantry.runtime import materialize
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.season import Season, Source


def matchup_win_forecast(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the home win probability and actual outcome for each game in the current week.

    A logistic regression is trained on all earlier games, using the gap between the two teams'
    prior weekly ranks as its feature. Predictions for matchups after the current week are
    published as ``coming_matchups``.
    """
    season = Season.open(spark, source)
    matchups = materialize(_compute_strength_gaps(season))
    weeks_ago = col("weeks_ago")
    outcome = col("outcome")
    training = matchups.where((weeks_ago > 0) & outcome.isNotNull())
    win_probability = learning.fit_logistic(training, outcome, {"gap": 1.5}).alias(
        "home_win_chance"
    )

    forecast_cols = ["matchup_id", *LEAGUE_WEEK_KEY, win_probability]
    releases = ReleaseStore(
        spark, resolve_output_folder(spark, output, "matchup_win_forecast")
    )
    releases.publish(
        {"coming_matchups": matchups.where(weeks_ago < 0).select(forecast_cols)}
    )
    return matchups.where((weeks_ago == 0) & outcome.isNotNull()).select(
        *forecast_cols, outcome
    )


def team_score_forecast(
    spark: SparkSession, source: Source, coverage: float = 0.8
) -> DataFrame:
    """Return each team's predicted and actual points per day for the current week.

    A regression trained on all earlier weeks estimates how much of a team's edge over its league
    persists into the next week. The prediction interval (``low`` to ``high``) contains a
    ``coverage`` fraction of the training residuals.
    """
    season = Season.open(spark, source)
    scores = learning.prepare_score_measures(season.team_facts.where(is_daily()))
    totals = aggregate_by_week(
        scores, season.schedule, TEAM_WEEK_KEY, **learning.SCORE_AGGREGATES
    )
    form_features = learning.build_form_features(
        totals, LEAGUE_KEY, "team_id", "week_num"
    )
    features = materialize(with_weeks_ago(form_features, get_current_weeks(season)))
    training = features.where(col("weeks_ago") > 0)
    predicted_edge = learning.fit_linear(
        training, col("actual_edge"), learning.FORM_PRIOR
    )

    # Clipping and rounding leave at most 2001 distinct residuals, so exact percentiles are cheap.
    residual = F.round(learning.clip_edge(col("actual_edge") - predicted_edge), 2)
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    lower_offset, upper_offset = training.agg(percentile(residual, quantiles)).first()[
        0
    ] or (-0.5, 0.5)
    return features.where(col("weeks_ago") == 0).select(
        *LEAGUE_TEAM_KEY,
        "week_num",
        learning.edge_to_points(predicted_edge).alias("predicted"),
        learning.edge_to_points(predicted_edge + min(lower_offset, 0.0)).alias("low"),
        learning.edge_to_points(predicted_edge + max(upper_offset, 0.0)).alias("high"),
        "actual",
    )


def player_points_forecast(
    spark: SparkSession, source: Source, held_out_days: int = 7
) -> DataFrame:
    """Return each player's predicted and actual points per appearance in the holdout period.

    The last ``held_out_days`` days are held out, and earlier days are bucketed into periods of
    the same length. A regression trained on those periods estimates how much of a player's edge
    over others at the same position persists into the next period.
    """
    season = Season.open(spark, source)
    scores = learning.prepare_score_measures(
        season.player_facts.where(is_dated_daily() & season.rules.is_available())
    )
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in learning.SCORE_AGGREGATES.items()
    ]
    has_pitched = bool_or(season.rules.is_pitching()).alias("is_pitcher")
    player_days = materialize(
        scores.groupBy("player_id", DAY_COLUMN).agg(*agg_exprs, has_pitched)
    )
    last_day = player_days.agg(F.max(DAY_COLUMN)).first()[0] or 0

    # The holdout is period 0; earlier periods are numbered -1, -2, and so on.
    period = ceil((col(DAY_COLUMN).cast("long") - last_day) / held_out_days)
    is_pitcher = bool_or(col("is_pitcher") & (period < 0)).over(
        Window.partitionBy("player_id")
    )
    totals = materialize(
        player_days.withColumns({"period": period, "is_pitcher": is_pitcher})
        .groupBy("is_pitcher", "player_id", "period")
        .agg(*agg_exprs)
    )
    features = materialize(
        learning.build_form_features(totals, ["is_pitcher"], "player_id", "period")
    )
    training = features.where(col("period") < 0)
    predicted_edge = learning.fit_linear(
        training, col("actual_edge"), learning.FORM_PRIOR
    )
    return features.where(col("period") == 0).select(
        "player_id",
        "history_rows",
        learning.edge_to_points(predicted_edge).alias("predicted"),
        "actual",
    )


def _compute_strength_gaps(season: Season) -> DataFrame:
    """Return each matchup's pre-game strength gap (home minus away) and its outcome, if any."""
    results = get_scored_games(season).select(
        "matchup_id", "home_points", "away_points"
    )
    matchups = filter_head_to_head(season.schedule).join(results, "matchup_id", "left")
    points = col("points")
    ranked = with_positions(
        with_weeks_ago(unpivot_game_sides(matchups), get_current_weeks(season)),
        LEAGUE_WEEK_KEY,
        [points],
        {"rows": points.isNotNull().cast("int")},
    ).transform(materialize)

    # Scale weekly ranks from -1 (lowest score) to 1 (highest) to limit the effect of outliers.
    normalized_rank = when(
        points.isNotNull() & (col("weeks_ago") > 0),
        try_divide(col("rows_before") - weight_after(), col("rows_total") - 1),
    )
    history_window = Window.partitionBy(*LEAGUE_TEAM_KEY).orderBy("week_num")
    history_window = history_window.rangeBetween(Window.unboundedPreceding, -1)
    strength = zeroifnull(F.sum("standings").over(history_window)) / (
        zeroifnull(F.sum("scores").over(history_window)) + learning.SHRINKAGE_PERIODS
    )
    # Pre-aggregate so the window sees one row per team-week, regardless of matchup count.
    strengths = (
        ranked.groupBy(*TEAM_WEEK_KEY)
        .agg(
            F.sum(normalized_rank).alias("standings"),
            count(normalized_rank).alias("scores"),
        )
        .select(*TEAM_WEEK_KEY, strength.alias("strength"))
    )
    is_home = col("is_home")
    return (
        join_group_values(ranked, strengths, TEAM_WEEK_KEY)
        .groupBy("matchup_id", *LEAGUE_WEEK_KEY, "weeks_ago")
        .agg(
            F.sum(when(is_home, 1).otherwise(-1) * col("strength")).alias("gap"),
            F.max(when(is_home, game_outcome_score("points", "opponent_points"))).alias(
                "outcome"
            ),
        )
    )
