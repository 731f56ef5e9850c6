"""Persist report datasets for any week and backfill metrics for past weeks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from pennantry.functions.points import total_points, cast_decimals_to_double
from pennantry.functions.results import RECORD_COLUMNS, format_record
from pennantry.keys import LEAGUE_KEY, LEAGUE_TEAM_KEY, LEAGUE_WEEK_KEY, TEAM_WEEK_KEY
from pennantry.operators import box_scores, luck, performers
from pennantry.operators.skew import join_group_values
from pennantry.operators.weeks import (
    get_complete_weeks,
    get_current_weeks,
    restrict_to_weeks,
    get_named_matchups,
)
from pennantry.plans.report.schedule import summarize_sides
from pennantry.runtime import materialize, materialize_as_table
from pennantry.sources.keyed_table import KeyedTable
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.season import LeagueIds, Season, Source

# Maps each dataset in a bundle to the column summed for its control total.
CONTROL_COLUMNS = {
    "current_week": "week_num",
    "luck_chart": "luck_pts",
    "top_performers": "point_total",
    "worst_performers": "point_total",
    "team_scoring": "total",
}


class WeeklyReport:
    """Report datasets for each league's current week, with exact decimal points.

    The current weeks and ranked player totals are materialized once to keep datasets consistent.
    """

    def __init__(self, season: Season):
        self.weeks = materialize_as_table(get_current_weeks(season))
        self._week = restrict_to_weeks(season, self.weeks)
        totals = performers.compute_named_totals(self._week)
        self._columns = totals.columns
        self._ranked = materialize(performers.with_ranks(totals))
        self._days = box_scores.pivot_runs_to_day_columns(
            box_scores.build_daily_score_runs(self._week)
        )
        self._digests = performers.summarize_ranked_performers(
            self._ranked, season.rules
        )

    def by_team(self) -> dict[str, DataFrame]:
        return {
            "top_performers": self._first("best_rank", self._week.rules.top_performers),
            "worst_performers": self._first(
                "worst_rank", self._week.rules.worst_performers
            ),
            "team_scoring": box_scores.build_box_scores(self._days, self._digests),
        }

    def by_matchup(self) -> dict[str, DataFrame]:
        sides = summarize_sides(
            self._week, box_scores.build_team_reports(self._days, self._digests)
        )
        complete_weeks = get_complete_weeks(self._week).withColumn(
            "is_complete", lit(True)
        )
        flagged_sides = join_group_values(
            sides, complete_weeks, LEAGUE_WEEK_KEY, "left"
        ).fillna({"is_complete": False})
        summaries = flagged_sides.select(
            *complete_weeks.columns, *sides.drop(*LEAGUE_WEEK_KEY).columns
        )
        return {
            "matchups": get_named_matchups(self._week),
            "matchup_summaries": summaries,
        }

    def _first(self, rank_column: str, top_n: int) -> DataFrame:
        performer_rank = col(rank_column).cast("long").alias("performer_rank")
        selected_performers = self._ranked.where(col(rank_column) <= top_n).select(
            *self._columns, performer_rank
        )
        return performers.with_team_names(selected_performers, self._week.teams)


def build_report_datasets(season: Season) -> dict[str, DataFrame]:
    """Return the five report datasets keyed by name, with exact decimal points."""
    report = WeeklyReport(season)
    chart = luck.build_chart(luck.compute_standings(season))
    return {"current_week": report.weeks, "luck_chart": chart, **report.by_team()}


def open_on_demand_table(spark: SparkSession, output: str, dataset: str) -> KeyedTable:
    """Open one of the ``report_on_demand`` output tables, partitioned by week."""
    return KeyedTable(
        spark, f"{output}/{dataset}", LEAGUE_WEEK_KEY, partition_by=["week_num"]
    )


def weekly_bundle(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Publish the five report datasets as a single release and return audit totals.

    A rerun replaces the previous release. Returns the row count and a control total per dataset
    and league, read back from storage.
    """
    datasets = build_report_datasets(Season.open(spark, source, league_ids, week))
    release = ReleaseStore(
        spark, resolve_output_folder(spark, output, "weekly_bundle")
    ).publish(datasets)
    control_values = (
        release.read(name)
        .select(lit(name), *LEAGUE_KEY, column)
        .toDF("dataset", *LEAGUE_KEY, "value")
        for name, column in CONTROL_COLUMNS.items()
    )
    return cast_decimals_to_double(
        reduce(DataFrame.union, control_values)
        .groupBy("dataset", *LEAGUE_KEY)
        .agg(count("*").alias("row_count"), total_points("value").alias("value_sum"))
    )


def report_on_demand(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    league_ids: LeagueIds = None,
    week: int | Sequence[int] | None = None,
) -> DataFrame:
    """Write report datasets for the selected leagues and week (past, in progress or unplayed).

    Defaults to every league's current week. Each requested week is a separate run that writes
    ``matchups``, ``top_performers``, ``worst_performers``, ``team_scoring`` and, last,
    ``matchup_summaries``. A run overwrites only the rows for its own leagues and week.
    Returns all stored summaries, with ``is_complete`` as of the time each was computed.
    """
    base_season = Season.open(spark, source, league_ids)
    output = resolve_output_folder(spark, output, "report_on_demand")
    for season in map(
        base_season.for_week, week if isinstance(week, Sequence) else [week]
    ):
        report = WeeklyReport(season)
        for dataset, df in (report.by_team() | report.by_matchup()).items():
            table = open_on_demand_table(spark, output, dataset)
            table.replace(df, _get_overwrite_scope(season, report.weeks, table))
    return cast_decimals_to_double(
        open_on_demand_table(spark, output, "matchup_summaries").read()
    )


def recap_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    weeks_per_step: int = 6,
) -> DataFrame:
    """Backfill report metrics for every complete week, with the standings as of that week.

    League-weeks already in the archive are skipped. The rest are computed and published in
    batches of ``weeks_per_step`` week numbers, so an interrupted run loses at most one batch.
    Each batch scans the player facts once. Returns the full archive.
    """
    season = Season.open(spark, source)
    output_path = resolve_output_folder(spark, output, "recap_backfill")
    archive = KeyedTable(spark, output_path, LEAGUE_WEEK_KEY, partition_by=["week_num"])
    pending = get_complete_weeks(season)
    if archive.exists():
        pending = pending.join(
            archive.read().select(LEAGUE_WEEK_KEY).distinct(), LEAGUE_WEEK_KEY, "anti"
        )
    pending = materialize_as_table(pending)
    week_nums = sorted(
        row.week_num for row in pending.select("week_num").distinct().collect()
    )

    if week_nums or not archive.exists():
        weekly_tallies = materialize(
            luck.compute_weekly_tallies(luck.get_weekly_scores(season))
        )
        for start in range(0, max(len(week_nums), 1), weeks_per_step):
            batch_weeks = pending.where(
                col("week_num").isin(week_nums[start : start + weeks_per_step])
            )
            archive.replace(
                _compute_team_metrics(
                    restrict_to_weeks(season, batch_weeks), weekly_tallies
                )
            )
    return cast_decimals_to_double(archive.read())


def _get_overwrite_scope(
    season: Season, weeks: DataFrame, table: KeyedTable
) -> DataFrame:
    """Return the league-week keys to overwrite.

    An explicitly selected week is also overwritten for leagues that no longer have it scheduled.
    """
    if season.week is None or not table.exists():
        return weeks
    is_in_scope = col("week_num") == season.week
    if season.league_ids is not None:
        is_in_scope &= col("league_id").isin(*season.league_ids)
    return weeks.union(table.read(is_in_scope).select(LEAGUE_WEEK_KEY))


def _compute_team_metrics(season: Season, weekly_tallies: DataFrame) -> DataFrame:
    metric_columns = ["total", "top_hitter_id", "top_pitcher_id", "worst_player_id"]
    summaries = performers.summarize_performers(
        performers.compute_named_totals(season), season.rules
    )
    team_metrics = summaries.join(season.teams, "team_id").select(
        *TEAM_WEEK_KEY, *metric_columns
    )

    def cumulative_sum(column: str) -> Column:
        window = Window.partitionBy(*LEAGUE_TEAM_KEY).orderBy("week_num")
        return zeroifnull(F.sum(column).over(window))

    # Union the inputs so a single window carries the standings forward into weeks without a game.
    return (
        team_metrics.unionByName(weekly_tallies, allowMissingColumns=True)
        .select(
            *TEAM_WEEK_KEY,
            *metric_columns,
            format_record(*map(cumulative_sum, RECORD_COLUMNS)).alias("actual_record"),
            cumulative_sum("luck_pts").alias("luck_pts"),
        )
        .where(col("total").isNotNull())
    )
