"""Move inactive leagues from the live tables to an archive."""

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pennantry.functions.points import sum_points, cast_decimals_to_double
from pennantry.functions.times import timestamp_literal
from pennantry.keys import LEAGUE_KEY
from pennantry.operators.skew import skew_join_lookup
from pennantry.operators.weeks import scheduled_sides
from pennantry.runtime import materialize_as_table, temporary_tables
from pennantry.sources.releases import Release, ReleaseStore, resolve_output_folder
from pennantry.sources.schemas import PLAYER_FACTS, TEAM_FACTS
from pennantry.sources.season import Season, Source

# Tables whose rows are linked to a league through matchup_id.
MATCHUP_KEYED_TABLES = (TEAM_FACTS, PLAYER_FACTS, "score_correction")
INACTIVITY_PERIOD = timedelta(days=30)


def league_retirement(
    spark: SparkSession,
    source: Source,
    cut_off: datetime | None = None,
    live: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Split the tables into a live store and an archive of inactive leagues.

    A known league is archived if it is inactive and has no facts loaded at or after ``cut_off``
    (default: 30 days ago). Its matchups, facts and corrections are archived unchanged. A team is
    written to each store that references it; unreferenced teams stay in the live store.

    The source may be the live store itself, since the archive retains leagues no longer in the
    source. The archive is published first, so an interrupted run loses no data. Returns row counts
    and point totals by store, table and league. The league is null for teams and unknown matchups.
    """
    season = Season.open(spark, source)
    cut_off = cut_off or datetime.now(timezone.utc) - INACTIVITY_PERIOD
    live_store = ReleaseStore(spark, resolve_output_folder(spark, live, "live"))
    archive_store = ReleaseStore(
        spark, resolve_output_folder(spark, archive, "archive")
    )
    if live_store.folder == archive_store.folder:
        raise ValueError("The live store and the archive need folders of their own")
    with temporary_tables(
        spark
    ), live_store.draft() as live_draft, archive_store.draft() as archive_draft:
        archive_tables, live_tables = _split_tables_by_league(
            season, _find_leagues_to_retire(season, cut_off)
        )
        teams = all_teams = season.table("team")
        if release := archive_store.latest():
            previous_archive = Season(spark, release.read)
            _, retained_tables = _split_tables_by_league(
                previous_archive, season.leagues
            )
            archive_tables = {
                table: df.unionByName(retained_tables[table])
                for table, df in archive_tables.items()
            }
            all_teams = teams.unionByName(
                previous_archive.table("team").join(teams, "team_id", "left_anti")
            )
        archive_draft.write(archive_tables)
        live_draft.write(live_tables)
        archive_team_ids = materialize_as_table(_get_referenced_teams(archive_draft))
        archive_only_team_ids = archive_team_ids.join(
            _get_referenced_teams(live_draft), "team_id", "left_anti"
        )
        archive_draft.write(
            {"team": all_teams.join(archive_team_ids, "team_id", "left_semi")}
        )
        live_draft.write(
            {"team": teams.join(archive_only_team_ids, "team_id", "left_anti")}
        )
    return cast_decimals_to_double(
        _summarize_store("live", live_draft).union(
            _summarize_store("archive", archive_draft)
        )
    )


def _find_leagues_to_retire(season: Season, cut_off: datetime) -> DataFrame:
    is_recent = col("loaded_at") >= timestamp_literal(cut_off)
    fact_tables = (season.team_facts, season.player_facts)
    recent_matchups = reduce(
        DataFrame.union,
        (df.where(is_recent).select("matchup_id") for df in fact_tables),
    )
    recent_leagues = (
        season.schedule.join(recent_matchups.distinct(), "matchup_id")
        .select(LEAGUE_KEY)
        .distinct()
    )
    inactive_leagues = season.leagues.where(~col("is_active").eqNullSafe(1))
    return inactive_leagues.join(recent_leagues, LEAGUE_KEY, "left_anti")


def _split_tables_by_league(
    season: Season, leagues: DataFrame
) -> list[Mapping[str, DataFrame]]:
    """Return two mappings keyed by table name: rows belonging to ``leagues``, and all other rows."""
    leagues = materialize_as_table(leagues.select(LEAGUE_KEY))
    matchup_ids = skew_join_lookup(
        season.schedule, leagues, LEAGUE_KEY, "left_semi"
    ).select("matchup_id")
    lookups = dict.fromkeys(("league", "matchup"), leagues)
    lookups |= dict.fromkeys(MATCHUP_KEYED_TABLES, materialize_as_table(matchup_ids))

    def filter_table(table: str, how: str) -> DataFrame:
        df = season.table(table)
        return skew_join_lookup(df, lookups[table], lookups[table].columns, how).select(
            df.columns
        )

    return [
        {table: filter_table(table, how) for table in lookups}
        for how in ("left_semi", "left_anti")
    ]


def _get_referenced_teams(release: Release) -> DataFrame:
    scheduled_teams = scheduled_sides(Season(release.spark, release.read).schedule)
    team_ids = (
        df.select("team_id")
        for df in (scheduled_teams, *map(release.read, MATCHUP_KEYED_TABLES))
    )
    return reduce(DataFrame.union, team_ids).distinct()


def _summarize_store(store_name: str, release: Release) -> DataFrame:
    def read_labeled_rows(table: str, *columns: str) -> DataFrame:
        labels = lit(table).alias("table_name"), lit(1).alias("row_count")
        return release.read(table).select(*labels, *columns)

    def aggregate_totals(df: DataFrame, key: str) -> DataFrame:
        totals = F.sum("row_count").alias("row_count"), sum_points().alias("points")
        return df.groupBy("table_name", key).agg(*totals)

    facts = reduce(
        DataFrame.union,
        (
            read_labeled_rows(table, "matchup_id", "points")
            for table in MATCHUP_KEYED_TABLES
        ),
    )
    matchup_leagues = release.read("matchup").select("matchup_id", *LEAGUE_KEY)
    combined = aggregate_totals(facts, "matchup_id").join(
        matchup_leagues, "matchup_id", "left"
    )
    for dimension in (
        read_labeled_rows("league", *LEAGUE_KEY),
        read_labeled_rows("matchup", *LEAGUE_KEY),
        read_labeled_rows("team"),
    ):
        combined = combined.unionByName(dimension, allowMissingColumns=True)
    totals = aggregate_totals(combined, "league_id").withColumnRenamed(
        "points", "point_sum"
    )
    return totals.select(lit(store_name).alias("store"), "*")
