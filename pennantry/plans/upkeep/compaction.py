"""Compact the fact tables by removing duplicate and superseded rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pennantry.functions.facts import latest_version
from pennantry.functions.points import cast_decimals_to_double
from pennantry.keys import PLAYER_DAY_KEY, TEAM_DAY_KEY
from pennantry.operators.repeats import split_duplicate_candidates
from pennantry.runtime import materialize_as_table, temporary_tables
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.schemas import PLAYER_FACTS, SCHEMAS, TEAM_FACTS
from pennantry.sources.season import Season, Source


def player_facts_compaction(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the player facts, keeping only the latest version of each player-day or player-week.

    The latest load wins even if its points are null; ties are broken by the highest points, slot
    and league. ``versions`` is the number of source rows per key. Returns the published table.
    """
    with temporary_tables(spark):
        return _publish_table(
            PLAYER_FACTS, get_latest_player_facts(Season.open(spark, source)), output
        )


def team_facts_compaction(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the team facts, keeping only the latest version of each team-day or team-week.

    Duplicate team facts inflate game counts in the luck chart and shift the days of a box score;
    reports that read this copy avoid both. Returns the published table, including ``versions``.
    """
    with temporary_tables(spark):
        latest = _deduplicate_facts(
            Season.open(spark, source),
            TEAM_FACTS,
            TEAM_DAY_KEY,
            ["points", "league_id"],
        )
        return _publish_table(TEAM_FACTS, latest, output)


def get_latest_player_facts(season: Season, mark: Column | None = None) -> DataFrame:
    tie_breakers = ["points", "lineup_slot_id", "league_id"]
    return _deduplicate_facts(season, PLAYER_FACTS, PLAYER_DAY_KEY, tie_breakers, mark)


def _deduplicate_facts(
    season: Season,
    table: str,
    keys: list[str],
    tie_breakers: list[str],
    mark: Column | None = None,
) -> DataFrame:
    """Return the latest version of each fact. Facts known to be unique skip the aggregation.

    If ``mark`` is given, ``is_marked`` flags the output rows that match it. They are materialized
    with the deduplicated rows, so deduplication runs once and marked rows need no extra scan.
    """
    unique, candidates = split_duplicate_candidates(
        season.table(table).select(SCHEMAS[table].names), keys, mark
    )
    deduplicated = (
        candidates.groupBy(*keys, "agg_type")
        .agg(latest_version(*tie_breakers).alias("kept"), count("*").alias("versions"))
        .select("*", "kept.*")
        .select(*SCHEMAS[table].names, "versions")
    )
    unique = unique.withColumn("versions", lit(1))
    if mark is not None:
        deduplicated = materialize_as_table(deduplicated).withColumn(
            "is_marked", mark.eqNullSafe(True)
        )
        unique = unique.withColumn("is_marked", lit(False))
    return deduplicated.union(unique)


def _publish_table(table: str, df: DataFrame, output: str | None) -> DataFrame:
    spark = df.sparkSession
    releases = ReleaseStore(spark, resolve_output_folder(spark, output, "compaction"))
    return cast_decimals_to_double(releases.publish({table: df}).read(table))
