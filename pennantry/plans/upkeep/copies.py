"""Full snapshots and samples of the source tables. Other jobs can use either as a source."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, IntegralType, StructField, TimestampType

from pennantry.keys import LEAGUE_KEY, LEAGUE_WEEK_KEY
from pennantry.operators.ordering import with_positions
from pennantry.operators.sizes import has_small_inputs
from pennantry.operators.skew import join_group_values, skew_join_lookup
from pennantry.operators.weeks import (
    aggregate_by_week,
    by_matchup,
    is_complete,
    scheduled_sides,
    count_week_days,
)
from pennantry.runtime import (
    materialize,
    materialize_as_table,
    ensure_repeatable_reads,
    temporary_tables,
    concurrent_partition_writes,
)
from pennantry.sources import layout
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.schemas import PLAYER_FACTS, REPORT_TABLES, TEAM_FACTS
from pennantry.sources.season import Season, Source

MAX_SMALL_TEAMS = 8
MAX_MEDIUM_TEAMS = 12
# Each task writes one file per grain and week, so give it more rows to limit the file count.
SHARES_PER_WRITER = 4


def source_snapshot(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    extra_tables: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Copy the report's six tables from a database or exported files into a validated snapshot.

    A missing column or type mismatch fails the job before anything is written, and the snapshot
    is published only once all tables are complete. ``extra_tables`` are also copied, such as
    ``league`` for the recaps. Returns the row, null and exact distinct counts of every column.

    Facts are partitioned by grain and week, and each week's day count is precomputed,
    so a weekly report can identify and read its week without scanning other weeks' facts.
    With ``buckets``, the schedule and facts are bucketed by matchup, avoiding the largest shuffle
    in downstream jobs. Each bucket is read by one task, so compact heavily duplicated facts first.
    """
    season = Season.open(spark, source, check=True)
    tables = {table: season.table(table) for table in (*REPORT_TABLES, *extra_tables)}
    releases = ReleaseStore(
        spark, resolve_output_folder(spark, output, "source_snapshot")
    )
    with releases.draft(buckets=buckets) as release, temporary_tables(spark):
        facts = {table: tables.pop(table) for table in (TEAM_FACTS, PLAYER_FACTS)}
        release.write({**tables, "matchup": _with_age(season)})
        ages = release.read("matchup").select("matchup_id", layout.AGE_COLUMN)
        # Keep one age per matchup so duplicate schedule rows can't fan out facts in the join.
        ages = ages.groupBy("matchup_id").agg(
            F.max(layout.AGE_COLUMN).alias(layout.AGE_COLUMN)
        )
        # Materialize so the join doesn't inherit this aggregation's partition count.
        ages = materialize_as_table(ages)
        partitioned_facts = {
            table: _with_partition_columns(df, ages, buckets)
            for table, df in facts.items()
        }
        with concurrent_partition_writes(spark):
            release.write(partitioned_facts, layout.PARTITION_COLUMNS)
    snapshot = Season(spark, release.read)
    profiles = (
        _profile_table(table, snapshot.table(table)) for table in (*tables, *facts)
    )
    return reduce(DataFrame.union, profiles)


def league_sample(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    one_in: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Write a deterministic sample of leagues, stratified by size, with all their rows.

    Within each size class, leagues are ordered by a seeded hash of their id and the first
    ``1 / one_in`` of them, rounded up, are selected. The sample contains their matchups and facts,
    plus the referenced teams and players. Returns the sampled leagues with their player fact counts.
    """
    season = Season.open(spark, source)
    sampled_leagues = materialize(_sample_leagues(season.schedule, one_in, seed))
    with ReleaseStore(
        spark, resolve_output_folder(spark, output, "league_sample")
    ).draft() as release:
        sample = Season(spark, release.read)
        release.write(
            {
                "matchup": _filter_referenced_rows(
                    season.table("matchup"), sampled_leagues, "league_id"
                )
            }
        )
        release.write(
            {
                table: _filter_referenced_rows(
                    season.table(table), sample.schedule, "matchup_id"
                )
                for table in (TEAM_FACTS, PLAYER_FACTS)
            }
        )
        team_id_sources = (
            scheduled_sides(sample.schedule),
            sample.team_facts,
            sample.player_facts,
        )
        team_ids = reduce(
            DataFrame.union, (df.select("team_id") for df in team_id_sources)
        )
        player_ids = sample.player_facts.select("player_id")
        release.write(
            {
                "team": _filter_referenced_rows(
                    season.table("team"), team_ids.distinct(), "team_id"
                ),
                "player": _filter_referenced_rows(
                    season.table("player"), player_ids.distinct(), "player_id"
                ),
            }
        )
    player_facts = sample.player_facts.withColumn("player_rows", lit(1))
    fact_counts = aggregate_by_week(
        player_facts, sample.schedule, LEAGUE_KEY, player_rows=F.sum
    )
    return sampled_leagues.join(fact_counts, LEAGUE_KEY, "left").fillna(
        {"player_rows": 0}
    )


def _with_age(season: Season) -> DataFrame:
    week = col("week_num")
    current_week = F.max(when(is_complete(season), week)).over(
        Window.partitionBy(*LEAGUE_KEY)
    )
    weeks = count_week_days(season).select(
        *LEAGUE_WEEK_KEY, "num_days", current_week.cast("long") - week
    )
    join_keys = [*LEAGUE_KEY, "matchup_period_id"]
    weeks = weeks.toDF(*join_keys, layout.WEEK_DAYS_COLUMN, layout.AGE_COLUMN)
    matchups = join_group_values(season.table("matchup"), weeks, join_keys, "left")
    return matchups.withColumn(
        layout.AGE_COLUMN, layout.age_partition_value(col(layout.AGE_COLUMN))
    )


def _with_partition_columns(
    facts: DataFrame, ages: DataFrame, buckets: int | None
) -> DataFrame:
    """Add grain and age partition columns, repartitioning large unbucketed inputs by matchup."""
    if buckets or has_small_inputs(facts):
        facts_with_age = skew_join_lookup(facts, ages, ["matchup_id"], "left")
    else:
        facts_with_age = by_matchup(
            ensure_repeatable_reads(facts), ages, "left", SHARES_PER_WRITER
        ).rows
    partition_columns = {
        layout.GRAIN_COLUMN: layout.grain_partition_value(),
        layout.AGE_COLUMN: layout.age_partition_value(col(layout.AGE_COLUMN)),
    }
    return facts_with_age.withColumns(partition_columns).select(
        *facts.columns, *partition_columns
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    """Profile all columns in one scan by unpivoting. Duplicates are combined before the shuffle."""
    stack_args = ", ".join(
        f"{index}, {_build_cell_sql(field)}" for index, field in enumerate(df.schema)
    )
    is_null = col("number").isNull() & col("text").isNull()
    value_count = col("count")
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (place, number, text)"
    )
    # Add a zero count per column so an empty table still produces profile rows.
    zero_counts = df.sparkSession.range(0, len(df.columns), numPartitions=1)
    return (
        unpivoted.groupBy("place", "number", "text")
        .count()
        .union(zero_counts.selectExpr("int(id)", "NULL", "NULL", "0"))
        .groupBy("place")
        .agg(
            lit(table).alias("table_name"),
            lit(df.columns)[col("place")].alias("column_name"),
            F.sum(value_count).alias("row_count"),
            F.sum(when(is_null, value_count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
        .drop("place")
    )


def _build_cell_sql(field: StructField) -> str:
    """Build SQL encoding a value as a (bigint, string) pair, using the bigint when lossless."""
    name = "`" + field.name.replace("`", "``") + "`"
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        return f"bigint({name}), string(NULL)"
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return f"bigint({name} * {10**data_type.scale}), string(NULL)"
    if isinstance(data_type, TimestampType):
        return f"unix_micros({name}), string(NULL)"
    return f"bigint(NULL), string({name})"


def _sample_leagues(schedule: DataFrame, one_in: int, seed: int) -> DataFrame:
    team_count = col("team_count")
    size_class = (
        when(team_count <= MAX_SMALL_TEAMS, "small")
        .when(team_count <= MAX_MEDIUM_TEAMS, "medium")
        .otherwise("large")
    )
    leagues = (
        schedule.withColumn("team_id", explode(array("home_team_id", "away_team_id")))
        .groupBy(*LEAGUE_KEY)
        .agg(count_distinct("team_id").alias("team_count"))
        .withColumn("size_class", size_class)
    )
    hash_order = [xxhash64(lit(seed).cast("long"), "league_id"), "league_id"]
    return (
        with_positions(leagues, ["size_class"], hash_order)
        .where(col("rows_before") * one_in < col("rows_total"))
        .select(
            *LEAGUE_KEY,
            "size_class",
            col("rows_total").alias("class_leagues"),
            team_count,
        )
    )


def _filter_referenced_rows(
    df: DataFrame, references: DataFrame, join_key: str
) -> DataFrame:
    return skew_join_lookup(
        df, references.select(join_key), [join_key], "left_semi"
    ).select(df.columns)
