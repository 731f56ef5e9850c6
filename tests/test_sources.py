"""Tests for file and JDBC sources and for table storage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    explode,
    input_file_name,
    lit,
    raise_error,
    xxhash64,
)

from pennantry import Database, Season, cli
from pennantry.plans import publishing, report, upkeep
from pennantry.sources.keyed_table import KeyedTable
from pennantry.sources.releases import ReleaseStore
from pennantry.sources.schemas import (
    REPORT_TABLES,
    SCHEMAS,
    SchemaError,
    conform_to_schema,
)
from tests.cases import make_single_matchup
from tests.support import (
    Stopped,
    force_large_data_plan,
    assert_matches_reference,
    get_executed_plan,
    rows,
    stop_after_write,
)

# Maps Spark types to the column types of a database that stores all numbers as decimals.
DATABASE_TYPES = {
    "bigint": "DECIMAL(19)",
    "int": "DECIMAL(10)",
    "tinyint": "DECIMAL(2)",
    "decimal(12,2)": "DECIMAL(20, 4)",
    "string": "VARCHAR(300)",
    "timestamp": "TIMESTAMP",
}


@pytest.fixture(scope="module")
def database(spark, messy):
    """Load the `messy` season into the embedded, in-memory Derby database bundled with Spark."""
    url = "jdbc:derby:memory:season"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    for table in REPORT_TABLES:
        column_types = {
            f.name: DATABASE_TYPES[f.dataType.simpleString()] for f in SCHEMAS[table]
        }
        Season.open(spark, messy).table(table).write.jdbc(url, f"loaded_{table}")
        column_defs = ", ".join(
            f"{name} {sql_type}" for name, sql_type in column_types.items()
        )
        cast_exprs = ", ".join(
            f'CAST("{name}" AS {sql_type})' for name, sql_type in column_types.items()
        )
        statement.execute(f"CREATE TABLE {table} ({column_defs})")
        statement.execute(
            f"INSERT INTO {table} SELECT {cast_exprs} FROM loaded_{table}"
        )
    connection.close()
    return Database(url, connections=4)


def test_database_snapshot_matches_source(spark, database, messy, output):
    assert_matches_reference(
        upkeep.source_snapshot(spark, database, output), messy, "source_snapshot"
    )
    snapshot = Season.open(spark, output, check=True)
    original = Season.open(spark, messy)
    for table in REPORT_TABLES:
        assert snapshot.table(table).schema == SCHEMAS[table]
        assert rows(snapshot.table(table)) == rows(original.table(table))


def test_queries_read_database_in_parallel(spark, database, messy):
    assert Season.open(spark, database).team_facts.rdd.getNumPartitions() == 4
    performers_df = report.top_performers(spark, database)
    assert_matches_reference(performers_df, messy, "top_performers")
    assert "EqualTo(AGG_TYPE,daily)" in get_executed_plan(performers_df)


def test_cli_accepts_jdbc_source(spark, database, tmp_path, output):
    jdbc_options_path = tmp_path / "login.json"
    jdbc_options_path.write_text('{"fetchsize": "10"}')
    source_args = ["--source", database.url, "--jdbc-options", str(jdbc_options_path)]
    cli.main(["current_week", *source_args, "--save", output])
    assert (
        rows(spark.read.parquet(output))
        == rows(report.current_week(spark, database))
        != []
    )
    with pytest.raises(ValueError, match="needs a plain folder"):
        cli.main(["stream_live_scores", *source_args])


def test_snapshot_reports_missing_columns_and_type_mismatches(spark, tables, output):
    source = tables()
    pq.write_table(
        pa.table({"team_id": ["7"]}), Path(source, "team.parquet", "part-0.parquet")
    )
    expected_error = (
        "Table team: column team_id is string, not bigint; column team_name is missing"
    )
    with pytest.raises(SchemaError, match=expected_error):
        upkeep.source_snapshot(spark, source, output)
    assert not Path(output).exists()


def test_conform_to_schema_rejects_lossy_cast(spark):
    teams_df = conform_to_schema(
        "team", spark.sql("SELECT 1.5 AS TEAM_ID, 'Halves' AS TEAM_NAME")
    )
    with pytest.raises(SparkRuntimeException, match="team_id doesn't fit bigint: 1.5"):
        teams_df.collect()


def test_interrupted_snapshot_is_not_visible_to_readers(
    spark, tables, output, monkeypatch
):
    profile_df = upkeep.source_snapshot(spark, tables(), output)
    assert set(rows(profile_df, "row_count", "null_count", "distinct_count")) == {
        (0, 0, 0)
    }
    source = tables(**make_single_matchup())
    with stop_after_write(monkeypatch), pytest.raises(Stopped):
        upkeep.source_snapshot(spark, source, output)
    assert Season.open(spark, output).teams.count() == 0
    upkeep.source_snapshot(spark, source, output)
    assert Season.open(spark, output).teams.count() == 2


def test_recaps_require_league_table_in_snapshot(spark, tables, output):
    source = tables(**make_single_matchup())
    upkeep.source_snapshot(spark, source, output)
    with pytest.raises(LookupError, match="has no table league"):
        publishing.league_recaps(spark, output)
    upkeep.source_snapshot(spark, source, output, extra_tables=["league"])
    assert publishing.league_recaps(spark, output).count() == 1


def test_bucketed_write_splits_hot_matchup_across_tasks(spark, output):
    facts_df = spark.range(0, 6000, numPartitions=6).selectExpr(
        "IF(id % 2 = 0, 0, id) AS matchup_id"
    )
    with force_large_data_plan(spark, rows_per_task=500):
        stored_df = (
            ReleaseStore(spark, output)
            .publish({"facts": facts_df}, buckets=4)
            .read("facts")
        )
    assert rows(stored_df) == rows(facts_df)
    assert (
        len(set(rows(stored_df.where("matchup_id = 0").select(input_file_name())))) == 6
    )


def test_season_from_dataframes(spark):
    columns = "matchup_id, league_id, matchup_period_id, home_team_id, away_team_id"
    season = Season.from_frames(
        spark, matchup=spark.sql(f"VALUES (1, 2, 3, 4, 5) AS t({columns})")
    )
    assert dict(season.schedule.dtypes)["league_id"] == "bigint"
    assert rows(report.current_week(spark, season)) == []


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_keyed_table_replaces_by_key_across_compactions(spark, output, partition_by):
    table = KeyedTable(spark, output, ["key"], partition_by, max_layers=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    expected = {}
    for step, keys in enumerate([[1, 2, None], [2, 3], [None], [1], [4, 2]]):
        updates_df = spark.range(2).select(
            explode(lit(keys).cast("array<int>")).alias("key"), "id"
        )
        table.replace(updates_df.withColumn("step", lit(step)), step=step)
        expected |= dict.fromkeys(keys, step)
        assert set(rows(table.read(), "key", "step")) == set(expected.items())
        assert table.read().count() == 2 * len(expected)
        assert table.note("step") == step
    table.replace(table.read().limit(0), scope=spark.sql("SELECT 3 AS key"))
    assert set(rows(table.read(col("key") > 1), "key")) == {(2,), (4,)}
    assert len(table.layers()) <= 3


def test_small_updates_do_not_rewrite_large_table(spark, output):
    table = KeyedTable(spark, output, ["id"], max_layers=3)
    table.replace(spark.range(100_000).withColumn("value", xxhash64("id")))
    for key in range(5):
        updates_df = spark.range(key, key + 1).withColumn("value", col("id"))
        table.replace(updates_df.where("id <> 1"), scope=updates_df)
    assert rows(table.read(col("id") < 5)) == [(0, 0), (2, 2), (3, 3), (4, 4)]
    assert table.read().count() == 99_999
    assert len(table.layers()) == 3 and table.layers()[-1].number == 1


def test_failed_write_does_not_publish_release(spark, output):
    store = ReleaseStore(spark, output)
    store.publish({"numbers": spark.range(1)})
    failing_df = spark.range(1).select(raise_error("broken").cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        store.publish({"numbers": spark.range(2), "others": failing_df})
    assert rows(store.latest().read("numbers")) == [(0,)]
