"""Test helpers for building small source tables and comparing results."""

from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pennantry.catalog import get_reference_sql
from pennantry.runtime import ROWS_PER_TASK_CONF
from pennantry.sources.releases import Release
from pennantry.sources.schemas import PLAYER_FACTS, SCHEMAS, TEAM_FACTS

TABLE_ALIASES = {"team_facts": TEAM_FACTS, "player_facts": PLAYER_FACTS}
BASE_TIMESTAMP = datetime(2025, 3, 27, tzinfo=timezone.utc)


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def timestamp_at(**offset) -> datetime:
    return BASE_TIMESTAMP + timedelta(**offset)


def to_decimal(points) -> Decimal | None:
    return None if points is None else Decimal(str(points))


def team_fact(
    matchup, team, day, points, league=1, grain="daily", loaded=BASE_TIMESTAMP
):
    return (league, matchup, team, day, grain, to_decimal(points), loaded)


def player_fact(
    matchup,
    team,
    player,
    day,
    slot,
    points,
    league=1,
    grain="daily",
    loaded=BASE_TIMESTAMP,
):
    return (league, matchup, team, player, day, slot, grain, to_decimal(points), loaded)


def correction(
    correction_id,
    matchup,
    team,
    player,
    day,
    slot,
    points,
    change_type="upsert",
    issued=BASE_TIMESTAMP,
):
    return (
        correction_id,
        matchup,
        team,
        player,
        day,
        slot,
        to_decimal(points),
        change_type,
        issued,
    )


def build_game_tables(*games) -> dict[str, list]:
    """Build tables from (league, week, home team, home points, away team, away points) tuples."""
    matchups, facts, teams = [], [], set()
    for matchup_id, (league, week, home, home_points, away, away_points) in enumerate(
        games, 1
    ):
        matchups.append((matchup_id, league, week, home, away))
        for team, points in ((home, home_points), (away, away_points)):
            if team is not None:
                teams.add((team, f"Team {team}"))
                facts.append(
                    team_fact(matchup_id, team, None, points, league, "weekly")
                )
    return {"matchup": matchups, "team_facts": facts, "team": sorted(teams)}


def write_parquet_file(path: Path, table: str, rows) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **rows) -> str:
    rows_by_table = {
        TABLE_ALIASES.get(name, name): table_rows for name, table_rows in rows.items()
    }
    for table in SCHEMAS:
        write_parquet_file(
            folder / f"{table}.parquet" / "part-0.parquet",
            table,
            rows_by_table.get(table, []),
        )
    return str(folder)


def query_duckdb(folder, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB over a source folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection.sql(sql)


def run_reference_query(folder, query_name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return (
        query_duckdb(folder, get_reference_sql(query_name)).to_arrow_table().to_pylist()
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def assert_matches_reference(result_df: DataFrame, folder, query_name: str) -> None:
    """Assert that the result has the same columns, types and rows as the named reference query."""
    pandas_dfs = [
        table.sort_by(
            [(column, "ascending") for column in table.column_names]
        ).to_pandas()
        for table in (
            result_df.toArrow(),
            query_duckdb(folder, get_reference_sql(query_name)).to_arrow_table(),
        )
    ]
    pd.testing.assert_frame_equal(*pandas_dfs, rtol=1e-12, atol=1e-12)


@contextmanager
def settings(spark, values: dict[str, object]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_data_plan(spark, rows_per_task: int):
    """Force large-data code paths on small inputs: split groups and disable auto-broadcasts."""
    return settings(
        spark,
        {ROWS_PER_TASK_CONF: rows_per_task, "spark.sql.autoBroadcastJoinThreshold": -1},
    )


@contextmanager
def stop_after_write(monkeypatch, folder_part: str = "", skip: int = 0):
    """Fail the job after it writes tables to a matching folder but before it publishes them."""
    original_write, written_paths = Release.write, []

    def write_and_stop(release, *args):
        original_write(release, *args)
        if folder_part in release.path:
            written_paths.append(release.path)
            if len(written_paths) > skip:
                raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(Release, "write", write_and_stop)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
