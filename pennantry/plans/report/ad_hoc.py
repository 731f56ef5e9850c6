"""Run ad hoc SQL queries against the source tables."""

import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pennantry.sources.schemas import SCHEMAS, SchemaError
from pennantry.sources.season import Season, Source

WEEKLY_PLAYER_POINTS_SQL = """
WITH chosen AS (
    SELECT matchup_id, league_id, matchup_period_id AS week_num
    FROM matchup
    WHERE matchup_period_id = :matchup_period_id AND (:league_id IS NULL OR league_id = :league_id)
),
per_matchup AS (
    SELECT matchup_id, team_id, player_id,
           IF(lineup_slot_id BETWEEN 13 AND 15, 'pitcher', 'hitter') AS position,
           SUM(points) AS points
    FROM matchup_scoring_period_player
    WHERE agg_type = 'daily' AND lineup_slot_id NOT IN (16, 17)
    GROUP BY ALL
),
totals AS (
    SELECT league_id, week_num, team_id, player_id, position,
           CAST(SUM(points) AS DOUBLE) AS point_total
    -- Repeats collapse before the join. Spark moves the semi join into the scan if it is cheap.
    FROM per_matchup SEMI JOIN chosen AS week USING (matchup_id) JOIN chosen USING (matchup_id)
    GROUP BY ALL
)
SELECT league_id, week_num, team_id, team_name, player_id,
       CONCAT(COALESCE(first_name, ''), ' ', COALESCE(last_name, '')) AS player_name,
       position, point_total
FROM totals JOIN player USING (player_id) JOIN team USING (team_id)
"""

EXAMPLE_PARAMETERS = {"matchup_period_id": 3, "league_id": None}


def named_parameter_query(
    spark: SparkSession,
    source: Source,
    text: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL ``text`` with ``:name`` parameters against the source tables.

    Each available source table is registered as a temporary view of the same name while the query
    is analyzed, and the session's original views are then restored. Spark binds parameter values
    as literals, so they are never parsed as SQL. Without ``text``, return player points for week
    ``matchup_period_id`` (default 3) and ``league_id`` (default: all leagues).
    """
    if text is None:
        text = WEEKLY_PLAYER_POINTS_SQL
        parameters = {**EXAMPLE_PARAMETERS, **(parameters or {})}
    season = Season.open(spark, source)
    query_tokens = set(re.findall(r"\w+", f"{text} {parameters}".lower()))
    with ExitStack() as view_stack:
        load_errors = {}
        for table in SCHEMAS:
            try:
                view_stack.enter_context(_temp_view(table, season.table(table)))
            except (
                AnalysisException,
                LookupError,
                Py4JJavaError,
                SchemaError,
            ) as load_error:
                load_errors[table] = load_error
        try:
            return spark.sql(text, args=dict(parameters or {}))
        except AnalysisException as error:
            # A source may lack some tables. If the query references one, chain its load error.
            raise error from next(
                (load_errors[name] for name in load_errors.keys() & query_tokens), None
            )


@contextmanager
def _temp_view(name: str, rows: DataFrame) -> Iterator[None]:
    spark = rows.sparkSession
    view_exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    previous_view = spark.table(name) if view_exists else None
    rows.createOrReplaceTempView(name)
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if previous_view is not None:
            previous_view.createTempView(name)
