"""Read source tables from a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from pennantry.sources.schemas import PLAYER_FACTS, TEAM_FACTS, conform_to_schema
from pennantry.sources.shares import JdbcPartitioner

# Columns used to partition each table for parallel reads. Facts are split by matchup to spread a
# large league across many connections; the subsequent columns subdivide hot keys.
SPLIT_COLUMNS = {
    "league": ["league_id"],
    "team": ["team_id"],
    "player": ["player_id"],
    "matchup": ["matchup_id"],
    TEAM_FACTS: ["matchup_id", "team_id", "scoring_period_id", "loaded_at"],
    PLAYER_FACTS: [
        "matchup_id",
        "team_id",
        "player_id",
        "scoring_period_id",
        "loaded_at",
    ],
    "score_correction": ["correction_id"],
    "email_list": ["added_at", "modified_at"],
    "email_request": ["request_id"],
}


@dataclass(frozen=True)
class Database:
    """A JDBC source. ``options``, such as user and password, are passed to Spark's JDBC reader."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 16
    fetch_size: int = 10_000

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with its declared schema, in up to ``connections`` balanced partitions."""
        qualified_name = f"{self.schema}.{table}" if self.schema else table
        raw_options = {"fetchsize": self.fetch_size, **self.options}
        options = {option: str(value) for option, value in raw_options.items()}
        unpartitioned_df = conform_to_schema(
            table, spark.read.jdbc(self.url, qualified_name, properties=options)
        )
        if self.connections == 1:
            return unpartitioned_df

        def run_query(query: str) -> list[Row]:
            # Read timestamps without time zone conversion so they can be reused in predicates.
            reader = spark.read.format("jdbc").options(**options)
            return reader.load(
                url=self.url, query=query, preferTimestampNTZ=True
            ).collect()

        predicates = JdbcPartitioner(
            run_query, qualified_name, self.connections
        ).conditions(SPLIT_COLUMNS[table])
        partitioned_df = spark.read.jdbc(
            self.url, qualified_name, predicates=predicates, properties=options
        )
        return conform_to_schema(table, partitioned_df)
