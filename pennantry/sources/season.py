"""The input to every query: one season of data across multiple leagues."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from pennantry.rules import Rules
from pennantry.sources.database import Database
from pennantry.sources.layout import WEEK_DAYS_COLUMN, to_source_schema
from pennantry.sources.releases import ReleaseStore
from pennantry.sources.schemas import (
    PLAYER_FACTS,
    SCHEMAS,
    TEAM_FACTS,
    conform_to_schema,
)

LeagueIds = Iterable[int] | None


@dataclass(frozen=True)
class Season:
    """A season's source tables and the rules used to interpret them.

    Tables are opened lazily and memoized, so files are listed once and every step of a job sees
    the same listing. ``folder`` is the landing directory for new files, if any.
    ``prune`` skips stored facts that cannot match a filtered schedule.
    """

    spark: SparkSession
    read: Callable[[str], DataFrame]
    rules: Rules = Rules()
    folder: str | None = None
    league_ids: tuple[int, ...] | None = None
    week: int | None = None
    prune: Callable[[DataFrame], DataFrame] | None = None
    exchanged: Mapping[str, DataFrame] = field(default_factory=dict)
    opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        league_ids: LeagueIds = None,
        week: int | None = None,
        check: bool = False,
    ) -> Season:
        """Open a directory of ``<table>.parquet`` files, a stored snapshot or a database.

        ``league_ids`` and ``week`` are passed to ``for_leagues`` and ``for_week``. Files are read
        with the declared schemas. If ``check`` is set, their actual schemas are validated against
        the declared ones first. Database schemas are always validated.
        """
        return (
            cls._open_whole(spark, source, check).for_leagues(league_ids).for_week(week)
        )

    @classmethod
    def _open_whole(cls, spark: SparkSession, source: Source, check: bool) -> Season:
        if isinstance(source, Season):
            return source
        if isinstance(source, Database):
            return cls(spark, lambda table: source.read(spark, table))
        if snapshot := ReleaseStore(spark, source).latest():
            return cls(spark, snapshot.read)

        def read_table(table: str) -> DataFrame:
            path = f"{source}/{table}.parquet"
            if check:
                return conform_to_schema(
                    table, spark.read.parquet(path, mergeSchema=True)
                )
            return spark.read.schema(SCHEMAS[table]).parquet(path)

        return cls(spark, read_table, folder=str(source))

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Season:
        """Create a season from DataFrames keyed by table name. Omitted tables are empty."""
        empty_season = cls(
            spark, lambda table: spark.createDataFrame([], SCHEMAS[table]).limit(0)
        )
        return empty_season.with_tables(
            **{table: conform_to_schema(table, df) for table, df in tables.items()}
        )

    def stored(self, name: str) -> DataFrame:
        """Return an unfiltered source table, including any snapshot partition columns."""
        if name not in self.opened:
            self.opened[name] = self.read(name)
        return self.opened[name]

    def table(self, name: str) -> DataFrame:
        df = self.exchanged[name] if name in self.exchanged else self.stored(name)
        if self.prune and name in (TEAM_FACTS, PLAYER_FACTS):
            df = self.prune(df)
        df = to_source_schema(df)
        return self._of_leagues(df) if name in ("league", "matchup") else df

    def counted_days(self) -> DataFrame | None:
        """Return the snapshot's precomputed ``num_days`` per league and week.

        Returns None if no counts are stored or the tables they derive from are overridden.
        """
        if self.exchanged.keys() & {"matchup", TEAM_FACTS}:
            return None
        matchups = self._of_leagues(self.stored("matchup"))
        if WEEK_DAYS_COLUMN not in matchups.columns:
            return None
        day_counts = matchups.select(
            "league_id", "matchup_period_id", WEEK_DAYS_COLUMN
        ).dropna()
        return day_counts.toDF("league_id", "week_num", "num_days").distinct()

    def _of_leagues(self, df: DataFrame) -> DataFrame:
        if self.league_ids is None:
            return df
        return df.where(col("league_id").isin(*self.league_ids))

    def reopened(self) -> Season:
        """Return a copy that reloads its source tables on next access."""
        return replace(self, opened={})

    def with_tables(self, **tables: DataFrame) -> Season:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return replace(self, exchanged={**self.exchanged, **tables})

    def with_rules(self, **overrides: Any) -> Season:
        """Return a copy with the given ``Rules`` fields overridden."""
        return replace(self, rules=replace(self.rules, **overrides))

    def for_leagues(self, league_ids: LeagueIds) -> Season:
        """Filter the season to the given leagues. None leaves it unchanged.

        A fact belongs to its matchup's league regardless of its own ``league_id``, so filtering
        the schedule filters every per-league query.
        """
        return (
            self if league_ids is None else replace(self, league_ids=tuple(league_ids))
        )

    def for_week(self, week: int | None) -> Season:
        """Use ``week``, complete or not, as the current week of every league that schedules it."""
        return self if week is None else replace(self, week=week)

    @property
    def leagues(self) -> DataFrame:
        return self.table("league")

    @property
    def teams(self) -> DataFrame:
        return self.table("team").select("team_id", "team_name")

    @property
    def players(self) -> DataFrame:
        """``player_id`` and ``player_name``. Null name parts are treated as empty strings."""
        name_parts = (
            coalesce(column, lit("")) for column in ("first_name", "last_name")
        )
        full_name = concat_ws(" ", *name_parts).alias("player_name")
        return self.table("player").select("player_id", full_name)

    @property
    def schedule(self) -> DataFrame:
        """The matchups, with ``matchup_period_id`` renamed to ``week_num``."""
        week = col("matchup_period_id").alias("week_num")
        return self.table("matchup").select(
            "matchup_id", "league_id", week, "home_team_id", "away_team_id"
        )

    @property
    def team_facts(self) -> DataFrame:
        return self.table(TEAM_FACTS)

    @property
    def player_facts(self) -> DataFrame:
        return self.table(PLAYER_FACTS)


Source = str | PathLike | Database | Season
