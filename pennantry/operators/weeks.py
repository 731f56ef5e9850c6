"""Assign facts to weeks and determine which weeks are ready for reporting."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    collect_set,
    count,
    inline,
    struct,
    when,
)

from pennantry.functions.facts import count_days, day_bitmap_columns
from pennantry.functions.results import SIDES
from pennantry.keys import DAY_COLUMN, LEAGUE_KEY, LEAGUE_WEEK_KEY
from pennantry.operators.bloom import BloomFilter
from pennantry.operators.pruning import MatchupFilter
from pennantry.operators.sizes import has_small_inputs, will_broadcast
from pennantry.operators.skew import (
    Split,
    join_group_values,
    repartition_by_keys,
    join_split,
    skew_join_lookup,
)
from pennantry.runtime import materialize, materialize_as_table, ensure_repeatable_reads
from pennantry.sources import layout
from pennantry.sources.season import Season


def with_week(facts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add each fact's league and week from the schedule, dropping unmatched facts."""
    return facts.drop("league_id").join(
        schedule.select("matchup_id", *LEAGUE_WEEK_KEY), "matchup_id"
    )


def with_league(
    facts: DataFrame, schedule: DataFrame, reused: bool = False
) -> DataFrame:
    """Like ``with_week``, but add only the league, which avoids shuffling all stored ``facts``.

    Each distinct (matchup, league) pair is validated against the schedule once. Facts with a valid
    pair pass through unchanged, and the rest are joined to the schedule. If the result is
    ``reused``, the rest are materialized so that each use scans the facts only once.
    """
    matchup_league_key = ["matchup_id", *LEAGUE_KEY]
    league_lookup = schedule.select(matchup_league_key)
    if has_small_inputs(facts) or will_broadcast(
        schedule.select("matchup_id", *LEAGUE_WEEK_KEY)
    ):
        return facts.drop(*LEAGUE_KEY).join(league_lookup, "matchup_id")
    facts = ensure_repeatable_reads(facts)
    unique_league_id = when(count("*") == 1, F.max("league_id")).alias("league_id")
    valid_keys = league_lookup.groupBy("matchup_id").agg(unique_league_id)
    unmatched_keys = materialize(
        facts.select(matchup_league_key)
        .distinct()
        .join(valid_keys, matchup_league_key, "left_anti")
    )
    unmatched_filter = BloomFilter(unmatched_keys, *matchup_league_key)
    suspect_facts = unmatched_filter.possible(facts).drop(*LEAGUE_KEY)
    joined = skew_join_lookup(
        materialize_as_table(suspect_facts) if reused else suspect_facts,
        league_lookup,
        ["matchup_id"],
    )
    if reused:
        joined = materialize_as_table(joined)
    return joined.unionByName(unmatched_filter.impossible(facts))


def with_matchup(
    aggregated: DataFrame, facts: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Join aggregates of ``facts`` to the schedule, handling skew from matchups with many teams."""
    return skew_join_lookup(aggregated, schedule, ["matchup_id"], stored=facts)


def by_matchup(
    facts: DataFrame, schedule: DataFrame, how: str = "inner", task_size_factor: int = 1
) -> Split:
    """Repartition stored facts by matchup and join them to the schedule in a single shuffle."""
    return join_split(
        repartition_by_keys(facts, ["matchup_id"], task_size_factor),
        schedule,
        ["matchup_id"],
        how,
    )


def filter_to_weeks(df: DataFrame, weeks: DataFrame) -> DataFrame:
    """Filter ``df`` to the given league-weeks; the week may differ between leagues."""
    return join_group_values(df, weeks, LEAGUE_WEEK_KEY, "left_semi")


def aggregate_by_week(
    facts: DataFrame,
    schedule: DataFrame,
    keys: Sequence[str],
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Aggregate facts by ``keys``, which may include the league and week of their matchup.

    Each measure aggregates the column of the same name and must be able to merge partial results,
    like sum or min. A broadcastable schedule is joined during the scan. A larger one requires a
    shuffle, so facts are pre-aggregated per matchup to reduce its size. Large player-level inputs
    gain little from map-side aggregation, so they are repartitioned by matchup instead.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    if not will_broadcast(schedule.select("matchup_id", *LEAGUE_WEEK_KEY)):
        if "player_id" in keys and not has_small_inputs(facts):
            return (
                _aggregate_and_join_schedule(facts, schedule, keys, agg_exprs)
                .groupBy(*keys)
                .agg(*agg_exprs)
            )
        fact_keys = [key for key in keys if key not in LEAGUE_WEEK_KEY]
        facts = facts.groupBy("matchup_id", *fact_keys).agg(*agg_exprs)
    return with_week(facts, schedule).groupBy(*keys).agg(*agg_exprs)


def aggregate_by_week_partitioned(
    partition_keys: Sequence[str],
    facts: DataFrame,
    schedule: DataFrame,
    keys: Sequence[str],
    **measures: Callable[[str], Column],
) -> Split:
    """Like ``aggregate_by_week``, but partition by ``partition_keys``, a subset of ``keys``.

    Use this when the result has about as many rows as the per-matchup aggregates. Downstream steps
    within each group then reuse the shuffle that merges those aggregates.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    matchup_aggs = _aggregate_and_join_schedule(
        facts, schedule, keys, agg_exprs
    ).select(*keys, *measures)
    if not has_small_inputs(matchup_aggs):
        matchup_aggs = materialize_as_table(matchup_aggs)
    return repartition_by_keys(matchup_aggs, partition_keys).each(
        lambda df: df.groupBy(*keys).agg(*agg_exprs)
    )


def _aggregate_and_join_schedule(
    facts: DataFrame,
    schedule: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate per matchup and join its league and week, using one shuffle for both steps.

    Facts are stored in load order, so a scan task rarely sees two days for the same player.
    Map-side aggregation would fill its memory and leave nearly as many rows to shuffle.
    """
    fact_keys = ["matchup_id", *(key for key in keys if key not in LEAGUE_WEEK_KEY)]
    partitioned = repartition_by_keys(facts, ["matchup_id"])
    matchup_aggs = partitioned.each(lambda df: df.groupBy(*fact_keys).agg(*agg_exprs))
    return join_split(
        matchup_aggs, schedule.select("matchup_id", *LEAGUE_WEEK_KEY), ["matchup_id"]
    ).rows


def count_week_days(season: Season) -> DataFrame:
    """Count distinct days per league-week in team facts of any grain, as ``num_days``."""
    if (precomputed := season.counted_days()) is not None:
        return precomputed
    dated_facts = season.team_facts.where(col(DAY_COLUMN).isNotNull()).withColumns(
        day_bitmap_columns()
    )
    day_bitmaps = aggregate_by_week(
        dated_facts, season.schedule, [*LEAGUE_WEEK_KEY, "day_block"], day_bits=bit_or
    )
    # Only one or two rows per league-week remain, so one shuffle serves all downstream steps.
    return (
        day_bitmaps.repartition(*LEAGUE_KEY)
        .groupBy(*LEAGUE_WEEK_KEY)
        .agg(count_days().alias("num_days"))
    )


def is_complete(season: Season) -> Column:
    return col("num_days") >= season.rules.complete_week_days


def get_complete_weeks(season: Season) -> DataFrame:
    """Return the league-weeks with enough days to count as complete."""
    return count_week_days(season).where(is_complete(season)).select(*LEAGUE_WEEK_KEY)


def get_current_weeks(season: Season) -> DataFrame:
    """Return each league's latest complete week, or ``season.week`` if set.

    Leagues with no such week are omitted.
    """
    if season.week is not None:
        week_schedule = season.schedule.where(col("week_num") == season.week)
        return week_schedule.select(LEAGUE_WEEK_KEY).distinct()
    return (
        get_complete_weeks(season)
        .groupBy(*LEAGUE_KEY)
        .agg(F.max("week_num").alias("week_num"))
    )


def restrict_to_weeks(season: Season, weeks: DataFrame) -> Season:
    """Return the season restricted to matchups in the given league-weeks.

    One week may be small enough to broadcast even when the full schedule is not. In that case, or
    if it was expensive to compute, the filtered schedule is materialized so that joins with the
    facts are planned using its actual size. Facts from other weeks are filtered out in the scan,
    and snapshots are pruned to the partitions that contain these matchups.
    """
    schedule = filter_to_weeks(season.schedule, weeks)
    if not (will_broadcast(season.schedule) and has_small_inputs(weeks)):
        schedule = materialize_as_table(schedule)
    matchup_filter = MatchupFilter(schedule.select("matchup_id", *LEAGUE_WEEK_KEY))

    @cache
    def get_age_partitions() -> list[int]:
        stored_matchups = schedule.join(season.stored("matchup"), "matchup_id", "left")
        return stored_matchups.agg(
            collect_set(layout.age_partition_value(col(layout.AGE_COLUMN)))
        ).first()[0]

    def prune(facts: DataFrame) -> DataFrame:
        if layout.AGE_COLUMN in facts.columns:
            facts = facts.where(col(layout.AGE_COLUMN).isin(get_age_partitions()))
        return matchup_filter(facts)

    matchups = schedule.withColumnRenamed("week_num", "matchup_period_id")
    return replace(season.with_tables(matchup=matchups), prune=prune)


def restrict_to_current_week(season: Season) -> Season:
    """Return the season restricted to matchups in each league's current week."""
    return restrict_to_weeks(season, get_current_weeks(season))


def with_weeks_ago(df: DataFrame, current_weeks: DataFrame) -> DataFrame:
    """Add ``weeks_ago``: 0 in the league's current week, positive before it, negative after it."""
    reference_weeks = current_weeks.withColumnRenamed("week_num", "weeks_ago")
    return join_group_values(df, reference_weeks, LEAGUE_KEY).withColumn(
        "weeks_ago", col("weeks_ago") - col("week_num")
    )


def get_named_matchups(season: Season) -> DataFrame:
    """Return matchups between two known teams, with both team names."""
    matchups = season.schedule
    columns = []
    for side in SIDES:
        team_columns = [f"{side}_team_id", f"{side}_team_name"]
        matchups = matchups.join(season.teams.toDF(*team_columns), f"{side}_team_id")
        columns += team_columns
    return matchups.select(*LEAGUE_WEEK_KEY, "matchup_id", *columns)


def scheduled_sides(schedule: DataFrame) -> DataFrame:
    """Return one row per matchup and team, with ``opponent_team_id`` (null for a bye)."""
    sides = [
        struct(
            col(team_column).alias("team_id"),
            col(opponent_column).alias("opponent_team_id"),
        )
        for team_column, opponent_column in (
            ("home_team_id", "away_team_id"),
            ("away_team_id", "home_team_id"),
        )
    ]
    return schedule.select(
        "matchup_id", *LEAGUE_WEEK_KEY, inline(array_distinct(array(*sides)))
    ).where(col("team_id").isNotNull())
