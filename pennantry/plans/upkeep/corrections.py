"""Apply late-arriving score corrections and report their impact.

``score_correction`` is the log of all corrections received. For each player-day, the latest valid
correction deletes all daily facts with that key; an upsert then inserts a replacement row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from pennantry.functions.facts import is_daily, is_weekly
from pennantry.functions.points import total_points, cast_decimals_to_double
from pennantry.functions.results import SIDES, winning_side, is_team_on_side, sums
from pennantry.keys import (
    LEAGUE_TEAM_KEY,
    LEAGUE_WEEK_KEY,
    MATCHUP_TEAM_KEY,
    PLAYER_DAY_KEY,
)
from pennantry.operators import corrections, luck, performers
from pennantry.operators.games import filter_head_to_head
from pennantry.operators.skew import join_group_values, skew_join_lookup
from pennantry.operators.weeks import (
    get_current_weeks,
    restrict_to_weeks,
    filter_to_weeks,
    with_matchup,
    with_week,
)
from pennantry.runtime import materialize, materialize_as_table
from pennantry.sources.keyed_table import KeyedTable
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.schemas import PLAYER_FACTS, TEAM_FACTS
from pennantry.sources.season import Season, Source


def open_merged_facts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the corrected player facts table maintained by ``score_corrections_merge``."""
    return KeyedTable(spark, f"{output}/player_facts", corrections.FACT_KEY)


def score_corrections_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge corrections into a stored copy of the player facts as inserts, updates and deletes.

    The first run creates the copy. Later runs rewrite only matchups whose facts or corrections
    have changed, so the result always matches a full rebuild. Invalid corrections are written to
    ``<output>/rejected`` with a reason. Returns, per matchup and team, the insert, update and
    delete counts relative to the source facts, plus the stored daily row count and point total.
    """
    season = Season.open(spark, source)
    output = resolve_output_folder(spark, output, "score_corrections_merge")
    latest_corrections = materialize(corrections.get_latest_corrections(season))
    table = open_merged_facts_table(spark, output)
    table.synchronize(
        corrections.apply_corrections(season, latest_corrections).player_facts,
        MATCHUP_TEAM_KEY,
    )
    validated = season.table("score_correction").withColumn(
        "reason", corrections.get_rejection_reason()
    )
    rejected = validated.dropna(subset="reason").distinct()
    ReleaseStore(spark, f"{output}/rejected").publish({"score_correction": rejected})

    matched_days = corrections.find_replaced_days(
        season, latest_corrections
    ).withColumn("was_present", lit(True))
    changes = latest_corrections.join(matched_days, PLAYER_DAY_KEY, "left")
    starter_points = when(season.rules.is_started(), col("points")).alias("scored")
    merged_facts = (
        table.read().where(is_daily()).select(*MATCHUP_TEAM_KEY, starter_points)
    )
    is_upsert = corrections.is_upsert()
    was_present = col("was_present").isNotNull()
    return cast_decimals_to_double(
        changes.select(*MATCHUP_TEAM_KEY, "change_type", "was_present")
        .unionByName(merged_facts, allowMissingColumns=True)
        .groupBy(*MATCHUP_TEAM_KEY)
        .agg(
            count_if(is_upsert & ~was_present).alias("inserted"),
            count_if(is_upsert & was_present).alias("updated"),
            count_if(~is_upsert & was_present).alias("deleted"),
            count_if(col("change_type").isNull()).alias("row_count"),
            total_points("scored").alias("point_total"),
        )
    )


def corrected_game_flips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matchups whose result, computed from player points, changes after corrections."""
    season = Season.open(spark, source)
    latest_corrections = materialize_as_table(
        corrections.get_latest_corrections(season)
    )
    points = col("points")
    upserts = latest_corrections.where(
        corrections.is_upsert() & season.rules.is_started()
    )
    # Each row contributes to a team's score before and after the corrections.
    contributions = (
        performers.filter_scoring_facts(season)
        .select(*MATCHUP_TEAM_KEY, points.alias("before"), points.alias("after"))
        .union(
            corrections.find_replaced_days(season, latest_corrections).select(
                *MATCHUP_TEAM_KEY, lit(0), -points
            )
        )
        .union(upserts.select(*MATCHUP_TEAM_KEY, lit(0), points))
    )
    phases = ("before", "after")
    scores = [
        total_points(when(is_team_on_side(side), col(phase))).alias(f"{side}_{phase}")
        for phase in phases
        for side in SIDES
    ]
    results = {
        f"result_{phase}": winning_side(f"home_{phase}", f"away_{phase}", "tie")
        for phase in phases
    }
    team_totals = contributions.groupBy(*MATCHUP_TEAM_KEY).agg(
        *(total_points(phase).alias(phase) for phase in phases)
    )
    return cast_decimals_to_double(
        with_matchup(
            team_totals, season.player_facts, filter_head_to_head(season.schedule)
        )
        .groupBy("matchup_id", *LEAGUE_WEEK_KEY)
        .agg(*scores)
        .withColumns(results)
        .where(col("result_before") != col("result_after"))
    )


def corrected_luck_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the luck standings after applying corrections to the weekly team scores.

    The change in a team's starter points is added to each of its weekly scores in that matchup;
    null scores stay null. Only affected league-weeks are re-ranked. ``wins_change`` and
    ``luck_change`` are the corrected values minus the uncorrected ones.
    """
    season = Season.open(spark, source)
    changes = materialize_as_table(corrections.compute_score_changes(season))
    affected_weeks = with_week(changes.select("matchup_id").distinct(), season.schedule)
    affected_weeks = materialize_as_table(
        affected_weeks.select(LEAGUE_WEEK_KEY).distinct()
    )
    stale_season = restrict_to_weeks(season, affected_weeks)
    facts = skew_join_lookup(
        stale_season.team_facts.where(is_weekly()), changes, MATCHUP_TEAM_KEY, "left"
    )
    facts = facts.withColumn("points", col("points") + zeroifnull("change"))
    corrected_season = season.with_tables(
        matchup=stale_season.table("matchup"), **{TEAM_FACTS: facts}
    )

    # A sign of -1 marks a retracted outcome; 1 marks its replacement.
    before, after = (
        luck.compute_outcomes(luck.get_weekly_scores(version))
        for version in (season, corrected_season)
    )
    before = join_group_values(
        before, affected_weeks.withColumn("sign", lit(-1)), LEAGUE_WEEK_KEY, "left"
    )
    sign = zeroifnull("sign")
    metrics = {name: when(sign >= 0, col(name)) for name in luck.TALLY_COLUMNS}
    metrics |= {
        "wins_change": sign * col("wins"),
        "luck_change": sign * col("luck_pts"),
    }
    return (
        before.unionByName(after.withColumn("sign", lit(1)))
        .withColumns(metrics)
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(*sums(*metrics))
        .join(season.teams, "team_id")
        .select(*LEAGUE_TEAM_KEY, "team_name", *metrics)
    )


def performers_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh the stored top performers, recomputing only the leagues with corrections.

    Missing current weeks are written first, without corrections. Each league with a valid
    correction in its current week is then recomputed, overwritten and flagged as ``refreshed``.
    Returns the stored rows for the current weeks.
    """
    season = Season.open(spark, source)
    table = KeyedTable(
        spark,
        resolve_output_folder(spark, output, "performers_refresh"),
        LEAGUE_WEEK_KEY,
    )
    current_weeks = materialize_as_table(get_current_weeks(season))
    missing_weeks = current_weeks
    if table.exists():
        missing_weeks = current_weeks.join(
            table.read().select(LEAGUE_WEEK_KEY).distinct(),
            LEAGUE_WEEK_KEY,
            "left_anti",
        )
    table.replace(
        _get_top_performers(restrict_to_weeks(season, missing_weeks), refreshed=False)
    )

    latest_corrections = corrections.get_latest_corrections(season)
    current_week_corrections = with_week(
        latest_corrections, filter_to_weeks(season.schedule, current_weeks)
    )
    affected_weeks = materialize_as_table(
        current_week_corrections.select(LEAGUE_WEEK_KEY).distinct()
    )
    stale_season = restrict_to_weeks(season, affected_weeks)
    facts = materialize(
        skew_join_lookup(
            stale_season.player_facts,
            stale_season.schedule,
            ["matchup_id"],
            "left_semi",
        )
    )
    corrected_season = corrections.apply_corrections(
        stale_season.with_tables(**{PLAYER_FACTS: facts}), latest_corrections
    )
    table.replace(
        _get_top_performers(corrected_season, refreshed=True), scope=affected_weeks
    )
    return cast_decimals_to_double(filter_to_weeks(table.read(), current_weeks))


def _get_top_performers(season: Season, refreshed: bool) -> DataFrame:
    top_performers = performers.best(
        performers.compute_named_totals(season), season.rules.top_performers
    )
    return performers.with_team_names(top_performers, season.teams).withColumn(
        "refreshed", lit(refreshed)
    )
