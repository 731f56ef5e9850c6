"""Impute missing player points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, zeroifnull

from pennantry.functions.facts import is_dated_daily
from pennantry.functions.points import sum_points, cast_decimals_to_double
from pennantry.keys import DAY_COLUMN, LEAGUE_KEY, PLAYER_DAY_KEY
from pennantry.operators.ordering import medians
from pennantry.operators.skew import join_group_values, count_copies
from pennantry.operators.weeks import with_league
from pennantry.plans.upkeep.compaction import get_latest_player_facts
from pennantry.runtime import materialize_as_table, temporary_tables
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.schemas import PLAYER_FACTS
from pennantry.sources.season import Season, Source

PEER_KEY = ["player_id", DAY_COLUMN]


def missing_points_fill(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Impute null points for started players and write the facts with the imputed values.

    Every league scores the same real game, so the estimate is ``par`` (the player's median points
    that day across leagues) times the league's ``scale`` (its sum of absolute points divided by
    its sum of absolute pars). Only the latest version of each fact is used, and it must have a day
    and a known matchup. Imputed rows are flagged ``is_estimated``; points stay null without a par
    or a scale. Returns one row per missing value, with the estimate and its inputs.
    """
    season = Season.open(spark, source)
    points = col("points")
    is_eligible = is_dated_daily() & season.rules.is_started()
    releases = ReleaseStore(
        spark, resolve_output_folder(spark, output, "missing_points_fill")
    )
    with temporary_tables(spark), releases.draft() as release:
        latest_facts = get_latest_player_facts(
            season, mark=is_eligible & points.isNull()
        ).drop("versions")
        needs_imputation = col("is_marked")
        facts_to_impute = materialize_as_table(
            latest_facts.where(needs_imputation).drop(needs_imputation)
        )
        # The remaining facts won't change, so write them first and read them back for the estimates.
        unchanged_facts = latest_facts.where(~needs_imputation).drop(needs_imputation)
        release.write(
            {PLAYER_FACTS: unchanged_facts.withColumn("is_estimated", lit(False))}
        )

        key_columns = [*LEAGUE_KEY, *PLAYER_DAY_KEY]
        observed = (
            release.read(PLAYER_FACTS).where(is_eligible).select(*key_columns, points)
        )
        observed = with_league(observed, season.schedule, reused=True)
        missing = with_league(facts_to_impute.select(key_columns), season.schedule)
        release.write({"estimates": _estimate_missing_points(observed, missing)})

        estimate = col("estimate").try_cast(latest_facts.schema["points"].dataType)
        estimates = release.read("estimates").select(
            *PLAYER_DAY_KEY, estimate.alias("points")
        )
        imputed_facts = facts_to_impute.drop("points").join(
            estimates, PLAYER_DAY_KEY, "left"
        )
        release.append(
            PLAYER_FACTS, imputed_facts.withColumn("is_estimated", points.isNotNull())
        )
    return cast_decimals_to_double(release.read("estimates"))


def _estimate_missing_points(observed: DataFrame, missing: DataFrame) -> DataFrame:
    histogram = materialize_as_table(count_copies(observed.select(*PEER_KEY, "points")))
    peer_counts = histogram.groupBy(*PEER_KEY).agg(F.sum("copies").alias("peers"))
    peer_medians = medians(histogram, PEER_KEY, "points", "par", "copies")
    peer_medians = materialize_as_table(peer_medians.join(peer_counts, PEER_KEY))
    totals = (
        total.cast("double")
        for total in (sum_points(F.abs("points")), F.sum(F.abs("par")))
    )
    league_scales = (
        join_group_values(observed, peer_medians, PEER_KEY)
        .groupBy(*LEAGUE_KEY)
        .agg(try_divide(*totals).alias("scale"))
    )
    missing_with_medians = join_group_values(missing, peer_medians, PEER_KEY, "left")
    return join_group_values(
        missing_with_medians, league_scales, LEAGUE_KEY, "left"
    ).select(
        *LEAGUE_KEY,
        *PLAYER_DAY_KEY,
        zeroifnull("peers").alias("peer_count"),
        "par",
        "scale",
        (col("par") * col("scale")).alias("estimate"),
    )
