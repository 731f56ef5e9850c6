"""Partition layout for snapshot fact tables, so jobs read only the grain and weeks they need.

Leagues can be in different weeks, so facts are partitioned by age rather than week number: age 0
is the league's current week at snapshot time. Each matchup also stores the number of days in its
week's facts, so resolving a week needs no fact table scan. These columns are added alongside the
source columns, which are stored unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from pennantry.functions.facts import DAILY, WEEKLY

GRAIN_COLUMN = "stored_grain"
AGE_COLUMN = "stored_age"
PARTITION_COLUMNS = [GRAIN_COLUMN, AGE_COLUMN]
WEEK_DAYS_COLUMN = "stored_week_days"
# Age assigned to future weeks, leagues without a current week and unknown matchups.
MIN_AGE = -1
MAX_AGE = 52


def grain_partition_value() -> Column:
    agg_type = col("agg_type")
    return (
        when(agg_type == DAILY, DAILY)
        .when(agg_type == WEEKLY, WEEKLY)
        .otherwise("other")
    )


def age_partition_value(weeks_ago: Column) -> Column:
    return least(greatest(weeks_ago, lit(MIN_AGE)), lit(MAX_AGE)).cast("int")


def to_source_schema(df: DataFrame) -> DataFrame:
    """Drop the snapshot's layout columns.

    The grain predicate is true for every row, but lets Spark infer a partition filter from a
    filter on ``agg_type``.
    """
    if GRAIN_COLUMN in df.columns:
        df = df.where(col(GRAIN_COLUMN) == grain_partition_value())
    return (
        df.drop(*PARTITION_COLUMNS, WEEK_DAYS_COLUMN)
        if AGE_COLUMN in df.columns
        else df
    )
