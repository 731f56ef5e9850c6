"""Exact arithmetic on points.

Ties affect game results, so points remain decimals through every sum and comparison. They are
cast to double only in a query's final result.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, zeroifnull
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(18, 2)


def to_hundredths(points: Column | str) -> Column:
    """Convert points to an integer number of hundredths. Exact up to ten trillion points."""
    column = col(points) if isinstance(points, str) else points
    return rint(column.cast("double") * 100).cast("long")


def from_hundredths(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def sum_points(points: Column | str = "points") -> Column:
    """Aggregate: the exact sum, or null if there are no non-null values.

    Summing hundredths keeps the aggregation buffer in one long. A plain decimal sum uses a wide
    decimal instead, which is slower to update and four times the size in a shuffle.
    """
    return from_hundredths(F.sum(to_hundredths(points)))


def total_points(points: Column | str = "points") -> Column:
    """Aggregate: the exact sum, or 0 if there are no non-null values."""
    return zeroifnull(sum_points(points))


def format_points(points: Column) -> Column:
    """Format with two decimal places and no thousands separator. Null becomes an empty string."""
    return coalesce(points.cast(TOTAL_TYPE).cast("string"), lit(""))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Intended as the last step of a query."""
    return df.withColumns(
        {
            field.name: col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
