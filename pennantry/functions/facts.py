"""Column expressions for the grain, days and versions of fact rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    ceil,
    col,
    explode,
    getbit,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    zeroifnull,
)

from pennantry.keys import DAY_COLUMN

DAILY = "daily"
WEEKLY = "weekly"


def is_daily() -> Column:
    return col("agg_type") == DAILY


def is_weekly() -> Column:
    return col("agg_type") == WEEKLY


def is_dated_daily() -> Column:
    """Return whether a row has daily grain and a non-null day."""
    return is_daily() & col(DAY_COLUMN).isNotNull()


def latest_version(*columns: str) -> Column:
    """Aggregate: a struct of ``loaded_at`` and ``columns`` from the latest version of a fact.

    Ties on ``loaded_at`` are broken by ``columns`` in order, descending with nulls last.
    """
    return F.max(struct("loaded_at", *columns))


def calendar_period() -> Column:
    """Return the 7-day period (1 for days 1-7, 2 for days 8-14, ...), ignoring league weeks."""
    return ceil(col(DAY_COLUMN) / 7).cast("int")


def day_bitmap_columns() -> dict[str, Column]:
    """Encode a row's day as one bit (``day_bits``) within a 64-day block (``day_block``).

    Grouping by block and aggregating with ``bit_or`` stores an exact set of days in one long, so
    distinct days can be computed without shuffling one row per day.
    """
    one = lit(1).cast("long")
    return {
        "day_block": shiftright(DAY_COLUMN, 6),
        "day_bits": call_function("shiftleft", one, col(DAY_COLUMN).bitwiseAND(63)),
    }


def count_days() -> Column:
    """Aggregate: the number of days in a group that has one row per ``day_block``."""
    return zeroifnull(F.sum(bit_count("day_bits")))


def explode_day_bitmap(day_bits: Column | str = "day_bits") -> Column:
    """Explode a day bitmap into one row per day."""
    offsets = F.filter(
        sequence(lit(0), lit(63)), lambda bit: getbit(day_bits, bit) == 1
    )
    return explode(transform(offsets, lambda bit: col("day_block") * 64 + bit)).alias(
        DAY_COLUMN
    )
