"""Build recipient lists for recap emails."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    floor,
    lit,
    substring_index,
    when,
)

from pennantry.functions.addresses import (
    is_recipient,
    is_valid_address,
    normalize_address,
)
from pennantry.functions.markup import concat_ordered
from pennantry.operators.ordering import concat_ordered_texts, with_positions
from pennantry.sources.season import Season, Source

MODES = ("normal", "test")


def recipients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recap's sorted, ``;``-separated recipient lists for normal and test mode.

    Normal mode includes all active subscriptions; test mode includes only active test addresses.
    Addresses are not normalized or deduplicated. Use ``recipient_batches`` for lists small enough
    to send.
    """
    return build_recipient_lists(Season.open(spark, source), MODES)


def build_recipient_lists(season: Season, modes: Sequence[str]) -> DataFrame:
    """Return one row per mode with ``mode``, ``recipients`` and ``address_count`` columns."""
    email = col("email")
    subscribers = season.table("email_list").where(is_recipient("normal" not in modes))
    matching_modes = array([when(is_recipient(mode == "test"), mode) for mode in modes])
    emails_by_mode = subscribers.select(
        explode(array_compact(matching_modes)).alias("mode"), email
    )
    # Add a null placeholder per mode so that modes without addresses still produce a row.
    placeholders = season.spark.range(1).select(explode(lit(list(modes))), lit(None))
    return concat_ordered_texts(
        emails_by_mode.union(placeholders),
        ["mode"],
        [email],
        {"recipients": email},
        separator=";",
        counts={"address_count": email.isNotNull()},
        advice="Use recipient_batches for a list of this size.",
    )


def recipient_batches(
    spark: SparkSession, source: Source, batch_size: int = 100
) -> DataFrame:
    """Deduplicate active, valid addresses and split them into sorted batches per email domain.

    Addresses are trimmed and lowercased first. Numbering and batching stay distributed across
    tasks even when the list is skewed toward one domain.
    """
    address = col("address")
    addresses = (
        Season.open(spark, source)
        .table("email_list")
        .where(is_recipient())
        .select(normalize_address().alias("address"))
        .where(is_valid_address(address))
        .distinct()
        .withColumn("domain", substring_index(address, "@", -1))
    )
    batch_no = (floor(col("rows_before") / batch_size) + 1).alias("batch_no")
    return (
        with_positions(addresses, ["domain"], [address])
        .groupBy("domain", batch_no)
        .agg(
            count("*").alias("address_count"),
            concat_ordered([], address, ";").alias("recipients"),
        )
    )
