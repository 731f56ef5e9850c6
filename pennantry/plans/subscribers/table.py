"""Insert and upsert subscription requests into the subscriber table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, unix_micros, when

from pennantry.functions.addresses import (
    FLAG_DEFAULTS,
    normalize_address,
    subscription_rejection_reason,
)
from pennantry.runtime import external_name
from pennantry.sources.releases import ReleaseStore, resolve_output_folder
from pennantry.sources.schemas import SCHEMAS
from pennantry.sources.season import Season, Source
from pennantry.sources.subscriber_table import SubscriberTable


def email_list_insert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Insert each distinct request into the subscriber table and return the published table.

    Addresses are not normalized, and column defaults apply. Requests with a missing address, an
    address over 255 characters or a multi-digit flag are written to ``rejected_requests`` with a
    reason. New rows are timestamped with ``run_time``, which defaults to the current time; set it
    explicitly for reproducible reruns.
    """
    season = Season.open(spark, source)
    requests = season.table("email_request").distinct()
    with ReleaseStore(
        spark, resolve_output_folder(spark, output, "email_list_insert")
    ).draft() as release:
        release.write({"email_list": season.table("email_list")})
        with external_name(spark) as table_name:
            table = SubscriberTable.create(
                spark, table_name, release.location("email_list")
            )
            release.write({"rejected_requests": table.insert(requests, run_time)})
    return release.read("email_list")


def email_list_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert all requests into the subscriber table and return the published table.

    Addresses are trimmed, lowercased and deduplicated, keeping the most recently modified row. Each
    flag is then updated from the latest request that sets it, unless that request predates the row.
    Rows that violate table constraints are written to ``skipped_subscribers`` and
    ``skipped_requests``.
    """
    season = Season.open(spark, source)
    rejection_reason = subscription_rejection_reason(normalize_address())
    subscribers = season.table("email_list").withColumn("reason", rejection_reason)
    requests = season.table("email_request").withColumn("reason", rejection_reason)
    is_valid = col("reason").isNull()
    release = ReleaseStore(
        spark, resolve_output_folder(spark, output, "email_list_upsert")
    ).publish(
        {
            "email_list": _merge(subscribers.where(is_valid), requests.where(is_valid)),
            "skipped_subscribers": subscribers.where(~is_valid),
            "skipped_requests": requests.where(~is_valid).distinct(),
        }
    )
    return release.read("email_list")


def _merge(subscribers: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge requests into subscribers, aggregating both to one row per address before the join."""
    address = normalize_address().alias("email")
    # Negate so that max() breaks ties by lowest flag, then earliest sign-up, and prefers non-nulls.
    dedup_priority = struct(
        "modified_at",
        *(-col(flag) for flag in FLAG_DEFAULTS),
        -unix_micros("added_at"),
        *FLAG_DEFAULTS,
        "added_at",
    )
    latest_subscribers = subscribers.groupBy(address).agg(
        F.max(dedup_priority).alias("listed")
    )

    def get_latest_update(flag: str) -> Column:
        update = struct("requested_at", "request_id", flag)
        return F.max(when(col(flag).isNotNull(), update)).alias(flag)

    updates = requests.groupBy(address).agg(
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
        *map(get_latest_update, FLAG_DEFAULTS),
    )

    existing_row = col("listed")
    is_new = col("listed").isNull()
    merged_cols = {
        "added_at": when(is_new, col("first_request")).otherwise(
            existing_row["added_at"]
        ),
        "modified_at": greatest(existing_row["modified_at"], "last_request"),
    }
    for flag, default in FLAG_DEFAULTS.items():
        latest_update = col(flag)
        skip_update = latest_update.isNull() | (
            latest_update["requested_at"] < existing_row["modified_at"]
        )
        base_value = when(is_new, default).otherwise(existing_row[flag])
        merged_cols[flag] = (
            when(skip_update, base_value).otherwise(latest_update[flag]).cast("byte")
        )
    merged = latest_subscribers.join(updates, "email", "full").withColumns(merged_cols)
    return merged.select(SCHEMAS["email_list"].names)
