"""The subscriber catalog table, with column defaults and validated inserts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from pennantry.functions.addresses import (
    FLAG_DEFAULTS,
    MAX_ADDRESS_LENGTH,
    subscription_rejection_reason,
)

CREATE_SUBSCRIBER_TABLE = f"""
CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) (
    email VARCHAR({MAX_ADDRESS_LENGTH}),
    is_active TINYINT DEFAULT {FLAG_DEFAULTS["is_active"]},
    is_test_email TINYINT DEFAULT {FLAG_DEFAULTS["is_test_email"]},
    added_at TIMESTAMP DEFAULT current_timestamp(),
    modified_at TIMESTAMP DEFAULT current_timestamp()
) USING parquet LOCATION :location
"""


@dataclass(frozen=True)
class SubscriberTable:
    spark: SparkSession
    name: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str) -> SubscriberTable:
        """Register an external table at ``location``, which may already contain subscribers."""
        spark.sql(CREATE_SUBSCRIBER_TABLE, args={"name": name, "location": location})
        return cls(spark, name)

    def insert(
        self, requests: DataFrame, run_time: datetime | None = None
    ) -> DataFrame:
        """Insert valid requests and return the rejected ones with a ``reason`` column.

        Parquet tables don't enforce NOT NULL or range constraints, so they are checked here. Null
        or missing flags get their defaults. Both timestamps are set to ``run_time``, which
        defaults to the current time.
        """
        missing_flags = {
            flag: lit(None).cast("int")
            for flag in FLAG_DEFAULTS.keys() - requests.columns
        }
        reason = subscription_rejection_reason(col("email"))
        checked_df = requests.withColumns(missing_flags).withColumn("reason", reason)
        timestamp = lit(run_time) if run_time else current_timestamp()
        flags = [
            coalesce(flag, lit(default)).cast("byte")
            for flag, default in FLAG_DEFAULTS.items()
        ]
        valid_df = checked_df.where(col("reason").isNull()).select(
            "email", *flags, timestamp, timestamp
        )
        valid_df.write.insertInto(self.name)
        return checked_df.where(col("reason").isNotNull())
