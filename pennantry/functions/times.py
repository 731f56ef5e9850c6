"""Conversions for caller-supplied timestamps."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit

MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC, like all stored timestamps."""
    return lit(_ensure_timezone(timestamp))


def unix_micros(timestamp: datetime) -> int:
    """Return microseconds since the Unix epoch, matching Spark's ``unix_micros``."""
    epoch = datetime.fromtimestamp(0, timezone.utc)
    return (_ensure_timezone(timestamp) - epoch) // MICROSECOND


def _ensure_timezone(timestamp: datetime) -> datetime:
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
