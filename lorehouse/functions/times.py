"""Helpers for timezone-naive UTC timestamps. Nothing here depends on the session or system time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.columns import ColumnOrName, as_column
from lorehouse.schema import TIMESTAMP_TYPE

# Spark's JSON writer truncates timestamps to milliseconds by default.
JSON_TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a literal. A job uses one such value for all rows, so task retries are deterministic."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_TYPE)


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would depend on the session time zone and its DST changes."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), truncate_to_day(timestamp).cast(TIMESTAMP_TYPE)
    )
