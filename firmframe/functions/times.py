"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
)


def periods_since_epoch(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column) -> Column:
    return timestamp_seconds(periods_since_epoch(timestamp, 3_600) * 3_600)


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(periods_since_epoch(timestamp, 86_400).cast("int"))


def utc_month(timestamp: Column) -> Column:
    return trunc(utc_day(timestamp), "month")
