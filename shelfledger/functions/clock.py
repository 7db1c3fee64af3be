"""Local date and time helpers for timestamps stored as UTC. None of them depend on the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    lit,
    timestamp_add,
    to_date,
    to_timestamp_ntz,
    trunc,
    when,
)

from shelfledger.functions.columns import ColumnOrName, to_column

_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def local_to_utc(local_time: str, timezone: str) -> Column:
    """Convert a local date or time to a UTC timestamp constant. `timezone` is a zone name or an offset."""
    return convert_timezone(
        lit(timezone), lit("UTC"), to_timestamp_ntz(lit(local_time))
    )


def in_window(column: str, window: Sequence[str], timezone: str) -> Column:
    """Check whether a UTC timestamp falls within a half-open window given in local time.

    Converting the bounds instead of the column allows predicate pushdown to the scan.
    """
    start, end = window
    utc_timestamp = col(column)
    return (utc_timestamp >= local_to_utc(start, timezone)) & (
        utc_timestamp < local_to_utc(end, timezone)
    )


def local_date(utc_timestamp: ColumnOrName, timezone: str) -> Column:
    return to_date(convert_timezone(lit("UTC"), lit(timezone), utc_timestamp))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the week containing the date."""
    return trunc(date, "week")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (col(end) - col(start)).cast("decimal(18,6)")


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    millis = to_column(millis)
    valid_millis = when(millis.between(*_EPOCH_MILLIS_RANGE), millis)
    return timestamp_add(
        "MILLISECOND", valid_millis, expr("timestamp_ntz '1970-01-01 00:00:00'")
    )
