"""Arrival time, event time and half-open windows, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    regexp_like,
    substr,
    timestamp_millis,
    try_to_timestamp,
    unix_millis,
    unix_seconds,
    when,
)

HOUR = 3600
DAY = 86400

# Expected formats of a tweet's two event time fields.
EPOCH_MS_PATTERN = "[0-9]{13}"
CREATED_AT_PATTERN = "[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}"
_CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer column down to the nearest multiple of ``step``."""
    column = col(value) if isinstance(value, str) else value
    return column - pmod(column, lit(step))


def arrival_window(seconds: int, name: str = "window_start") -> Column:
    """Return the epoch-aligned window start for ``received_at``, in epoch seconds."""
    return floor_to(unix_seconds("received_at"), seconds).alias(name)


def event_window(seconds: int) -> Column:
    """Return the epoch-aligned window start for ``event_ms``, in epoch seconds."""
    event_seconds = unix_seconds(timestamp_millis("event_ms"))
    return floor_to(event_seconds, seconds).alias("window_start")


def event_ms(
    timestamp_ms: Column | str = "timestamp_ms", created_at: Column | str = "created_at"
) -> Column:
    """Parse event time in epoch milliseconds from the first valid field, or return null."""
    timestamp_col = col(timestamp_ms) if isinstance(timestamp_ms, str) else timestamp_ms
    without_weekday = substr(created_at, lit(5))
    created_at_ms = unix_millis(
        try_to_timestamp(without_weekday, lit(_CREATED_AT_FORMAT))
    )
    return coalesce(
        when(
            _is_full_match(timestamp_col, EPOCH_MS_PATTERN),
            timestamp_col.try_cast("bigint"),
        ),
        when(_is_full_match(created_at, CREATED_AT_PATTERN), created_at_ms),
    )


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    midnight = floor_to(unix_seconds(timestamp_millis(epoch_ms)), DAY)
    return date_from_unix_date((midnight / DAY).cast("int"))


def _is_full_match(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(rf"\A{pattern}\z"))
