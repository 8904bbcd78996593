"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert a TIMESTAMP_NTZ to an
instant first, which shifts times in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, hour, minute, trunc, when

_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal with the same wall-clock value."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a datetime without a time zone, got {timestamp}")
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def interval_literal(length: timedelta) -> Column:
    """Return a day-time interval literal with microsecond precision."""
    return expr(f"INTERVAL {length // timedelta(microseconds=1)} MICROSECONDS")


def date_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(time).cast("date")


def truncate_to_month(time: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(date_of(time), "month")


def minute_of_day(time: Column | str) -> Column:
    """Return the minutes since midnight, truncating seconds."""
    return hour(time) * 60 + minute(time)


def parse_minute_of_day(text: Column | str) -> Column:
    """Parse an ``HH:mm:00`` string as minutes since midnight, or null for any other format."""
    text = _to_column(text)
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return when(text.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:00\z"), minutes)


def _exact_seconds(start: Column | str, end: Column | str) -> Column:
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including fractional seconds."""
    return _exact_seconds(start, end).cast("double")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return (_exact_seconds(start, end) * 1_000_000).cast("bigint")


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the epoch-aligned bucket index of ``time``, with ``width`` in whole seconds."""
    epoch_seconds = floor(_exact_seconds(timestamp_ntz_literal(_EPOCH), time)).cast(
        "bigint"
    )
    return floor(epoch_seconds / int(width.total_seconds()))
