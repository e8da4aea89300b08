"""UTC date and time parts and elapsed times, computed from Unix epoch time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_ZONED_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?: UTC|[+-]\d\d:\d\d)\z"
_LOOSE_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?"


def parse_event_time(text: Column, loose: bool = False) -> Column:
    """The instant written as ``2024-04-02 09:30:00 UTC`` or with an offset; null if there is none.

    ``loose`` also allows a ``T`` before the hour, a fraction of a second, ``Z``, and no zone, which means UTC.
    """
    if not loose:
        return when(
            text.rlike(_ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz")
        )
    zoned_text = when(
        text.rlike(rf"{_LOOSE_TIMESTAMP_PATTERN}(?: UTC|Z|[+-]\d\d:\d\d)\z"), text
    )
    return zoned_text.when(
        text.rlike(rf"{_LOOSE_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp_ltz")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def truncate_to_hour(timestamp: Column | str) -> Column:
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, HOUR_SECONDS))


def extract_time_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract the UTC ``day`` of the month, ``hour``, ``minute`` and ``weekday`` (Monday is 0)."""
    epoch_seconds = unix_seconds(timestamp)
    date = utc_date(timestamp)
    return {
        "day": dayofmonth(date).cast("long"),
        "hour": floor(pmod(epoch_seconds, DAY_SECONDS) / HOUR_SECONDS),
        "minute": floor(pmod(epoch_seconds, HOUR_SECONDS) / MINUTE_SECONDS),
        "weekday": weekday(date).cast("long"),
    }


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def elapsed_seconds(
    start: Column | str = "start_time", end: Column | str = "end_time"
) -> Column:
    """Return the total elapsed time in seconds, including fractional seconds."""
    return elapsed_micros(start, end) / MICROS_PER_SECOND


def elapsed_whole_seconds(start: Column | str, end: Column | str) -> Column:
    return call_function("div", elapsed_micros(start, end), lit(MICROS_PER_SECOND))


def session_duration(
    start: Column | str = "start_time",
    end: Column | str = "end_time",
    wrap_days: bool = True,
) -> Column:
    """Return the model's ``duration`` feature in whole seconds, modulo one day by default (24:00:30 gives 30)."""
    seconds = elapsed_whole_seconds(start, end)
    return seconds % DAY_SECONDS if wrap_days else seconds
