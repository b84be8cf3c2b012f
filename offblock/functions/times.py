"""Parsing and arithmetic for wall-clock timestamps.

Airports record local time without a time zone, so all timestamps are ``timestamp_ntz``. Spark functions that
convert via the session time zone (``date_trunc``, ``date_format``, ``timestampdiff``, ``to_timestamp``)
are avoided because they would shift timestamps that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.functions.columns import ColumnOrName, as_column, let
from offblock.functions.text import SPACE, present, trim_whitespace

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MINUTES_PER_DAY = 1440

# Supported timestamp formats. `_ZERO_PADDED` is a fast path for the most common form of `_LONG_YEAR`.
_DAY_MONTH = r"^(\d\d?)[/.-](\d\d?)[/.-]"
_OPTIONAL_CLOCK = r"( \d\d?:\d\d(?::\d\d)?)?\z"
_ZERO_PADDED = r"^\d\d[/.-]\d\d[/.-]20\d\d \d\d:\d\d(?::\d\d)?\z"
_LONG_YEAR = rf"{_DAY_MONTH}(?!0000)(\d\d\d\d){_OPTIONAL_CLOCK}"
_SHORT_YEAR = rf"{_DAY_MONTH}(\d\d){_OPTIONAL_CLOCK}"
_YEAR_FIRST = rf"^(?!0000)\d\d\d\d-\d\d?-\d\d?{_OPTIONAL_CLOCK}"

_CLOCK = rf"^{SPACE}*+([01]?\d|2[0-3]):([0-5]\d){SPACE}*+\z"


def _normalize_to_year_first(text: Column) -> Column:
    """Convert trimmed text to a year-first format that Spark can cast; null for unsupported formats."""
    day, month, year, time_part = (
        F.substring(text, *span) for span in ((1, 2), (4, 2), (7, 4), (11, 9))
    )
    is_zero_padded = F.octet_length(text).isin(16, 19) & text.rlike(_ZERO_PADDED)
    return (
        F.when(
            is_zero_padded,
            F.concat(year, F.lit("-"), month, F.lit("-"), day, time_part),
        )
        .when(text.rlike(_LONG_YEAR), F.regexp_replace(text, _LONG_YEAR, "$3-$2-$1$4"))
        .when(
            text.rlike(_SHORT_YEAR), F.regexp_replace(text, _SHORT_YEAR, "20$3-$2-$1$4")
        )
        .when(text.rlike(_YEAR_FIRST), text)
    )


def _parse_with_fallback(raw_text: Column, trimmed_text: Column) -> Column:
    """Parse the raw text, falling back to the trimmed text if it matches no supported format.

    Timestamp parsing is the most expensive step of a scan, so text is trimmed only when needed.
    """
    return F.coalesce(
        _normalize_to_year_first(raw_text), let(trimmed_text, _normalize_to_year_first)
    ).try_cast("timestamp_ntz")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a day-first or ISO date with an optional time of day; null for other formats or invalid values."""
    return _parse_with_fallback(as_column(text), trim_whitespace(text))


def scheduled_time(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Parse a timestamp from separate date and time fields; null if either is missing."""
    space = F.lit(" ")
    trimmed_text = trim_whitespace(
        F.concat(
            trim_whitespace(present(date_text)),
            space,
            trim_whitespace(present(time_text)),
        )
    )
    return _parse_with_fallback(F.concat(date_text, space, time_text), trimmed_text)


def taxi_minutes(off_block_time: ColumnOrName, take_off_text: ColumnOrName) -> Column:
    """Return whole minutes from off-block to the ``H:MM`` take-off time, wrapping at midnight; null if invalid."""
    hour, minute = (
        F.regexp_extract(take_off_text, _CLOCK, group).try_cast("int")
        for group in (1, 2)
    )
    diff_minutes = (
        (hour - F.hour(off_block_time)) * 60 + minute - F.minute(off_block_time)
    )
    return F.when(
        as_column(take_off_text).rlike(_CLOCK),
        F.pmod(diff_minutes, F.lit(MINUTES_PER_DAY)),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the unrounded wall-clock minutes from `start` to `end`."""
    return seconds_between(start, end) / 60


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the wall-clock seconds since 1970-01-01, for bucketing and arithmetic."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add seconds to a timestamp. A date is treated as midnight."""
    return (
        as_column(time).cast("timestamp_ntz") + F.expr("INTERVAL '1' SECOND") * seconds
    )


def date_of(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(time), "month")


def month_index(time: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(time) * 12 + F.month(time)
