"""Expressions for delay, earliness and the delay attributable to ground handling.

All results are in whole minutes, rounded half to even. A leg has two delay *slots*, each holding a
delay code and the minutes that the station attributes to it.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.columns import (
    ColumnOrName,
    as_column,
    null_to_false,
    null_to_zero,
)
from offblock.functions.times import minutes_between

# Delay codes attributed to ground handling.
HANDLING_CODES = (12, 13, 15, 18, 31, 32, 33, 34, 35, 39, 52)
# Delay code for a late inbound aircraft.
LATE_INBOUND_CODE = 93
# Maximum delay, in minutes, for a flight to count as on time.
ON_TIME_MINUTES = 15

CodeSet = Collection[int] | DataFrame

_MAX_MINUTES = 9e18


def round_minutes(minutes: Column) -> Column:
    """Round non-null, manually entered minutes to a long, clamping values like ``1e30`` to avoid an overflow error."""
    clamped = F.least(F.greatest(minutes, F.lit(-_MAX_MINUTES)), F.lit(_MAX_MINUTES))
    return F.rint(clamped).cast("long")


def clamp_to_long(total: Column) -> Column:
    """Cast a sum of non-negative ``decimal(38,0)`` minutes to a long, returning the maximum long on overflow."""
    return F.coalesce(total.try_cast("long"), F.lit(2**63 - 1))


def delay(scheduled: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the delay in minutes, or null unless `actual` is after `scheduled`. A 30-second delay rounds to 0."""
    is_delayed = as_column(actual) > as_column(scheduled)
    return F.when(is_delayed, F.rint(minutes_between(scheduled, actual)).cast("long"))


def minutes_early(scheduled: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the minutes ahead of schedule: 0 if not early, null if either time is null."""
    is_delayed = as_column(actual) > as_column(scheduled)
    return F.when(is_delayed, 0).otherwise(
        F.rint(minutes_between(actual, scheduled)).cast("long")
    )


def is_late(minutes: ColumnOrName = "dly_real") -> Column:
    """Return whether the delay exceeds the on-time threshold; false for a null delay."""
    return null_to_false(as_column(minutes) > ON_TIME_MINUTES)


def is_in_codes(code: ColumnOrName, codes: CodeSet) -> Column:
    """Return whether the code is in a collection of integers or a single-column DataFrame; never null."""
    return null_to_false(
        as_column(code).isin(codes if isinstance(codes, DataFrame) else list(codes))
    )


def minutes_for_codes(
    code: ColumnOrName, minutes: ColumnOrName, codes: CodeSet = HANDLING_CODES
) -> Column:
    """Return a delay slot's minutes if its code is in `codes`, otherwise 0."""
    return F.when(is_in_codes(code, codes), as_column(minutes)).otherwise(0.0)


def net_delay(gross_delay: ColumnOrName, *deductions: ColumnOrName) -> Column:
    """Subtract the deductions from the gross delay (null treated as 0). The result is never negative or null."""
    remaining = null_to_zero(gross_delay)
    for minutes in deductions:
        remaining = remaining - as_column(minutes)
    return round_minutes(F.greatest(remaining, F.lit(0.0)))


def coded_minutes(
    first_minutes: ColumnOrName = "minutes_1",
    second_minutes: ColumnOrName = "minutes_2",
) -> Column:
    """Sum the minutes of both delay slots, regardless of their codes."""
    return round_minutes(as_column(first_minutes) + as_column(second_minutes))


def info_required(gross_delay: ColumnOrName, coded_delay: ColumnOrName) -> Column:
    """Return ``YES`` if the coded minutes differ from the delay, empty if they match, or null if the delay is null."""
    is_mismatch = as_column(gross_delay) != as_column(coded_delay)
    return F.when(is_mismatch, "YES").when(~is_mismatch, "")
