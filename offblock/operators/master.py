"""Monthly master tables: a month's departures and their matching arrivals from any month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.vocabulary import ARRIVAL, DEPARTURE
from offblock.operators.legs import (
    is_arrival,
    is_departure,
    parse_leg_field,
    to_legs,
    filter_without_pushdown,
)
from offblock.operators.skew import (
    Lookup,
    find_hot_keys_in_sample,
    salted_join,
    get_sample_fraction,
)
from offblock.sources.report_store import MONTH_COLUMN
from offblock.sources.workspace import checkpoint_to_shared_dir

MASTER_COLUMNS = (
    "id",
    "ad",
    "transport",
    "flt_type",
    "reg",
    "model",
    "mtow",
    "seats",
    "stand",
    "iata",
    "flt_n",
    "origin",
    "dest",
    "std",
    "atd",
    "dly_real",
    "dly_1",
    "dly_1_t",
    "dly_2",
    "dly_2_t",
    "atot",
)
# Struct of the caller's pass-through columns. Nesting them avoids name collisions with the leg columns.
EXTRAS_COLUMN = "_extras"
ALL_MONTHS = tuple(range(1, 13))
DEFAULT_MONTH = 3


def validate_months(months: Sequence[int]) -> None:
    """Raise `ValueError` if `months` is empty or contains anything but integers from 1 to 12."""
    if not months or any(
        type(month) is not int or month not in ALL_MONTHS for month in months
    ):
        raise ValueError(f"a month is a number from 1 to 12, got {list(months)}")


def filter_departures_by_month(
    movements: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Return the departure legs scheduled in the given months of any year."""
    validate_months(months)
    return filter_without_pushdown(
        to_legs(movements).filter(is_departure()), F.month("std").isin(list(months))
    )


def get_departure_months_by_id(departures: DataFrame) -> DataFrame:
    """Return each id with an array of the ``months`` in which it departs. Expects a non-null ``std``."""
    # A month bitmask keeps the aggregation buffer fixed-width, so Spark uses hash instead of sort aggregation.
    masks = (
        departures.dropna(subset="id")
        .groupBy("id")
        .agg(F.expr("bit_or(shiftleft(1, month(std))) AS mask"))
    )
    month_array = F.filter(
        F.lit(list(ALL_MONTHS)), lambda month: F.bit_get("mask", month) == 1
    )
    return masks.select("id", month_array.alias("months"))


def build_monthly_masters(movements: DataFrame, months: Sequence[int]) -> DataFrame:
    """Build the master tables for the given months, identified by ``month_no``. Legs are not deduplicated.

    An arrival is assigned to the month of its departure regardless of its own date, so it can appear in several
    masters. Besides the master columns, the output keeps ``src_order`` to identify the later of two legs, and
    `EXTRAS_COLUMN` if present. The history is scanned twice, once for departures and once for their arrivals.
    Few rows beyond those in the output are shuffled or fully parsed.
    """
    validate_months(months)
    columns = [
        *MASTER_COLUMNS,
        "src_order",
        *({EXTRAS_COLUMN} & set(movements.columns)),
    ]
    arrival_filter = parse_leg_field("ad") == ARRIVAL
    departure_filter = (parse_leg_field("ad") == DEPARTURE) & F.month(
        parse_leg_field("std")
    ).isin(list(months))
    # The first scan also samples the arrivals for hot key detection.
    sample_filter = arrival_filter & (
        F.pmod(
            F.xxhash64("src_order"), F.lit(round(1 / get_sample_fraction(movements)))
        )
        == 0
    )
    first_scan = checkpoint_to_shared_dir(
        to_legs(movements.filter(departure_filter | sample_filter)).select(*columns)
    )
    departures = first_scan.filter(is_departure())

    month_lookup = Lookup(get_departure_months_by_id(departures), on=["id"])
    arrivals = movements.filter(arrival_filter)
    if month_lookup.is_small:
        joined = arrivals.join(month_lookup.hinted, "id")
    else:
        hot_keys = find_hot_keys_in_sample(first_scan.filter(is_arrival()), ["id"])
        joined = salted_join(
            month_lookup.likely_matches(arrivals),
            month_lookup.table,
            ["id"],
            hot_keys,
            "src_order",
        )
    matched_arrivals = to_legs(joined).select(
        *columns, F.explode("months").alias(MONTH_COLUMN)
    )
    return departures.withColumn(MONTH_COLUMN, F.month("std")).unionByName(
        matched_arrivals
    )


def master_sort_order() -> list[Column]:
    """Return the sort order of a stored master table: departures, then arrivals, each by scheduled time."""
    return [F.desc("ad"), F.asc_nulls_last("std"), F.asc("src_order")]
