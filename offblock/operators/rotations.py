"""Rotations: the arrival and the departure that share an id, joined into one row.

Each side is deduplicated to its latest leg before the join, so an id with many legs never causes
fan-out. Contracts differ in which carriers' legs may be paired, and the carrier filter is always applied
*before* deduplication; a single shared rotations table would give different results. `scope` lists
additional join keys, such as the month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.times import SECONDS_PER_HOUR
from offblock.operators.legs import is_arrival, is_departure, get_latest_legs

# Ground time jobs treat a longer gap between two legs as a data error rather than a single turnaround.
MAX_GROUND_TIME_SECONDS = 48 * SECONDS_PER_HOUR

# Arrival columns and their names in a rotation. Aircraft, stand, route and delay slots come from the departure.
ARRIVAL_COLUMN_MAP = {
    "src_order": "src_order_in",
    "carrier": "carrier_in",
    "transport": "transport_a",
    "flt_type": "flt_type_a",
    "flt_n": "flt_n_in",
    "reg": "reg_in",
    "station": "station_in",
    "std": "sta",
    "atd": "ata",
    "dly_real": "dly_in",
    "adv_in": "adv_in",
}
DEPARTURE_COLUMN_MAP = {
    "src_order": "src_order_out",
    "transport": "transport_d",
    "flt_type": "flt_type_d",
    "flt_n": "flt_n_out",
}


def select_arrival_columns(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys and the leg columns, renamed for the arrival side of a rotation."""
    return legs.selectExpr(
        *keys, *[f"{name} AS {alias}" for name, alias in ARRIVAL_COLUMN_MAP.items()]
    )


def select_departure_columns(legs: DataFrame) -> DataFrame:
    """Select the leg columns, renamed for the departure side of a rotation."""
    return (
        legs.drop("adv_in")
        .withColumnsRenamed(DEPARTURE_COLUMN_MAP)
        .withColumn("carrier_out", F.col("carrier"))
    )


def _join_latest_legs(
    arrivals: DataFrame,
    arrival_keys: list[str],
    departures: DataFrame,
    departure_keys: list[str],
    how: str,
) -> DataFrame:
    """Join the latest departure (left) and the latest arrival (right) on their common keys."""
    inbound = select_arrival_columns(
        get_latest_legs(arrivals.filter(is_arrival()), arrival_keys), arrival_keys
    )
    outbound = select_departure_columns(
        get_latest_legs(departures.filter(is_departure()), departure_keys)
    )
    join_keys = [key for key in arrival_keys if key in departure_keys]
    arrival_only_keys = [key for key in arrival_keys if key not in join_keys]
    return outbound.drop(*arrival_only_keys).join(inbound, join_keys, how)


def _join_latest_legs_null_safe(
    arrivals: DataFrame,
    arrival_keys: list[str],
    departures: DataFrame,
    departure_keys: list[str],
    how: str,
) -> DataFrame:
    """Like `_join_latest_legs`, but treat null ids as equal to each other.

    Empty ids are parsed as null, so the empty string is a safe sentinel for null in a plain equi-join. A
    null-safe join condition could not reuse the partitioning from the preceding deduplication.
    """
    joined = _join_latest_legs(
        arrivals.fillna({"id": ""}),
        arrival_keys,
        departures.fillna({"id": ""}),
        departure_keys,
        how,
    )
    return joined.replace("", None, "id")


def rotations(
    legs: DataFrame, how: str = "inner", scope: Sequence[str] = ()
) -> DataFrame:
    """Join the latest departure and arrival for each non-null id. With ``left``, the arrival may be missing."""
    legs_with_id = legs.filter(F.col("id").isNotNull())
    keys = ["id", *scope]
    return _join_latest_legs(legs_with_id, keys, legs_with_id, keys, how)


def own_rotations(
    legs: DataFrame, chosen: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each `chosen` carrier's latest departure per id to the same carrier's latest arrival."""
    keys = ["id", "carrier", *scope]
    return _join_latest_legs_null_safe(
        legs.filter(chosen), keys, legs.filter(chosen), keys, "inner"
    )


def departures_with_any_arrival(
    legs: DataFrame, chosen: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each `chosen` carrier's latest departure per id, with the latest arrival of any carrier if present."""
    return _join_latest_legs_null_safe(
        legs, ["id", *scope], legs.filter(chosen), ["id", "carrier", *scope], "left"
    )


def arrivals_with_any_departure(
    legs: DataFrame, chosen: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each `chosen` carrier's latest arrival per id, with the latest departure of any carrier if present."""
    return _join_latest_legs_null_safe(
        legs.filter(chosen), ["id", "carrier", *scope], legs, ["id", *scope], "right"
    )


def has_arrival() -> Column:
    """Return whether a rotation row has an arrival."""
    return F.col("src_order_in").isNotNull()


def has_departure() -> Column:
    """Return whether a rotation row has a departure."""
    return F.col("src_order_out").isNotNull()
