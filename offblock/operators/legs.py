"""Parse movements into legs with typed columns and delay measures.

A leg is one recorded arrival or departure. On an arrival, ``std`` and ``atd`` hold the scheduled and
actual time of *arrival*. Spark prunes unused columns before the scan, so a job only parses the
fields it needs.
"""

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions import delays, times
from offblock.functions.columns import null_to_zero
from offblock.functions.text import cleaned, number, present, whole_number
from offblock.functions.vocabulary import (
    ARRIVAL,
    DEPARTURE,
    VOCABULARIES,
    normalize_term,
)
from offblock.operators.ranking import first_per_key
from offblock.operators.skew import BROADCAST_BYTES_CONF, Lookup, get_int_conf
from offblock.sources.tables import FIELDS, read_movements

# The id that stations enter when they do not know the real one.
PLACEHOLDER_ID = "0"
SLOTS = (1, 2)


# These static expression sets are cached because building one takes hundreds of JVM calls.
@cache
def _null_normalized_fields() -> dict[str, Column]:
    return {name: present(name) for name in FIELDS}


@cache
def _typed_fields() -> dict[str, Column]:
    categorical_fields = {
        name: normalize_term(name, vocabulary)
        for name, vocabulary in VOCABULARIES.items()
    }
    timestamp_fields = {
        "std": times.scheduled_time("std_1", "std_2"),
        "atd": times.parse_time("atd"),
    }
    return _null_normalized_fields() | categorical_fields | timestamp_fields


@cache
def _measures() -> dict[str, Column]:
    return {
        "carrier": cleaned("iata"),
        "station": F.when(is_departure(), F.col("origin")).when(
            is_arrival(), F.col("dest")
        ),
        "month_start": times.month_start("std"),
        "dly_real": delays.delay("std", "atd"),
        "adv_in": delays.minutes_early("std", "atd"),
        **{f"code_{slot}": whole_number(f"dly_{slot}") for slot in SLOTS},
        **{f"minutes_{slot}": null_to_zero(number(f"dly_{slot}_t")) for slot in SLOTS},
    }


@cache
def _net_delay(handling_codes: tuple[int, ...]) -> Column:
    handling_minutes = [
        delays.minutes_for_codes(f"code_{slot}", f"minutes_{slot}", handling_codes)
        for slot in SLOTS
    ]
    return delays.net_delay("dly_real", *handling_minutes)


def is_arrival() -> Column:
    """Return whether a leg is an arrival."""
    return F.col("ad") == ARRIVAL


def is_departure() -> Column:
    """Return whether a leg is a departure."""
    return F.col("ad") == DEPARTURE


def has_direction() -> Column:
    """Return whether a leg has a valid direction (arrival or departure)."""
    return F.col("ad").isin(ARRIVAL, DEPARTURE)


def nullify_missing_tokens(movements: DataFrame) -> DataFrame:
    """Replace missing-value tokens in the raw fields with null, leaving other values unchanged."""
    return movements.withColumns(_null_normalized_fields())


def parse_leg_field(name: str) -> Column:
    """Parse a single raw movement field, so that rows can be filtered before the rest is parsed."""
    return _typed_fields()[name]


def with_measures(
    typed_df: DataFrame, handling_codes: Collection[int] = delays.HANDLING_CODES
) -> DataFrame:
    """Add carrier, station, month, numeric delay slots, delay, earliness and net delay."""
    return typed_df.withColumns(_measures()).withColumn(
        "dly_wo_hndlg", _net_delay(tuple(handling_codes))
    )


def to_legs(
    movements: DataFrame, handling_codes: Collection[int] = delays.HANDLING_CODES
) -> DataFrame:
    """Parse raw movements into legs. No rows are dropped, and other columns pass through."""
    return with_measures(movements.withColumns(_typed_fields()), handling_codes)


def read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``movements`` table and parse it into legs."""
    return to_legs(read_movements(spark, data_dir))


def filter_without_pushdown(legs: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown. Use for conditions on times or delays that many rows satisfy.

    Spark pushes a ``where`` below the projection that feeds it, and would then parse each timestamp once
    per reference and again for the output. Generators are not pushed down.
    """
    return legs.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def with_carrier(df: DataFrame) -> DataFrame:
    """Replace the manually entered ``iata`` of invoices, presets or tiers with a ``carrier`` normalized as for legs."""
    return df.withColumn("carrier", cleaned(present("iata"))).drop("iata")


def recency_key() -> Column:
    """Return a sort key that is greatest for the latest leg, for use in aggregates. See `get_latest_legs`."""
    return F.struct(F.col("std").isNull().alias("undated"), "std", "src_order")


def get_latest_legs(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest leg per key by ``std`` (null counts as latest), breaking ties by last recorded."""
    return first_per_key(legs, keys, [F.desc_nulls_first("std"), F.desc("src_order")])


def filter_identified_legs(legs: DataFrame) -> DataFrame:
    """Return the arrivals and departures that have a rotation id."""
    return legs.filter(has_direction() & F.col("id").isNotNull())


def current_legs(legs: DataFrame) -> DataFrame:
    """Return the latest arrival and the latest departure for each id.

    An initial Spark job counts the legs per id. A Bloom filter then lets legs without duplicates skip the sorts
    and the shuffle, unless broadcasting is disabled for the session.
    """
    legs = filter_identified_legs(legs)
    keys = ["id", "ad"]
    if get_int_conf(legs, BROADCAST_BYTES_CONF) < 0:
        return get_latest_legs(legs, keys)
    leg_counts = legs.groupBy("id").agg(
        F.greatest(F.count_if(is_arrival()), F.count_if(is_departure())).alias("most")
    )
    duplicate_ids = Lookup(leg_counts.filter(F.col("most") > 1).select("id"), on=["id"])
    return duplicate_ids.likely_matches(legs, "left_anti").unionByName(
        get_latest_legs(duplicate_ids.likely_matches(legs), keys)
    )


def current_departures(legs: DataFrame) -> DataFrame:
    """Return the latest departure for each id."""
    return get_latest_legs(
        legs.filter(is_departure() & F.col("id").isNotNull()), ["id"]
    )


def get_flown_departures(legs: DataFrame) -> DataFrame:
    """Return the current departures that have both a scheduled and an actual time."""
    return current_departures(legs).dropna(subset=["std", "atd"])


def explode_delay_slots(legs: DataFrame) -> DataFrame:
    """Explode each leg into two rows with ``slot``, ``code``, ``minutes``, ``code_text`` and ``minutes_text``."""
    slot_structs = [
        F.struct(
            F.lit(slot).alias("slot"),
            F.col(f"code_{slot}").alias("code"),
            F.col(f"minutes_{slot}").alias("minutes"),
            F.col(f"dly_{slot}").alias("code_text"),
            F.col(f"dly_{slot}_t").alias("minutes_text"),
        )
        for slot in SLOTS
    ]
    return legs.select("*", F.inline(F.array(*slot_structs)))
