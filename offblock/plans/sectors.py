"""Match each departure to its arrival at the next station."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions.text import cleaned
from offblock.functions.times import SECONDS_PER_DAY, date_of, seconds_between
from offblock.operators.current import read_current_legs
from offblock.operators.legs import is_arrival, is_departure
from offblock.operators.ranking import top_n_per_key
from offblock.operators.skew import Lookup
from offblock.sources.workspace import checkpoint_to_shared_dir

_ROUTE_KEY = ["reg", "origin", "dest"]


def _find_next_landings(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Find the next two ``landings`` for each departure route and ``std``, on the same or the following day.

    Each id has one current arrival, so the second is a fallback for when the first shares the departure's id.
    Legs are aggregated per second before windowing by route and day, which bounds partition size regardless of traffic.
    """
    day = date_of("std")
    group_keys = [*_ROUTE_KEY, "day", "std"]
    landing = F.expr("struct(std AS sta, place, id, atd AS ata, adv_in)").alias(
        "landing"
    )
    landings = top_n_per_key(arrivals, [*_ROUTE_KEY, "std"], [F.desc("src_order")], 2)
    landings = landings.select(
        *_ROUTE_KEY,
        "std",
        landing,
        F.explode(F.array(F.date_sub(day, 1), day)).alias("day"),
    )
    departure_keys = departures.select(
        *_ROUTE_KEY, "std", day.alias("day"), F.lit(True).alias("asked")
    )
    timeline = landings.unionByName(departure_keys, allowMissingColumns=True).groupBy(
        *group_keys
    )
    timeline = timeline.agg(
        F.sort_array(F.collect_list("landing")).alias("landings"),
        F.max("asked").alias("asked"),
    )

    lookahead_window = (
        Window.partitionBy(*_ROUTE_KEY, "day")
        .orderBy(F.desc("std"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_landings = F.last(
        F.when(F.size("landings") > 0, F.col("landings")), ignorenulls=True
    ).over(lookahead_window)
    first_two_landings = F.slice(
        F.concat("landings", F.coalesce(next_landings, F.array())), 1, 2
    )
    candidates = timeline.withColumn(
        "landings", F.when(F.size("landings") > 0, first_two_landings)
    )
    return (
        candidates.withColumn("landings", next_landings)
        .filter("asked")
        .select(*_ROUTE_KEY, "std", "landings")
        .dropna()
    )


def build_sectors(current_legs: DataFrame) -> DataFrame:
    """Left-join each current departure with a non-null aircraft, route and scheduled time to its landing.

    The landing is the earliest arrival with the same aircraft and route but a different id, scheduled up to 24 hours
    later; ties are broken by the latest source record. Unmatched departures get the ``status`` ``missing`` if the
    destination appears as a station in the data, and ``outside`` otherwise.
    """
    columns = [
        "src_order",
        "id",
        "ad",
        "carrier",
        "station",
        "origin",
        "dest",
        "std",
        "atd",
        "adv_in",
    ]
    legs = checkpoint_to_shared_dir(
        current_legs.select(*columns, cleaned("reg").alias("reg"))
    )
    valid_legs = legs.dropna(subset=[*_ROUTE_KEY, "std"])
    departures = valid_legs.filter(is_departure())
    landing_lookup = Lookup(
        _find_next_landings(departures, valid_legs.filter(is_arrival())),
        on=[*_ROUTE_KEY, "std"],
    )
    station_lookup = Lookup(
        legs.selectExpr("station AS dest", "true AS served").distinct(), on=["dest"]
    )

    eligible_landings = F.filter(
        "landings",
        lambda landing: (landing["id"] != F.col("id"))
        & (seconds_between("std", landing["sta"]) <= SECONDS_PER_DAY),
    )
    sectors = landing_lookup.join(departures, spread_by="id", how="left").withColumn(
        "landing", F.get(eligible_landings, 0)
    )
    status = (
        F.when(F.col("landing").isNotNull(), "landed")
        .when(F.col("served"), "missing")
        .otherwise("outside")
    )
    return station_lookup.join(sectors, spread_by="id", how="left").select(
        *["id", "carrier", "origin", "dest", "std"],
        F.col("landing.id").alias("arrival_id"),
        seconds_between("std", "landing.sta").alias("planned_seconds"),
        seconds_between("atd", "landing.ata").alias("actual_seconds"),
        "landing.adv_in",
        status.alias("status"),
    )


def flight_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each departure to its landing to detect unrecorded arrivals and schedule padding."""
    return build_sectors(read_current_legs(spark, data_dir))
