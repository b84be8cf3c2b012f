"""Delay propagation across an aircraft's consecutive flights and between airports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_false
from offblock.functions.delays import (
    HANDLING_CODES,
    LATE_INBOUND_CODE,
    CodeSet,
    is_late,
    is_in_codes,
)
from offblock.functions.text import cleaned
from offblock.functions.times import SECONDS_PER_DAY, seconds_between
from offblock.operators.current import read_flown_departures
from offblock.operators.graphs import temporal_reachability, page_rank
from offblock.operators.legs import get_flown_departures, read_legs
from offblock.operators.sequences import Sequences
from offblock.operators.skew import find_hot_keys
from offblock.sources.workspace import checkpoint_to_shared_dir

DISRUPTION_START = datetime(2024, 3, 1)


def _has_delay_code(codes: CodeSet) -> Column:
    return is_in_codes("code_1", codes) | is_in_codes("code_2", codes)


def trace_knock_on_delays(legs: DataFrame) -> DataFrame:
    """Return each delayed departure with the root departure that started its chain of knock-on delays.

    Delay can only be inherited from the same aircraft's previous departure, so the root is the most recent
    departure that did not inherit a delay. A single ordered pass resolves chains of any length.
    """
    legs = legs.withColumn("reg", cleaned("reg"))
    flights = (
        get_flown_departures(legs)
        .dropna(subset="reg")
        .select(
            "reg",
            "std",
            "id",
            "station",
            "dest",
            "dly_real",
            _has_delay_code([LATE_INBOUND_CODE]).alias("blames_inbound"),
            _has_delay_code(HANDLING_CODES).alias("handling"),
        )
    )
    is_knock_on = null_to_false(
        F.expr(
            "blames_inbound AND dly_real > 0 AND before.dly_real > 0 AND before.dest = station"
        )
        & (seconds_between("before.std", "std") <= SECONDS_PER_DAY)
    )
    flight_sequences = (
        Sequences.of(
            flights, ["reg"], ["std", "id"], split=bool(find_hot_keys(legs, ["reg"]))
        )
        .previous("before", "std", "dest", "dly_real")
        .running_count("links", is_knock_on)
        .last_known(
            "root", F.when(~is_knock_on, F.struct("id", "station", "handling", "links"))
        )
    )
    return flight_sequences.rows.filter("dly_real > 0").selectExpr(
        "id",
        "dly_real",
        "root.id AS root_id",
        "root.station AS root_station",
        "CAST(links - root.links AS INT) AS hops",
        "root.handling AS root_handling",
    )


def knock_on_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delay attributed to a late inbound aircraft back to its root departure."""
    return trace_knock_on_delays(read_legs(spark, data_dir))


def rank_delay_sources(flown_departures: DataFrame) -> DataFrame:
    """Compute each airport's late outbound and inbound counts, and its PageRank over destination-to-origin edges."""
    edges = checkpoint_to_shared_dir(
        flown_departures.filter(is_late() & (F.col("origin") != F.col("dest")))
        .groupBy(F.col("dest").alias("node"), F.col("origin").alias("other"))
        .agg(F.count("*").alias("weight"))
    )
    late_counts = (
        edges.selectExpr(
            "stack(2, other, weight, 0L, node, 0L, weight) AS (node, sent, received)"
        )
        .groupBy("node")
        .agg(F.sum("sent").alias("late_sent"), F.sum("received").alias("late_received"))
    )
    return late_counts.join(page_rank(edges), "node").withColumnRenamed(
        "node", "airport"
    )


def airport_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their direct and indirect contribution to network delay."""
    return rank_delay_sources(read_flown_departures(spark, data_dir))


def find_reachable_airports(
    flown_departures: DataFrame,
    start_time: datetime = DISRUPTION_START,
    min_gap_minutes: int = 60,
) -> DataFrame:
    """Return airports reachable from the busiest one via chains of late flights at least `min_gap_minutes` apart."""
    edges = checkpoint_to_shared_dir(
        flown_departures.dropna(subset=["origin", "dest"]).select(
            F.col("origin").alias("node"),
            F.col("dest").alias("other"),
            F.when(is_late(), F.col("atd")).alias("time"),
        )
    )
    start_timestamp = F.lit(start_time.isoformat()).cast("timestamp_ntz")
    busiest_airport = (
        edges.groupBy("node")
        .count()
        .orderBy(F.desc("count"), "node")
        .limit(1)
        .withColumn("ready", start_timestamp)
    )
    reachable_airports = temporal_reachability(
        edges.filter(F.col("time") >= start_timestamp),
        busiest_airport,
        min_gap_minutes * 60,
    )
    return reachable_airports.toDF("airport", "earliest_atd", "fewest_flights")


def disruption_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which airports a disruption at the busiest station could reach, and how soon."""
    return find_reachable_airports(read_flown_departures(spark, data_dir))
