"""Data quality checks for pairing by rotation id: superseded, unpaired, conflicting and mislabelled legs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions.columns import matching_condition_names
from offblock.functions.text import cleaned
from offblock.functions.times import SECONDS_PER_DAY, date_of, seconds_between
from offblock.operators.current import read_rotations
from offblock.operators.episodes import episodes, spans
from offblock.operators.graphs import connected_components
from offblock.operators.legs import (
    PLACEHOLDER_ID,
    has_direction,
    filter_identified_legs,
    is_arrival,
    is_departure,
    get_latest_legs,
    read_legs,
    recency_key,
    to_legs,
    nullify_missing_tokens,
)
from offblock.operators.skew import Lookup
from offblock.sources.tables import FIELDS, read_movements
from offblock.sources.workspace import checkpoint_to_shared_dir


def find_superseded_legs(movements: DataFrame) -> DataFrame:
    """Return each superseded leg, compared with the latest leg for the same id and direction."""
    key_cols = ["id", "ad"]
    # Duplicates are rare, so find their ids from the key columns alone before reading full rows.
    duplicate_keys = (
        filter_identified_legs(to_legs(movements))
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
    )
    candidates = Lookup(duplicate_keys.select("id"), on=["id"]).join(
        movements, spread_by="src_order", how="left_semi"
    )
    legs = filter_identified_legs(
        to_legs(
            nullify_missing_tokens(candidates).withColumn("written", F.struct(*FIELDS))
        )
    )
    compare_cols = ["src_order", "std", "dly_wo_hndlg", "written"]
    versions = checkpoint_to_shared_dir(legs.select(*key_cols, *compare_cols))
    latest = Lookup(
        get_latest_legs(versions, key_cols).select(
            *key_cols, F.struct(*compare_cols).alias("kept")
        ),
        on=key_cols,
    )
    return (
        latest.join(versions, spread_by="src_order")
        .filter("src_order <> kept.src_order")
        .selectExpr(
            "src_order",
            *key_cols,
            "kept.src_order AS kept_src_order",
            "CASE WHEN written = kept.written THEN 'repeat'"
            " WHEN std IS DISTINCT FROM kept.std THEN 'retimed' ELSE 'revised' END AS kind",
            "kept.dly_wo_hndlg - dly_wo_hndlg AS net_change",
            "kept.std IS NULL AND std IS NOT NULL AS undated_winner",
        )
    )


def superseded_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legs dropped by deduplicating to the latest version, with the change in net delay."""
    return find_superseded_legs(read_movements(spark, data_dir))


def find_unpaired_legs(legs: DataFrame) -> DataFrame:
    """Return the latest leg of each id with only one direction, plus all arrivals and departures without an id."""
    leg = F.struct("src_order", "id", "ad", "carrier", "station", "std")
    unmatched_legs = (
        filter_identified_legs(legs)
        .groupBy("id")
        .agg(
            F.max_by(leg, recency_key()).alias("leg"),
            (F.min("ad") == F.max("ad")).alias("one_way"),
        )
        .filter("one_way")
        .select("leg.*")
        .withColumn(
            "problem", F.when(is_arrival(), "no_departure").otherwise("no_arrival")
        )
    )
    null_id_legs = legs.filter(F.col("id").isNull() & has_direction()).withColumn(
        "problem", F.lit("no_id")
    )
    return unmatched_legs.unionByName(null_id_legs.select(*unmatched_legs.columns))


def unpaired_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legs that cannot be paired and are therefore excluded from reports on complete rotations."""
    return find_unpaired_legs(read_legs(spark, data_dir))


def find_rotation_conflicts(rotations: DataFrame) -> DataFrame:
    """Return rotations whose two legs cannot belong to the same visit, with the reasons in ``conflicts``."""
    conflicts = matching_condition_names(
        {
            "schedule_order": F.col("sta") > F.col("std"),
            "actual_order": F.col("ata") > F.col("atd"),
            "carrier": F.col("carrier_in") != F.col("carrier"),
            "aircraft": cleaned("reg_in") != cleaned("reg"),
            "station": F.col("station_in") != F.col("station"),
        }
    )
    return rotations.select(
        "id", "carrier", "sta", "std", conflicts.alias("conflicts")
    ).filter(F.size("conflicts") > 0)


def rotation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rotations whose arrival and departure contradict each other."""
    return find_rotation_conflicts(read_rotations(spark, data_dir))


def sessionize_visits(legs: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each id's legs into visits at gaps over `max_gap_days`, keeping only ids with multiple visits."""
    gap_seconds = max_gap_days * SECONDS_PER_DAY + 1
    counts = F.count_if(is_arrival()).alias("arrivals"), F.count_if(
        is_departure()
    ).alias("departures")
    dated_spans = spans(
        filter_identified_legs(legs), ["id"], "std", gap_seconds, *counts
    ).filter(F.col("first").isNotNull())
    return (
        episodes(
            dated_spans,
            ["id"],
            gap_seconds,
            F.sum("arrivals").alias("arrivals"),
            F.sum("departures").alias("departures"),
        )
        .withColumn("visits", F.count("*").over(Window.partitionBy("id")))
        .filter("visits > 1")
        .selectExpr(
            "id",
            "episode AS visit_no",
            "visits",
            "first AS first_std",
            "last AS last_std",
            "arrivals",
            "departures",
        )
    )


def reused_rotation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids reused across unrelated visits, which pull the wrong arrivals into a month's master."""
    return sessionize_visits(read_legs(spark, data_dir))


def infer_arrivals_by_registration(legs: DataFrame) -> DataFrame:
    """As-of join each departure without an id to its aircraft's latest arrival at that station within 24 hours.

    Arrivals and departures are unioned into one window partition per aircraft, station and day. Legs with the
    same timestamp are aggregated first, which bounds a partition to one row per second over two days.
    """
    legs = legs.withColumn("reg", cleaned("reg"))
    null_id_departures = checkpoint_to_shared_dir(
        legs.filter(F.col("id").isNull() & is_departure()).select(
            "src_order", "carrier", "station", "reg", "std"
        )
    )
    join_keys = ["reg", "station"]
    departure_keys = null_id_departures.select(
        *join_keys, "std", date_of("std").alias("day"), F.lit(True).alias("asked")
    ).dropna()

    arrival_date = date_of("std")
    arrivals = legs.filter(is_arrival()).select(
        *join_keys,
        "std",
        F.expr(
            "struct(src_order AS arrival_src_order, id AS arrival_id, std AS sta) AS landing"
        ),
        F.explode(F.array(arrival_date, F.date_add(arrival_date, 1))).alias("day"),
    )
    departure_days = Lookup(
        departure_keys.select(*join_keys, "day").distinct(), on=[*join_keys, "day"]
    )
    running_window = (
        Window.partitionBy(*join_keys, "day")
        .orderBy("std")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        departure_days.join(arrivals, spread_by="landing", how="left_semi")
        .unionByName(departure_keys, allowMissingColumns=True)
        .groupBy(*join_keys, "day", "std")
        .agg(F.max("landing").alias("landing"), F.max("asked").alias("asked"))
        .withColumn("landing", F.last("landing", ignorenulls=True).over(running_window))
        .filter(
            F.col("asked") & (seconds_between("landing.sta", "std") <= SECONDS_PER_DAY)
        )
        .select(*join_keys, "std", "landing")
    )
    inferred_pairs = Lookup(matches, on=[*join_keys, "std"]).join(
        null_id_departures, spread_by="src_order", how="left"
    )
    return inferred_pairs.select(*null_id_departures.columns, "landing.*")


def pair_by_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an arrival for each departure that lacks a rotation id, matching on aircraft registration."""
    return infer_arrivals_by_registration(read_legs(spark, data_dir))


def group_linked_rotation_ids(legs: DataFrame) -> DataFrame:
    """Find connected components of ids linked by legs with the same direction, aircraft and scheduled time."""
    flight_keys = ["ad", "reg", "std"]
    flight_ids = checkpoint_to_shared_dir(
        filter_identified_legs(legs)
        .filter(F.col("id") != PLACEHOLDER_ID)
        .select("id", "ad", cleaned("reg").alias("reg"), "std")
    ).dropna()
    # An edge from each of a flight's ids to its minimum id connects them all without generating every pair.
    id_bounds = flight_ids.groupBy(*flight_keys).agg(
        F.min("id").alias("other"), F.max("id").alias("last")
    )
    edges = (
        Lookup(id_bounds.filter("other <> last"), on=flight_keys)
        .join(flight_ids, spread_by="id")
        .filter("id <> other")
    )
    components = connected_components(edges.withColumnRenamed("id", "node"))
    return components.selectExpr(
        "node AS id", "component AS group_id", "size AS group_size"
    )


def relinked_rotation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same visit, so that the visit is charged only once."""
    return group_linked_rotation_ids(read_legs(spark, data_dir))
