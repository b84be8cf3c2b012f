"""Full-history tables with no month filter: normalised, sorted and paired movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.times import month_index
from offblock.operators.layout import with_scheduled_time
from offblock.operators.legs import (
    current_legs,
    is_arrival,
    is_departure,
    read_legs,
    filter_without_pushdown,
    nullify_missing_tokens,
)
from offblock.operators.master import MASTER_COLUMNS
from offblock.operators.rotations import (
    arrivals_with_any_departure,
    departures_with_any_arrival,
    has_arrival,
    has_departure,
    own_rotations,
)
from offblock.operators.sequences import with_global_row_number
from offblock.operators.skew import Lookup
from offblock.sources.sinks import store, store_partitioned
from offblock.sources.tables import read_movements
from offblock.sources.workspace import resolve_output_dir


def sort_by_schedule(movements: DataFrame) -> DataFrame:
    """Sort movements by scheduled time, nulls last, and add the global row number as ``seq_no``."""
    return with_global_row_number(
        with_scheduled_time(movements),
        [F.asc_nulls_last("std"), F.asc("src_order")],
        "seq_no",
    )


def chronological_movements(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Number all movements by scheduled time and write them, preserving that order across files."""
    movements = nullify_missing_tokens(read_movements(spark, data_dir))
    sorted_movements = sort_by_schedule(
        movements.select("src_order", "id", "std_1", "std_2")
    )
    timeline = sorted_movements.select(
        "src_order", "seq_no", "id", "std_1", "std_2", "std"
    )
    return store(
        timeline, f"{resolve_output_dir(spark, out, 'history')}/chronological_movements"
    )


def normalized_movements(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write all movements with cleaned codes, parsed timestamps and numeric delay slots, partitioned by month."""
    normalized_legs = read_legs(spark, data_dir).select(
        "src_order",
        "id",
        "ad",
        "carrier",
        "transport",
        "flt_type",
        "std",
        "atd",
        "code_1",
        "minutes_1",
        "code_2",
        "minutes_2",
        "month_start",
    )
    path = f"{resolve_output_dir(spark, out, 'history')}/normalized_movements"
    return store_partitioned(normalized_legs, path, "month_start").drop("month_start")


def current_leg_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Materialise the current legs with all their metrics, so downstream jobs can share one parse and shuffle.

    The table is partitioned by month and sorted by direction and carrier for partition pruning and data skipping.
    It is valid input for any transformation that takes current legs or flown departures.
    """
    legs = current_legs(read_legs(spark, data_dir)).select(
        "src_order",
        *MASTER_COLUMNS,
        "carrier",
        "station",
        "month_start",
        "adv_in",
        "dly_wo_hndlg",
        "code_1",
        "minutes_1",
        "code_2",
        "minutes_2",
    )
    clustered_legs = legs.hint("rebalance", "month_start").sortWithinPartitions(
        "month_start", "ad", "carrier"
    )
    return store(
        clustered_legs,
        f"{resolve_output_dir(spark, out, 'history')}/current_leg_table",
        split_by="month_start",
    )


def find_cross_month_arrivals(legs: DataFrame) -> DataFrame:
    """Return each arrival once for every other calendar month that has a departure with the same id."""
    legs = legs.filter(F.col("id").isNotNull())
    dated_departures = filter_without_pushdown(
        legs.filter(is_departure()), F.col("std").isNotNull()
    )
    return (
        Lookup(
            dated_departures.select(
                "id", F.col("month_start").alias("report_month")
            ).distinct(),
            on=["id"],
        )
        .join(legs.filter(is_arrival()), spread_by="src_order")
        .withColumn("months_apart", month_index("report_month") - month_index("std"))
        .filter(~F.col("months_apart").eqNullSafe(0))
        .select(
            "src_order",
            "report_month",
            "id",
            "carrier",
            F.col("std").alias("sta"),
            "months_apart",
        )
    )


def cross_month_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List arrivals that are reported in their departure's month rather than their own."""
    return find_cross_month_arrivals(read_legs(spark, data_dir))


def pair_rotations(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write complete rotations, joining the latest arrival and departure for each carrier and id."""
    rotations = own_rotations(
        read_legs(spark, data_dir), F.col("carrier").isNotNull()
    ).select(
        "carrier",
        "id",
        "transport_a",
        "transport_d",
        "flt_type_a",
        "flt_type_d",
        "reg",
        "model",
        "mtow",
        "stand",
        "origin",
        "dest",
        "flt_n_in",
        "sta",
        "ata",
        "adv_in",
        "flt_n_out",
        "std",
        "atd",
        "dly_real",
        "dly_wo_hndlg",
    )
    return store(rotations, f"{resolve_output_dir(spark, out, 'history')}/rotations")


def arrivals_with_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how early each carrier's arrivals were, including those with no matching departure."""
    return arrivals_with_any_departure(
        read_legs(spark, data_dir), F.col("carrier").isNotNull()
    ).select(
        "carrier",
        "id",
        "flt_n_in",
        "sta",
        "ata",
        "adv_in",
        has_departure().alias("matched"),
        "carrier_out",
        "flt_n_out",
        "reg",
        "stand",
        "origin",
        "dest",
        "std",
        "atd",
    )


def departures_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay of each carrier's departures, including those with no matching arrival."""
    return departures_with_any_arrival(
        read_legs(spark, data_dir), F.col("carrier").isNotNull()
    ).select(
        "carrier",
        "id",
        "flt_n_out",
        "std",
        "atd",
        "dly_real",
        "dly_wo_hndlg",
        has_arrival().alias("matched"),
        "carrier_in",
        "flt_n_in",
        "sta",
        "ata",
    )
