"""Streaming alerts that are raised from the message feed and retracted when a correction invalidates them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_false
from offblock.functions.tariffs import surcharge_percentages
from offblock.functions.times import SECONDS_PER_HOUR, add_seconds
from offblock.operators.legs import is_arrival, is_departure
from offblock.operators.messages import (
    is_set_message,
    message_sort_key,
    parse_valid_messages,
)
from offblock.sources.tables import stream_table
from offblock.sources.versioned import KeyedTable
from offblock.streaming.job import StreamJob

# Grace period after the scheduled time before an unreported departure is overdue.
GRACE_SECONDS = SECONDS_PER_HOUR


def _upsert_alerts(
    alerts: KeyedTable, updates_df: DataFrame, version: int, raised: Column
) -> None:
    """Upsert alerts where `raised` is true. Where it is false, write a delete only if the ID has an active alert."""
    retracted_df = updates_df.filter(~raised).join(
        alerts.read(before=version), "id", "left_semi"
    )
    alerts.merge(
        updates_df.filter(raised).unionByName(retracted_df),
        version,
        delete_when=~raised,
    )


class SurchargeAlerts(StreamJob):
    """Maintains one alert for each rotation whose active legs incur a surcharge."""

    name = "surcharge_alerts"
    output_mode = "update"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        schema = "id string, carrier string, std timestamp_ntz, pct_in int, pct_out int"
        self.alerts = KeyedTable(spark, f"{self.folder}/alerts", schema, ["id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        inbound = F.expr(
            "struct(carrier AS carrier_in, flt_type AS flt_type_a, adv_in)"
        )
        outbound = F.expr(
            "struct(carrier, flt_type AS flt_type_d, std, atd, dly_real, dly_wo_hndlg)"
        )
        active_leg_aggs = [
            F.max_by(
                F.when(is_set_message(), leg),
                F.when(matches_direction, message_sort_key()),
            ).alias(name)
            for name, leg, matches_direction in (
                ("inbound", inbound, is_arrival()),
                ("outbound", outbound, is_departure()),
            )
        ]
        rotations_df = (
            parse_valid_messages(stream_df)
            .groupBy("id")
            .agg(*active_leg_aggs)
            .select("id", "inbound.*", "outbound.*")
        )
        surcharges_df = rotations_df.withColumns(
            surcharge_percentages(F.col("carrier_in") == F.col("carrier"))
        )
        return surcharges_df.select(*self.alerts.schema.names)

    def store(self, batch_df: DataFrame, version: int) -> None:
        _upsert_alerts(
            self.alerts, batch_df, version, raised=F.expr("pct_in > 0 OR pct_out > 0")
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_surcharge_alerts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Raise surcharge alerts as flights are reported, and update or retract them when corrections arrive."""
    return SurchargeAlerts(spark, out).catch_up(
        stream_table(spark, data_dir, "movement_feed")
    )


class OverdueDepartures(StreamJob):
    """Maintains one alert for each scheduled departure that was neither flown nor cancelled by its deadline.

    Deadlines are checked against event time: the maximum ``sent_at`` seen so far. Departures not yet due are kept
    in a small table that every micro-batch re-evaluates, so an alert can fire without another message for its ID.
    """

    name = "overdue_departures"
    output_mode = "update"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        schema = (
            "id string, carrier string, station string, "
            "std timestamp_ntz, deadline timestamp_ntz, resolved_at timestamp_ntz"
        )
        self.alerts = KeyedTable(spark, f"{self.folder}/alerts", schema, ["id"])
        self.waiting = KeyedTable(spark, f"{self.folder}/waiting", schema, ["id"])
        self.clock = KeyedTable(
            spark, f"{self.folder}/clock", "last_sent timestamp_ntz", ["last_sent"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_pending = is_set_message() & F.col("atd").isNull()
        plan = F.struct("carrier", "station", "std")
        return (
            parse_valid_messages(stream_df)
            .filter(is_departure())
            .groupBy("id")
            .agg(
                F.min_by(
                    plan,
                    F.when(is_pending & F.col("std").isNotNull(), message_sort_key()),
                ).alias("plan"),
                F.min(F.when(~is_pending, F.col("sent_at"))).alias("resolved_at"),
                F.max("sent_at").alias("last_sent"),
            )
            .select("id", "plan.*", "resolved_at", "last_sent")
            .withColumn("deadline", add_seconds("std", GRACE_SECONDS))
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        event_times_df = self.clock.read(before=version).union(
            batch_df.select("last_sent")
        )
        self.clock.replace(
            event_times_df.agg(F.max("last_sent").alias("last_sent")), version
        )

        unchanged_df = self.waiting.read(before=version).join(
            batch_df, "id", "left_anti"
        )
        departures_df = unchanged_df.unionByName(batch_df.drop("last_sent")).withColumn(
            "passed", F.col("deadline") < self.clock.read(before=version + 1).scalar()
        )
        is_unresolved = ~null_to_false(F.col("resolved_at") <= F.col("deadline"))
        self.waiting.replace(
            departures_df.filter(is_unresolved & ~F.col("passed")), version
        )
        _upsert_alerts(
            self.alerts,
            departures_df,
            version,
            raised=is_unresolved & null_to_false("passed"),
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_overdue_departures(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Alert when a departure is an hour past schedule with no actual time or cancellation reported."""
    return OverdueDepartures(spark, out).catch_up(
        stream_table(spark, data_dir, "movement_feed")
    )
