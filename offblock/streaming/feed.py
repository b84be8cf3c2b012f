"""Streaming jobs for the message feed: ingestion, latest leg state, and arrival-departure pairing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.times import SECONDS_PER_DAY, epoch_seconds, seconds_between
from offblock.functions.vocabulary import ARRIVAL, DEPARTURE
from offblock.operators.legs import PLACEHOLDER_ID, is_arrival, is_departure, to_legs
from offblock.operators.messages import (
    LEG_KEY,
    is_set_message,
    is_valid_message,
    message_sort_key,
    parse_valid_messages,
)
from offblock.operators.rotations import MAX_GROUND_TIME_SECONDS
from offblock.operators.skew import grid_join
from offblock.sources.tables import SCHEMAS, stream_table
from offblock.sources.versioned import AppendTable, KeyedTable
from offblock.streaming.job import StreamJob, deduplicate_stream

# Messages with a delivery lag above this threshold are flagged as late but not dropped.
LATE_AFTER_SECONDS = SECONDS_PER_DAY
_PERIODS_PER_PARTITION = 8


class FeedIntake(StreamJob):
    """Deduplicates raw messages, writing valid ones to `messages` and invalid ones to `quarantine`."""

    name = "feed_intake"
    output_mode = "update"
    _VERDICT = "msg_id bigint, id string, ad string, lag_seconds bigint, status string"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        schema = f"{self._VERDICT}, message struct<{SCHEMAS['movement_feed']}>"
        self.messages = AppendTable(spark, f"{self.folder}/messages", schema)
        self.quarantine = AppendTable(spark, f"{self.folder}/quarantine", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        lag = seconds_between("sent_at", "received_at")
        status = (
            F.when(~is_valid_message(), "rejected")
            .when(lag > LATE_AFTER_SECONDS, "late")
            .otherwise("accepted")
        )
        messages = to_legs(
            deduplicate_stream(stream).withColumn("message", F.struct(*stream.columns))
        )
        return messages.select(
            "msg_id",
            *LEG_KEY,
            lag.alias("lag_seconds"),
            status.alias("status"),
            "message",
        )

    def store(self, batch: DataFrame, version: int) -> None:
        is_rejected = F.col("status") == "rejected"
        self.messages.append(batch.filter(~is_rejected), version)
        self.quarantine.append(batch.filter(is_rejected), version)

    def read(self) -> DataFrame:
        return self.messages.read().unionByName(self.quarantine.read()).drop("message")


def stream_feed_intake(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Ingest the feed: drop duplicates, quarantine invalid messages and flag late ones."""
    return FeedIntake(spark, out).catch_up(
        stream_table(spark, data_dir, "movement_feed")
    )


class LiveLegs(StreamJob):
    """Upserts each leg's state from its latest message, ignoring older messages that arrive out of order."""

    name = "live_legs"
    output_mode = "update"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        self.legs = KeyedTable(
            spark,
            f"{self.folder}/legs",
            "id string, ad string, msg_id bigint, state string, carrier string, "
            "std timestamp_ntz, atd timestamp_ntz, dly_real bigint, dly_wo_hndlg bigint",
            LEG_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        state = (
            F.when(~is_set_message(), "cancelled")
            .when(F.col("atd").isNotNull(), "flown")
            .otherwise("planned")
        )
        details = F.when(
            is_set_message(),
            F.struct("carrier", "std", "atd", "dly_real", "dly_wo_hndlg"),
        )
        leg = F.struct("msg_id", state.alias("state"), details.alias("details"))
        latest = (
            parse_valid_messages(stream)
            .groupBy(*LEG_KEY)
            .agg(F.max_by(leg, message_sort_key()).alias("leg"))
        )
        return latest.select(*LEG_KEY, "leg.msg_id", "leg.state", "leg.details.*")

    def store(self, batch: DataFrame, version: int) -> None:
        self.legs.merge(batch, version)

    def read(self) -> DataFrame:
        return self.legs.read()


def stream_live_legs(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain a table of each leg's latest state from out-of-order messages."""
    return LiveLegs(spark, out).catch_up(stream_table(spark, data_dir, "movement_feed"))


class RotationPairs(StreamJob):
    """Joins each arrival report to every report of a departure with the same id in the following 48 hours.

    Earlier reports are stored in a time-partitioned table, and each batch reads only the partitions near its own.
    """

    name = "rotation_pairs"
    output_mode = "update"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        self.pairs = AppendTable(
            spark,
            f"{self.folder}/pairs",
            "arrival_msg_id bigint, departure_msg_id bigint, id string, carrier string, "
            "ata timestamp_ntz, atd timestamp_ntz, ground_seconds bigint, adv_in bigint, dly_real bigint",
        )
        self.reports = KeyedTable(
            spark,
            f"{self.folder}/reports",
            "msg_id bigint, period bigint, id string, ad string, carrier string, "
            "atd timestamp_ntz, adv_in bigint, dly_real bigint",
            ["msg_id", "period"],
            split_by=F.floor(F.col("period") / _PERIODS_PER_PARTITION),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        reports = (
            parse_valid_messages(stream)
            .filter(is_set_message() & (F.col("id") != PLACEHOLDER_ID))
            .dropna(subset="atd")
        )
        period = F.floor(epoch_seconds("atd") / MAX_GROUND_TIME_SECONDS)
        return deduplicate_stream(
            reports.withColumn("period", period).select(*self.reports.schema.names)
        )

    def store(self, batch: DataFrame, version: int) -> None:
        # Matches fall in the same or an adjacent 48-hour period. Joining on period limits skew from long-lived ids.
        period = F.col("period")
        report = F.struct(*self.reports.schema.names)
        probes = batch.select(
            "id",
            F.explode(
                F.array(period, period + F.when(is_arrival(), 1).otherwise(-1))
            ).alias("period"),
            F.when(is_arrival(), DEPARTURE).otherwise(ARRIVAL).alias("ad"),
            report.alias("own"),
        )
        # Match reports within a batch from the arrival side only, to avoid duplicate pairs.
        existing = self.reports.read(
            before=version, splits=self.reports.splits_of(probes)
        )
        candidates = existing.unionByName(batch.filter(is_departure())).select(
            "id", "period", "ad", report.alias("partner")
        )
        pairs = grid_join(probes, candidates, ["id", "period", "ad"]).selectExpr(
            "id",
            f"IF(ad = '{ARRIVAL}', partner, own) AS inbound",
            f"IF(ad = '{ARRIVAL}', own, partner) AS outbound",
        )
        pairs = pairs.selectExpr(
            "inbound.msg_id AS arrival_msg_id",
            "outbound.msg_id AS departure_msg_id",
            "id",
            "outbound.carrier",
            "inbound.atd AS ata",
            "outbound.atd",
            "inbound.adv_in",
            "outbound.dly_real",
        )
        turnarounds = pairs.withColumn("ground_seconds", seconds_between("ata", "atd"))
        self.pairs.append(
            turnarounds.filter(
                F.col("ground_seconds").between(0, MAX_GROUND_TIME_SECONDS)
            ),
            version,
        )
        self.reports.merge(batch, version)

    def read(self) -> DataFrame:
        return self.pairs.read()


def stream_rotation_pairs(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Compute turnaround times as arrivals and departures are reported, without waiting for the export."""
    return RotationPairs(spark, out).catch_up(
        stream_table(spark, data_dir, "movement_feed")
    )
