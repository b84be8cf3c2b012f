"""Streaming jobs that monitor movements: threshold breaches, sliding-window totals and disruption sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.functions.delays import is_late
from offblock.functions.flags import reaches
from offblock.functions.times import month_index, add_seconds
from offblock.operators.episodes import episodes, spans
from offblock.operators.legs import (
    is_arrival,
    is_departure,
    to_legs,
    filter_without_pushdown,
)
from offblock.operators.skew import Lookup
from offblock.plans.presets import read_presets
from offblock.sources.tables import stream_table
from offblock.sources.versioned import AppendTable, KeyedTable
from offblock.streaming.job import StreamJob, deduplicate_stream

# A disruption is a session of departures delayed at least this long and spaced less than the session gap apart.
DISRUPTION_MINUTES = 60
DISRUPTION_GAP_SECONDS = 90 * 60


class PresetBreaches(StreamJob):
    """Stateless job that appends a row for each preset threshold that a movement meets or exceeds."""

    name = "preset_breaches"

    def __init__(self, spark: SparkSession, presets: DataFrame, out: str | None = None):
        super().__init__(spark, out)
        self.presets = Lookup(presets, on=["carrier", "report_kind"])
        self.breaches = AppendTable(
            spark,
            f"{self.folder}/breaches",
            "src_order bigint, preset_id bigint, report_kind string, id string, carrier string, "
            "std timestamp_ntz, minutes bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        legs = to_legs(stream).withColumns(
            {
                "report_kind": F.when(is_departure(), "delay").when(
                    is_arrival(), "early"
                ),
                "minutes": F.when(is_departure(), F.col("dly_wo_hndlg")).otherwise(
                    F.col("adv_in")
                ),
            }
        )
        breaches = self.presets.join(legs, "src_order").filter(
            reaches("minutes", F.col("min_minutes"))
        )
        return breaches.select(*self.breaches.schema.names)

    def store(self, batch: DataFrame, version: int) -> None:
        self.breaches.append(batch, version)

    def read(self) -> DataFrame:
        return self.breaches.read()


def stream_preset_breaches(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Check each incoming movement against the configured carrier thresholds, and emit the breaches."""
    job = PresetBreaches(spark, read_presets(spark, data_dir), out)
    return job.catch_up(stream_table(spark, data_dir, "movements"))


def _deduplicate_departures(movements: DataFrame, min_minutes: int = 0) -> DataFrame:
    """Deduplicate departures with a non-null station and timestamps, returning each as a partial aggregate."""
    departures = to_legs(movements).filter(
        is_departure() & F.col("station").isNotNull()
    )
    departures = departures.select(
        "station", "id", "std", "atd", null_to_zero("dly_real").alias("minutes")
    )
    has_timestamps = F.col("std").isNotNull() & F.col("atd").isNotNull()
    deduped = deduplicate_stream(
        filter_without_pushdown(
            departures, has_timestamps & (F.col("minutes") >= min_minutes)
        )
    )
    return deduped.selectExpr(
        "station",
        "atd",
        "1L AS departures",
        "minutes AS delay_minutes",
        "minutes AS max_delay",
    )


def _delay_aggregates() -> list[Column]:
    """Return aggregate expressions that apply to both individual departures and stored totals."""
    return [
        F.sum("departures").alias("departures"),
        F.sum("delay_minutes").alias("delay_minutes"),
        F.max("max_delay").alias("max_delay"),
    ]


class SlidingDelays(StreamJob):
    """Maintains per-station delay totals over three-hour sliding windows that start every hour on the hour."""

    name = "sliding_delays"
    output_mode = "update"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        self.windows = KeyedTable(
            spark,
            f"{self.folder}/windows",
            "station string, window_start timestamp_ntz, "
            "departures bigint, late bigint, delay_minutes bigint, max_delay bigint",
            ["station", "window_start"],
            split_by=month_index("window_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_departures(stream).withColumn(
            "late", is_late("max_delay").cast("long")
        )

    def store(self, batch: DataFrame, version: int) -> None:
        keys = self.windows.keys
        aggregates = [*_delay_aggregates(), F.sum("late").alias("late")]
        windowed = batch.withColumn(
            "window_start", F.window("atd", "3 hours", "1 hour")["start"]
        )
        incoming = windowed.select(*self.windows.schema.names)
        candidates = self.windows.read(
            before=version, splits=self.windows.splits_of(incoming)
        )
        existing = candidates.join(incoming.select(*keys).distinct(), keys, "left_semi")
        self.windows.merge(
            existing.unionByName(incoming).groupBy(*keys).agg(*aggregates), version
        )

    def read(self) -> DataFrame:
        return self.windows.read()


def stream_sliding_delays(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Monitor departure delay per station over a three-hour window that slides every hour."""
    return SlidingDelays(spark, out).catch_up(
        stream_table(spark, data_dir, "movements")
    )


def _explode_by_month(intervals: DataFrame, margin_seconds: int = 0) -> DataFrame:
    """Return one row per interval and ``month`` it overlaps, allowing `margin_seconds` at each end."""
    start = add_seconds("first", -margin_seconds)
    end = add_seconds("last", margin_seconds)
    return intervals.withColumn(
        "month", F.explode(F.sequence(month_index(start), month_index(end)))
    )


class DisruptionSessions(StreamJob):
    """Sessionizes each station's severely delayed departures into episodes.

    Spark's session windows are finalized at the watermark. This job instead merges each batch with nearby stored
    episodes, so a departure recorded weeks late can still bridge two of them. Each episode is written to
    every month partition it overlaps, so a batch only has to read its own months to find merge candidates.
    """

    name = "disruption_sessions"
    output_mode = "update"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        self.episodes = KeyedTable(
            spark,
            f"{self.folder}/episodes",
            "station string, first timestamp_ntz, last timestamp_ntz, "
            "departures bigint, delay_minutes bigint, max_delay bigint, month int",
            ["station", "first", "month"],
            split_by=F.col("month"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_departures(stream, DISRUPTION_MINUTES)

    def store(self, batch: DataFrame, version: int) -> None:
        aggregates = _delay_aggregates()
        incoming = spans(batch, ["station"], "atd", DISRUPTION_GAP_SECONDS, *aggregates)
        affected_months = _explode_by_month(incoming, DISRUPTION_GAP_SECONDS)
        candidates = self.episodes.read(
            before=version, splits=self.episodes.splits_of(affected_months)
        )
        existing = (
            candidates.join(affected_months, ["station", "month"], "left_semi")
            .select(*incoming.columns)
            .distinct()
        )
        merged = episodes(
            existing.union(incoming), ["station"], DISRUPTION_GAP_SECONDS, *aggregates
        )

        # An existing episode whose start time no longer appears was merged into another, so delete it.
        previous = _explode_by_month(existing).select(
            *self.episodes.keys, F.col("departures").alias("before")
        )
        joined = _explode_by_month(merged).join(previous, self.episodes.keys, "full")
        changed = joined.filter("departures IS DISTINCT FROM before")
        self.episodes.merge(changed, version, delete_when=F.col("departures").isNull())

    def read(self) -> DataFrame:
        deduped = (
            self.episodes.read()
            .filter(F.col("month") == month_index("first"))
            .drop("month")
        )
        return deduped.withColumnsRenamed({"first": "first_atd", "last": "last_atd"})


def stream_disruption_sessions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Incrementally group each station's severely delayed departures into disruption episodes."""
    return DisruptionSessions(spark, out).catch_up(
        stream_table(spark, data_dir, "movements")
    )
