"""Sessionization: split events into episodes separated by an inactivity gap.

Events in the same gap-sized time bucket always share an episode. They are pre-aggregated into a
span, so the window that detects gaps processes at most one row per key and bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.times import epoch_seconds, seconds_between


def spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events into gap-free spans, returning the keys, ``first``, ``last`` and the `aggregates`."""
    bucket = F.floor(epoch_seconds(time_col) / gap_seconds).alias("_bucket")
    bounds = F.min(time_col).alias("first"), F.max(time_col).alias("last")
    return events.groupBy(*keys, bucket).agg(*bounds, *aggregates).drop("_bucket")


def episodes(
    spans_df: DataFrame, keys: Sequence[str], gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge spans that overlap or are less than `gap_seconds` apart. ``episode`` is numbered from 1 per key."""
    window = Window.partitionBy(*keys).orderBy("first", "last")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn(
            "_paused", seconds_between(previous_end, "first") >= gap_seconds
        )
        .withColumn("episode", F.count_if("_paused").over(window) + 1)
        .groupBy(*keys, "episode")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggregates)
    )
