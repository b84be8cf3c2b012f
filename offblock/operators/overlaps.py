"""Count overlapping intervals without a pairwise self-join.

Each location's timeline is split into buckets, one per day and one per midnight. Two overlapping
intervals share exactly one more day than midnights, so by inclusion-exclusion, adding the day counts and
subtracting the midnight counts counts each pair once. Planned times are more expensive to compare, so
they are only compared for intervals that have an actual overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.functions.times import SECONDS_PER_DAY, epoch_seconds
from offblock.operators.dominance import sum_dominated_weights
from offblock.operators.skew import Lookup
from offblock.sources.workspace import checkpoint_to_shared_dir

_BOUND_COLUMNS = ("_start", "_end", "_planned_start", "_planned_end")


def _bucket_index(epoch_second: Column) -> Column:
    """Return the index of the day bucket. Days are even; odd indexes are reserved for the midnights between them."""
    return 2 * F.floor(epoch_second / SECONDS_PER_DAY)


def _explode_into_buckets(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn(
        "_cell",
        F.explode(
            F.sequence(_bucket_index(F.col("_start")), _bucket_index(F.col("_end") - 1))
        ),
    )


def _inclusion_exclusion_sum() -> Column:
    return F.sum(
        F.when(F.col("_cell") % 2 == 0, F.col("_term")).otherwise(-F.col("_term"))
    )


def _actual_overlap_terms(
    bucketed: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return two ``_term`` rows per interval and bucket: starts before its end, minus ends at or before its start.

    Events are pre-aggregated per second, so window size is bounded by the time range, not by data volume.
    """
    events = bucketed.selectExpr(
        "*", "stack(2, _start, true, _end, false) AS (_second, _starts)"
    )
    start_count = F.count_if("_starts").alias("starts")
    end_count = F.count_if(~F.col("_starts")).alias("ends")
    event_counts = events.groupBy(*keys, "_second").agg(start_count, end_count)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_second")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_counts = {
        "starts": F.sum("starts").over(running_window) - F.col("starts"),
        "ends": F.sum("ends").over(running_window),
    }
    joined = Lookup(event_counts.withColumns(running_counts), [*keys, "_second"]).join(
        events, spread_by=id_column
    )
    return joined.select(
        *bucketed.columns, F.expr("IF(_starts, -ends, starts) AS _term")
    )


def _planned_overlap_terms(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a ``_term`` per set of bounds and bucket, counting intervals that overlap in actual and planned time."""
    planned = bucketed.dropna(subset=list(_BOUND_COLUMNS))
    dimensions = ["a", "b", "c", "d"]
    data_points = planned.selectExpr(
        *keys, "_start", "-_end", "_planned_start", "-_planned_end", "1L"
    )
    query_points = planned.selectExpr(
        *keys, "_end", "-_start", "_planned_end", "-_planned_start", "0L"
    )
    dominance_counts = sum_dominated_weights(
        data_points.union(query_points).toDF(*keys, *dimensions, "weight"),
        keys,
        dimensions,
    )
    return dominance_counts.selectExpr(*keys, "-b", "a", "-d", "c", "below").toDF(
        *keys, *_BOUND_COLUMNS, "_term"
    )


def count_overlaps(
    intervals: DataFrame,
    id_column: str,
    location_keys: Sequence[str],
    actual: tuple[str, str],
    planned: tuple[str, str],
) -> DataFrame:
    """Add ``overlaps`` and ``planned_overlaps`` to intervals uniquely identified by the non-null `id_column`.

    ``overlaps`` counts the other intervals with the same non-null `location_keys` whose `actual` times
    overlap. Actual intervals are end-exclusive, in whole seconds, and must end after they start.
    ``planned_overlaps`` counts the subset where each interval's `planned` start is also before the
    other's planned end. Planned times may be null or reversed.
    """
    with_bounds = checkpoint_to_shared_dir(
        intervals.withColumns(
            dict(zip(_BOUND_COLUMNS, map(epoch_seconds, (*actual, *planned))))
        )
    )
    bucket_keys = [*location_keys, "_cell"]
    interval_keys = [*location_keys, *_BOUND_COLUMNS]

    terms = _actual_overlap_terms(
        _explode_into_buckets(with_bounds.select(id_column, *interval_keys)),
        bucket_keys,
        id_column,
    )
    actual_counts = terms.groupBy(id_column, *interval_keys).agg(
        (_inclusion_exclusion_sum() - 1).alias("overlaps")
    )
    overlapping = checkpoint_to_shared_dir(actual_counts.filter(F.col("overlaps") > 0))

    self_overlap = (F.col("_planned_start") < F.col("_planned_end")).cast("long")
    terms = _planned_overlap_terms(_explode_into_buckets(overlapping), bucket_keys)
    planned_counts = terms.groupBy(*interval_keys).agg(
        (_inclusion_exclusion_sum() - self_overlap).alias("planned_overlaps")
    )
    counts = (
        Lookup(planned_counts, interval_keys)
        .join(overlapping, spread_by=id_column, how="left")
        .drop(*interval_keys)
    )
    count_columns = [
        null_to_zero(name).alias(name) for name in ("overlaps", "planned_overlaps")
    ]
    return with_bounds.join(counts, id_column, "left").select(
        *intervals.columns, *count_columns
    )
