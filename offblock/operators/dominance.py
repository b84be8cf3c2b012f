"""Dominance counting: for each query point, sum the weights of the data points that are lower on every axis.

A group that is too large for one task is range-partitioned into equal-sized slabs along each axis. Two points that
share a slab are compared in the task for the first such slab. All other pairs are resolved by slab index alone, which
is the same problem on far fewer distinct points. Each point is thus replicated once per axis, regardless of group size.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.operators.skew import HOT_KEY_ROWS_CONF, Lookup, get_int_conf
from offblock.sources.workspace import checkpoint_to_shared_dir

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_CHUNK = 50_000
_MAX_SLABS = 4096


def _compute_dominance_weights(
    group_ids: np.ndarray, ranks: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each query row (weight 0), sum the weights in its group that rank lower on every axis.

    Uses divide and conquer on the first axis. Every row in a lower half ranks below every row in the
    matching upper half, which reduces the problem by one dimension.
    """
    order = np.argsort(group_ids * (ranks[0].max() + 1) + ranks[0])
    group_ids = group_ids[order]
    remaining_ranks = ranks[1:, order]
    weights = weights[order]
    group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    group_sizes = np.diff(group_starts, append=len(group_ids))
    row_group_start = np.repeat(group_starts, group_sizes)
    row_group_size = np.repeat(group_sizes, group_sizes)

    totals = np.zeros_like(weights)
    if len(remaining_ranks) == 0:
        prefix_sums = np.cumsum(weights) - weights
        totals[order] = prefix_sums - prefix_sums[row_group_start]
        return totals
    offsets = np.arange(len(group_ids)) - row_group_start
    is_query = weights == 0
    for level in range(int(offsets.max()).bit_length()):
        active_idx = np.flatnonzero(
            (((offsets >> level) & 1) == is_query) & (row_group_size > (1 << level))
        )
        if 0 < np.count_nonzero(is_query[active_idx]) < len(active_idx):
            subgroup_ids = row_group_start[active_idx] + (
                offsets[active_idx] >> (level + 1)
            )
            totals[order[active_idx]] += _compute_dominance_weights(
                subgroup_ids, remaining_ranks[:, active_idx], weights[active_idx]
            )
    return totals


def _assign_tile_ids(table: pa.Table, tile_keys: Sequence[str]) -> np.ndarray:
    """Return a sequential tile id for each row. The table must be sorted by `tile_keys`."""
    key_changes = [
        pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in tile_keys
    ]
    return np.concatenate([[0], np.cumsum(np.any(key_changes, axis=0))]).astype(
        np.int64
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], tile_keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches into chunks that never split a tile."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        if buffer.num_rows >= _ROWS_PER_CHUNK:
            tile_ids = _assign_tile_ids(buffer, tile_keys)
            if last_tile_start := int(np.searchsorted(tile_ids, tile_ids[-1])):
                yield buffer.slice(0, last_tile_start)
                buffer = buffer.slice(last_tile_start)
    if buffer:
        yield buffer


def _sum_within_tiles(
    points: DataFrame, tile_keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Return the query points with the weight ``below`` them in their tile. Sorting lets one task process many tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_tile(batches, tile_keys):
            weights = chunk["weight"].to_numpy()
            # Break ties by ranking query points before data points, which makes "below" strict.
            ranks = [
                np.unique(
                    2 * chunk[axis].to_numpy() + (weights > 0), return_inverse=True
                )[1]
                for axis in axes
            ]
            weight_below = _compute_dominance_weights(
                _assign_tile_ids(chunk, tile_keys), np.array(ranks), weights
            )
            yield from chunk.append_column("below", pa.array(weight_below)).filter(
                weights == 0
            ).to_batches()

    partitioned_df = points.repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    return partitioned_df.mapInArrow(
        process_partition, points.withColumn("below", F.col("weight")).schema
    )


def _slab(axis: str) -> Column:
    """Return a value's slab index. Boundary values get odd indices, so a very frequent value has its own slab."""
    value = F.col(axis)
    boundaries = F.col(f"_cuts_{axis}")
    return 2 * F.size(
        F.filter(boundaries, lambda boundary: boundary < value)
    ) + F.array_contains(boundaries, value).cast("long")


def sum_dominated_weights(
    points: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    max_slabs: int = _MAX_SLABS,
) -> DataFrame:
    """Return the `keys` and `axes` of each distinct query point, with the weight strictly ``below`` it in its group.

    Keys and axes must be non-null, and axes must be integers. ``weight`` is positive for data points and 0 for queries.
    """
    is_query = F.col("weight") == 0
    hot_key_rows = get_int_conf(points, HOT_KEY_ROWS_CONF)
    distinct_df = points.groupBy(*keys, *axes, is_query.alias("_asks")).agg(
        F.sum("weight").alias("weight")
    )
    points = checkpoint_to_shared_dir(distinct_df.drop("_asks"))
    hot_keys = Lookup(
        points.groupBy(*keys).count().filter(F.col("count") > hot_key_rows),
        keys,
        largest=F.max("count"),
    )
    num_slabs = min(
        math.ceil((hot_keys.measured["largest"] or 0) / hot_key_rows), max_slabs
    )
    if num_slabs < 2:
        return _sum_within_tiles(points, keys, axes).drop("weight")

    probabilities = [i / num_slabs for i in range(1, num_slabs)]
    spread_by = F.struct(*axes)
    quantiles = [
        F.array_distinct(F.percentile_approx(axis, probabilities)).alias(
            f"_cuts_{axis}"
        )
        for axis in axes
    ]
    boundaries = Lookup(
        hot_keys.join(points, spread_by, "left_semi").groupBy(*keys).agg(*quantiles),
        keys,
    )
    slab_cols = [f"_slab_{axis}" for axis in axes]
    comparison_cols = [f"_compared_{axis}" for axis in axes]
    bucketed_df = boundaries.join(points, spread_by).withColumns(
        dict(zip(slab_cols, map(_slab, axes)))
    )
    bucketed_df = checkpoint_to_shared_dir(
        bucketed_df.select(*points.columns, *slab_cols)
    )

    # A tile compares slab indices on the axes before its own, which excludes pairs already counted by earlier tiles.
    tile_structs = [
        F.struct(
            F.lit(axis_idx).alias("_axis"),
            F.col(slab_cols[axis_idx]).alias("_slab"),
            *[
                F.col(name).alias(alias)
                for name, alias in zip(
                    [*slab_cols[:axis_idx], *axes[axis_idx:]], comparison_cols
                )
            ],
        )
        for axis_idx in range(len(axes))
    ]
    replicated_df = bucketed_df.select(
        *points.columns, F.inline(F.array(*tile_structs))
    ).filter("_slab % 2 = 0")
    same_slab_sums = _sum_within_tiles(
        replicated_df, [*keys, "_axis", "_slab"], comparison_cols
    )
    slab_points = bucketed_df.select(*keys, *slab_cols, "weight").toDF(
        *keys, *axes, "weight"
    )
    slab_sums = sum_dominated_weights(slab_points, keys, axes, num_slabs // 4).toDF(
        *keys, *slab_cols, "below"
    )
    cross_slab_sums = Lookup(slab_sums, [*keys, *slab_cols]).join(
        bucketed_df.filter(is_query), spread_by
    )
    small_group_sums = _sum_within_tiles(
        hot_keys.join(points, spread_by, "left_anti"), keys, axes
    )

    partial_sums = [
        df.select(*keys, *axes, "below")
        for df in (same_slab_sums, cross_slab_sums, small_group_sums)
    ]
    return (
        partial_sums[0]
        .union(partial_sums[1])
        .groupBy(*keys, *axes)
        .agg(F.sum("below").alias("below"))
        .union(partial_sums[2])
    )
