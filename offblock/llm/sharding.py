"""Longest-processing-time (LPT) sharding: assign groups, largest first, to the least-loaded shard.

The schedule matches a sequential pass over all groups, without collecting the groups to the driver.
Groups of equal size are interchangeable, so the heap only needs a histogram of group sizes.
There are at most sqrt(2 * B) distinct integer sizes that sum to B: 14 million for 100 TB in the worst case.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.tables import materialize, unpack_row_struct
from offblock.operators.sequences import Sequences
from offblock.operators.skew import Lookup, find_hot_keys, salted_join


def allocate_groups(
    size_counts: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[Counter]:
    """Yield the number of groups assigned to each shard for every ``(size, group count)`` pair.

    Sizes must be positive and in descending order. Ties in load go to the lower shard id. Shards whose loads
    differ by less than one group are filled round-robin, so full rounds are assigned in bulk and the running
    time is independent of the number of groups.
    """
    heap = [(0, shard) for shard in range(num_shards)]
    for size, remaining in size_counts:
        allocation = Counter()
        while remaining:
            candidates = [heapq.heappop(heap)]
            next_round_start = (candidates[0][0] + size, candidates[0][1])
            while heap and len(candidates) < remaining and heap[0] < next_round_start:
                candidates.append(heapq.heappop(heap))
            rounds = remaining // len(candidates)
            if heap:
                rounds = min(rounds, max(1, (heap[0][0] - candidates[-1][0]) // size))
            for load, shard in candidates:
                heapq.heappush(heap, (load + rounds * size, shard))
                allocation[shard] += rounds
            remaining -= rounds * len(candidates)
        yield allocation


def _shard_quotas(groups_df: DataFrame, num_shards: int) -> DataFrame:
    """Return, per ``size``, the assigned shard ids (``takers``) and their cumulative group counts (``last``)."""
    histogram = (
        groups_df.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    shard_ids, cumulative_counts = [], []
    for allocation in allocate_groups(
        zip(histogram["size"].to_pylist(), histogram["count"].to_pylist()), num_shards
    ):
        shard_ids.append(list(allocation))
        cumulative_counts.append(list(accumulate(allocation.values())))
    columns = {
        "takers": pa.array(shard_ids, pa.list_(pa.int32())),
        "last": pa.array(cumulative_counts, pa.list_(pa.int64())),
    }
    return groups_df.sparkSession.createDataFrame(
        pa.table({"size": histogram["size"], **columns})
    )


def assign_shards(
    df: DataFrame, num_shards: int, group: Column, size: Column, order: Column
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's zero-based position in its shard by ascending `order`.

    Rows with the same `group` go to the same shard, and shards are balanced by total `size`: the largest exceeds
    the smallest by no more than its own smallest group. Pass a hash as `group` if the values are long.

    Null is treated as a regular group. A size that is null or below 1 counts as 1. Groups of equal size are
    sorted by value and assigned to shards in contiguous ranges. Duplicate rows each get their own slot. Existing
    ``shard`` and ``slot`` columns are replaced, other columns are preserved, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    items_df = df.select(
        F.struct(group.alias("value")).alias("group"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        order.alias("order"),
        F.struct("*").alias("row"),
    )
    items_df = materialize(items_df, "shard-items")
    groups_df = materialize(
        items_df.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups"
    )

    ranked_groups_df = (
        Sequences.of(groups_df, ["size"], ["group"], split=True)
        .running_count("place", F.lit(True))
        .rows
    )
    shard_id = F.get(
        "takers",
        F.size(F.filter("last", lambda upper_bound: upper_bound < F.col("place"))),
    )
    assignments_df = (
        Lookup(_shard_quotas(groups_df, num_shards), ["size"])
        .join(ranked_groups_df, "group")
        .select("group", shard_id.alias("shard"))
    )

    sharded_df = salted_join(
        items_df, assignments_df, ["group"], find_hot_keys(items_df, ["group"]), "order"
    )
    numbered_df = (
        Sequences.of(sharded_df, ["shard"], ["order"], split=True)
        .running_count("place", F.lit(True))
        .rows
    )
    return unpack_row_struct(numbered_df, shard=F.col("shard"), slot=F.col("place") - 1)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")
