"""Hamming-distance self-join of 64-bit keys, by traversing pairs of binary trie nodes.

Both nodes of a pair descend together. Stepping to children on opposite sides adds one differing bit, and a pair is
pruned once it exceeds the error budget. Pairs that reach the leaves become edges.

With the full budget available at the root, almost no pairs near the top would be pruned. The bits are therefore
split into ``distance + 1`` blocks, and the budget starts at 0 and increases by one after each block. By the cycle
lemma, two keys within the distance stay within that budget when read from the start of at least one block, so
one trie per starting block finds every edge.

Spark traverses the top levels of the tries, and descends further wherever a node pair has too many keys for one task.
Tasks finish the small pairs locally and return a spanning forest, so a dense cluster never emits all of its pairs.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import sizes_to_offsets
from offblock.llm.tables import materialize
from offblock.operators.skew import Lookup

BITS = 64

# A node pair is identified by its trie and the key prefixes (top bits) of its two nodes, the lower one first.
_PAIR_COLUMNS = ["trie", "low", "high"]
_LEVELS_PER_PASS = 3
_PAIR_BATCH_SIZE = 2**15


def _block_starts(distance: int) -> list[int]:
    # Rounding down makes the first n blocks no longer than any n consecutive blocks, so all tries can share one budget list.
    return [BITS * block // (distance + 1) for block in range(distance + 1)]


def _distance_limits(distance: int) -> list[int]:
    """Return the maximum number of differing bits allowed at each level, including that level's bit."""
    blocks = pairwise([*_block_starts(distance), BITS])
    return [
        budget
        for budget, (start, stop) in enumerate(blocks)
        for _ in range(start, stop)
    ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each `left` and `right` pair in place (union-find). Each set's root is its smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _traverse_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budgets: list[int]
) -> np.ndarray:
    """Traverse node pairs from `depth` and return, for each key, the smallest index in its connected component.

    The keys under a node are sorted, so a node is an index range. The rows of `pairs` are the start and stop of
    the first node, the start and stop of the second, and the Hamming distance between their prefixes.
    """
    zeros_before = {
        level: sizes_to_offsets(keys >> BITS - 1 - level & 1 == 0)
        for level in range(depth, BITS)
    }
    roots = np.arange(len(keys))
    run_ids = np.arange(len(keys))
    stack = [(depth, pairs)]
    while stack:
        level, pairs = stack.pop()
        a, a_stop, b, b_stop, _ = pairs
        # The trie does not branch below two single-key nodes, so compare their remaining bits directly.
        is_singleton = (a_stop - a == 1) & (b_stop - b == 1)
        left, right = a[is_singleton], b[is_singleton]
        is_new_edge = (np.bitwise_count(keys[left] ^ keys[right]) <= budgets[-1]) & (
            roots[left] != roots[right]
        )
        if is_new_edge.any():
            _union_sets(roots, left[is_new_edge], right[is_new_edge])
            run_ids = sizes_to_offsets(roots[1:] != roots[:-1])
        # Prune pairs whose keys are all in the same component already.
        is_uniform = (run_ids[a] == run_ids[a_stop - 1]) & (
            run_ids[b] == run_ids[b_stop - 1]
        )
        a, a_stop, b, b_stop, errors = pairs[
            :, ~is_singleton & ~(is_uniform & (roots[a] == roots[b]))
        ]
        if not len(a):
            continue

        zeros = zeros_before[level]
        a_split = a + zeros[a_stop] - zeros[a]
        b_split = b + zeros[b_stop] - zeros[b]
        children = np.hstack(
            [
                [a, a_split, b, b_split, errors],
                [a_split, a_stop, b_split, b_stop, errors],
                [a, a_split, b_split, b_stop, errors + 1],
                [a_split, a_stop, b, b_split, errors + 1],
            ]
        )
        a, a_stop, b, b_stop, errors = children
        children = children[
            :, (a < a_stop) & (b < b_stop) & (a <= b) & (errors <= budgets[level])
        ]
        for start in reversed(range(0, children.shape[1], _PAIR_BATCH_SIZE)):
            stack.append(
                (level + 1, children[:, start : start + _PAIR_BATCH_SIZE].copy())
            )
    return roots


def _traverse_to_leaves(
    members_df: DataFrame, num_tasks: int, depth: int, budgets: list[int]
) -> DataFrame:
    """Hash node pairs of bounded size into `num_tasks` groups and traverse each group to the leaves."""

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        trie, low, high, keys = (
            table[name].to_numpy().astype(np.uint64) for name in [*_PAIR_COLUMNS, "key"]
        )
        order = np.lexsort([keys, high, low, trie])
        trie, low, high, keys, nodes = (
            column[order]
            for column in (trie, low, high, keys, table["node"].to_numpy())
        )
        start = np.flatnonzero(
            np.concatenate([[1], np.diff(trie) | np.diff(low) | np.diff(high)])
        )
        stop = np.append(start[1:], len(keys))
        middle = start + np.add.reduceat(keys < high, start)
        errors = np.bitwise_count(low[start] ^ high[start])
        roots = _traverse_pairs(
            keys,
            np.stack([start, np.where(errors, middle, stop), middle, stop, errors]),
            depth,
            budgets,
        )
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        return pa.table({"node": min_nodes[roots], "other": nodes}).filter(
            min_nodes[roots] != nodes
        )

    bucketed_df = members_df.withColumn(
        "task", F.pmod(F.xxhash64(*_PAIR_COLUMNS), F.lit(num_tasks))
    )
    return bucketed_df.groupBy("task").applyInArrow(
        build_spanning_forest, "node bigint, other bigint"
    )


def _key_prefix(depth: int) -> Column:
    return F.col("key").bitwiseAND(F.lit(-1 << BITS - depth))


def _descend(
    members_df: DataFrame, depth: int, next_depth: int, budgets: list[int]
) -> DataFrame:
    """Pair each key's node at `next_depth` with every descendant of the other node that is within the error budget."""
    other_prefix = F.when(_key_prefix(depth) == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    branches_df = members_df.withColumn(
        "branch", F.explode(F.sequence(F.lit(0), F.lit(2 ** (next_depth - depth) - 1)))
    )
    prefix = _key_prefix(next_depth)
    other_prefix = other_prefix.bitwiseOR(
        F.shiftleft(F.col("branch").cast("long"), BITS - next_depth)
    )
    within_budget_df = branches_df.filter(
        F.bit_count(prefix.bitwiseXOR(other_prefix)) <= budgets[next_depth - 1]
    )
    # Both prefixes have the same sign bit, so signed and unsigned ordering agree.
    return within_budget_df.withColumns(
        {"low": F.least(prefix, other_prefix), "high": F.greatest(prefix, other_prefix)}
    ).drop("branch")


def find_spanning_edges(
    nodes_df: DataFrame, distance: int, keys_per_task: int = 50_000
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning the connected components of nodes within Hamming `distance`.

    `nodes_df` must have distinct, non-null 64-bit values in ``node``, and is scanned more than once. Each task
    processes about `keys_per_task` keys at a time; this affects the query plan but not the components.
    """
    if not 0 <= distance < BITS or keys_per_task < 2:
        raise ValueError(
            f"the distance must be 0 to {BITS - 1}, and a task must hold at least two keys"
        )
    starts = _block_starts(distance)
    budgets = _distance_limits(distance)
    rotations = [
        F.shiftleft("node", start).bitwiseOR(
            F.shiftrightunsigned("node", -start % BITS)
        )
        for start in starts
    ]
    # The first block has a budget of 0, so each node at the end of it is paired only with itself.
    depth = budgets.count(0)
    members_df = nodes_df.select(
        "node", F.posexplode(F.array(*rotations)).alias("trie", "key")
    )
    members_df = members_df.withColumns(
        {"low": _key_prefix(depth), "high": _key_prefix(depth)}
    )

    edge_dfs = []
    while True:
        # A pair can produce an edge only if both nodes have keys, or if a self-paired node has at least two.
        has_both = (F.min(_key_prefix(depth)) == F.col("low")) & (
            F.max(_key_prefix(depth)) == F.col("high")
        )
        pairs = members_df.groupBy(*_PAIR_COLUMNS).agg(
            F.count("*").alias("keys"), has_both.alias("both")
        )
        pairs = pairs.filter("both AND keys > 1").drop("both")
        pairs = Lookup(pairs, _PAIR_COLUMNS, largest=F.max("keys"), total=F.sum("keys"))
        counted_df = pairs.join(members_df, spread_by="key")
        is_small = F.col("keys") <= keys_per_task
        edge_dfs.append(
            _traverse_to_leaves(
                counted_df.filter(is_small),
                (pairs.measured["total"] or 0) // keys_per_task + 1,
                depth,
                budgets,
            )
        )
        if (pairs.measured["largest"] or 0) <= keys_per_task:
            return reduce(DataFrame.union, edge_dfs)
        next_depth = min(depth + _LEVELS_PER_PASS, BITS)
        members_df = materialize(
            _descend(
                counted_df.filter(~is_small).drop("keys"), depth, next_depth, budgets
            ),
            "trie-level",
        )
        depth = next_depth
