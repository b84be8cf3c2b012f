"""Graph algorithms implemented as iterative joins. Edges have the columns ``node`` and ``other``.

Every iteration is materialized in the shared directory, which truncates the lineage and lets a job
survive executor loss. Each loop runs until convergence, with no fixed iteration limit.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.times import add_seconds
from offblock.operators.skew import HOT_KEY_ROWS_CONF, Lookup, get_int_conf
from offblock.sources.sinks import store
from offblock.sources.workspace import checkpoint_to_shared_dir, new_scratch_dir


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("other").alias("node"), F.col("node").alias("other"))


def _relabel_nodes(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each ``node`` with its leader, if it has one."""
    joined_df = leaders.join(edges, spread_by="other", how="left")
    return joined_df.select(F.coalesce("leader", "node").alias("node"), "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge with its ``component`` (the smallest connected node) and the component's ``size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the neighbour, or
    itself, with the lowest freshly seeded hash. The graph shrinks by a constant factor per iteration regardless
    of its shape, so long chains take O(log n) iterations. Alternate iterations rank nodes by name instead,
    which contracts a star centred on its smallest node in one step where a hash would only halve it.
    """
    leader_mappings = []
    scratch_dir = new_scratch_dir(edges.sparkSession, "components")
    edges = checkpoint_to_shared_dir(edges.select("node", "other").distinct())
    for seed in count():
        priorities = {
            endpoint: F.xxhash64(F.lit(seed), endpoint) if seed % 2 else F.lit(0)
            for endpoint in edges.columns
        }
        rank = F.least(
            *[
                F.struct(priority.alias("lot"), F.col(endpoint).alias("name"))
                for endpoint, priority in priorities.items()
            ]
        )
        neighbours = edges.unionByName(_reverse_edges(edges))
        leaders = Lookup(
            neighbours.groupBy("node").agg(F.min(rank)["name"].alias("leader")),
            on=["node"],
        )
        leader_mappings.append(leaders)
        contracted_edges = _relabel_nodes(
            _reverse_edges(_relabel_nodes(edges, leaders)), leaders
        ).filter("node <> other")
        sorted_endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        # Write a table because a checkpoint inherits Spark's size estimate. The joins above cube that
        # estimate in every iteration, until planning takes longer than execution.
        edges = store(
            contracted_edges.select(*sorted_endpoints).distinct(),
            f"{scratch_dir}/pass-{seed}",
        )
        if edges.isEmpty():
            break

    # Compose the mappings in reverse order, starting from the last and smallest one.
    roots = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved_df = _relabel_nodes(mapping.table.toDF("other", "node"), roots)
        roots = Lookup(resolved_df.toDF("leader", "node"), on=["node"])
    components = roots.table.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return (
        Lookup(components, on=["leader"])
        .join(roots.table, spread_by="node")
        .drop("leader")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from directed edges with a ``weight``.

    A node splits its score over its outgoing edges by weight, or evenly over all nodes if it has none.
    The scores sum to 1, and their L1 error is at most `tolerance`.

    They are proportional to the solution of ``score = 1 + damping * inflow``, which is found by block
    Jacobi iteration: nodes are hash-partitioned into blocks of bounded size, and in each iteration a task
    solves one block using the other blocks' previous scores. Fewer blocks converge in fewer iterations.
    """
    endpoints = edges.select("node", "weight").unionByName(
        edges.selectExpr("other AS node", "0 AS weight")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"), F.count("*").alias("degree")
    )
    nodes = Lookup(degrees, on=["node"], size=F.sum("degree"))
    if not nodes.count:
        return nodes.table.selectExpr("node", "0D AS score")

    # A zero-weight self-loop keeps every node in its block, even one with no incoming edges.
    normalized_edges = nodes.join(edges, spread_by="other").selectExpr(
        "node", "other", "weight / outflow AS share"
    )
    num_blocks = math.ceil(
        nodes.measured["size"] / get_int_conf(edges, HOT_KEY_ROWS_CONF)
    )
    links = normalized_edges.union(nodes.table.selectExpr("node", "node", "0D"))
    links = checkpoint_to_shared_dir(
        links.withColumn("block", F.pmod(F.hash("other"), F.lit(num_blocks)))
    )

    def solve_block(block: pa.Table) -> pa.Table:
        block_nodes = pc.unique(block["other"])
        source_idx, target_idx = (
            pc.index_in(block[endpoint], block_nodes).fill_null(-1).to_numpy()
            for endpoint in ("node", "other")
        )
        share = block["share"].to_numpy()
        source_score = block["score"].to_numpy().copy()
        is_internal = source_idx >= 0
        initial_score = np.empty(len(block_nodes))
        initial_score[source_idx[is_internal]] = source_score[is_internal]
        score, delta = initial_score, math.inf
        while delta > tolerance / 100 * score.sum():
            previous_score = score
            score = 1 + damping * np.bincount(target_idx, share * source_score)
            source_score[is_internal], delta = (
                score[source_idx[is_internal]],
                np.abs(score - previous_score).sum(),
            )
        return pa.table(
            {
                "node": block_nodes,
                "score": score,
                "change": np.abs(score - initial_score),
            }
        )

    schema = (
        nodes.table.select("node").schema.add("score", "double").add("change", "double")
    )
    scored_links = links.withColumn("score", F.lit(1.0))
    while True:
        block_scores = scored_links.groupBy("block").applyInArrow(solve_block, schema)
        scores = Lookup(
            block_scores, on=["node"], total=F.sum("score"), change=F.sum("change")
        )
        total_score = scores.measured["total"]
        total_change = scores.measured["change"]
        if 2 * total_change * damping / (1 - damping) <= tolerance * total_score:
            return scores.table.select(
                "node", (F.col("score") / total_score).alias("score")
            )
        scored_links = scores.join(links, spread_by="other")


def temporal_reachability(
    edges: DataFrame, sources: DataFrame, wait_seconds: int
) -> DataFrame:
    """Find each ``node`` reachable by a time-respecting path, with its ``earliest`` time and ``fewest`` hops.

    An edge can only be traversed at its ``time``. A path leaves a ``node`` in `sources` no earlier than its
    ``ready`` time and waits at least `wait_seconds` between edges. Source nodes are excluded from the result.
    """
    edges = checkpoint_to_shared_dir(edges)
    initial_state = sources.selectExpr(
        "node", "ready", "0 AS fewest", "true AS improved"
    )
    reached = Lookup(initial_state, on=["node"], improved=F.count_if("improved"))
    for hops in count(1):
        if not reached.measured["improved"]:
            break
        frontier_edges = reached.join(edges, spread_by="time").filter(
            "improved AND time >= ready"
        )
        candidates = frontier_edges.select(
            F.col("other").alias("node"),
            add_seconds("time", wait_seconds).alias("ready"),
            F.lit(hops).alias("fewest"),
        )
        previous_state = reached.table.selectExpr(
            "node", "ready", "fewest", "ready AS known"
        )
        next_state = (
            candidates.unionByName(previous_state, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("ready").alias("ready"),
                F.min("fewest").alias("fewest"),
                (~F.min("ready").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
        reached = Lookup(next_state, on=["node"], improved=F.count_if("improved"))
    earliest = add_seconds("ready", -wait_seconds).alias("earliest")
    return reached.table.filter("fewest > 0").select("node", earliest, "fewest")
