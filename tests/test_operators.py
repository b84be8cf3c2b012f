"""Tests comparing the generic operators with brute-force results, using both small-data and hot-key plans."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from offblock.operators.graphs import (
    connected_components,
    temporal_reachability,
    page_rank,
)
from offblock.operators.overlaps import count_overlaps
from offblock.operators.quantiles import compute_quantiles, value_counts
from offblock.operators.sequences import Sequences, with_global_row_number
from offblock.operators.skew import Lookup, grid_join
from tests.builders import NOON, make_df, minutes, values


@pytest.fixture(params=["spark", "large_scale"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def pick():
    return random.Random(1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(session, pick, how):
    keys = [pick.choice(["hot", "unlisted", None, str(n % 9)]) for n in range(300)]
    df = make_df(session, enumerate(keys), "n int, key string")
    lookup_df = make_df(
        session, [("hot", 1), ("hot", 2), ("3", 3), (None, 4)], "key string, value int"
    )
    joined_df = Lookup(lookup_df, on=["key"]).join(df, "n", how)
    expected_df = df.join(lookup_df, "key", how)
    assert values(joined_df, *joined_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_lookup_join_distributes_hot_key_across_partitions(large_scale):
    df = large_scale.range(3000).selectExpr("id", "IF(id % 3 = 0, id, 0) AS key")
    lookup = Lookup(df.groupBy("key").count(), on=["key"])
    assert lookup.count == 1000
    assert (
        max(
            values(
                lookup.join(df, "id")
                .drop("count")
                .groupBy(F.spark_partition_id())
                .count(),
                "count",
            )
        )
        < 1500
    )


@pytest.mark.parametrize("split", [False, True])
def test_sequences_propagate_state_across_slices(large_scale, pick, split):
    rows = [
        (pick.choice("ahhhhhhz"), n, n if pick.random() < 0.02 else None)
        for n in range(300)
    ]
    sequences = (
        Sequences.of(
            make_df(large_scale, rows, "key string, n int, mark int"),
            ["key"],
            ["n"],
            split,
        )
        .running_count("marks", F.col("mark").isNotNull())
        .last_known("last_mark", F.col("mark"))
        .previous("before", "n")
        .following("after", "n")
    )
    expected = []
    for key in "ahz":
        numbers, marks = zip(*[row[1:] for row in rows if row[0] == key])
        running_counts = accumulate(int(mark is not None) for mark in marks)
        forward_filled_marks = accumulate(
            marks, lambda acc, mark: acc if mark is None else mark
        )
        expected += zip(
            numbers,
            running_counts,
            forward_filled_marks,
            [None, *numbers],
            [*numbers[1:], None],
        )
    assert values(
        sequences.rows, "n", "marks", "last_mark", "before.n", "after.n"
    ) == sorted(expected, key=repr)


def test_row_numbers_are_stable_after_shuffle_output_loss(large_scale):
    unsorted_df = large_scale.range(0, 5000, 1, 7).selectExpr("id * 37 % 5000 + 1 AS n")
    numbered_df = with_global_row_number(unsorted_df, [F.asc("n")], "place")
    large_scale._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnHost(
        large_scale.conf.get("spark.driver.host")
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (n, n) for n in range(1, 5001)
    ]


def test_quantiles_from_counts_are_exact(spark, pick):
    groups = {
        size: [pick.randrange(12) ** 2 for _ in range(size)] for size in (1, 2, 11, 200)
    }
    df = make_df(
        spark,
        [(key, n) for key, numbers in groups.items() for n in numbers],
        "key int, n int",
    )
    counts_df = value_counts(df, ["key"], F.col("n"))
    for row in compute_quantiles(
        counts_df, ["key"], {"low": 0, "mid": 0.5, "high": 0.99}
    ).collect():
        assert [row.low, row.mid, row.high] == pytest.approx(
            np.quantile(groups[row.key], [0, 0.5, 0.99])
        )


def test_overlaps_are_counted_once_across_days_and_tiles(session, pick):
    def generate_timestamp():
        return NOON + minutes(180 * pick.randrange(24))

    def generate_planned_time():
        return pick.choice([None, *[generate_timestamp()] * 9])

    def generate_interval():
        start = generate_timestamp()
        return start, start + minutes(180 * pick.randint(1, 16))

    rows = [
        (
            n,
            pick.choice("aaab"),
            *generate_interval(),
            generate_planned_time(),
            generate_planned_time(),
        )
        for n in range(250)
    ]
    schema = "n int, place string, " + ", ".join(
        f"{name} timestamp_ntz" for name in "abcd"
    )
    expected = []
    for n, place, start, end, planned_start, planned_end in rows:
        overlaps = [
            o
            for o in rows
            if o[0] != n and o[1] == place and o[2] < end and start < o[3]
        ]
        expected.append(
            (
                n,
                len(overlaps),
                sum(
                    all([planned_start, planned_end, *o[4:]])
                    and o[4] < planned_end
                    and planned_start < o[5]
                    for o in overlaps
                ),
            )
        )
    result_df = count_overlaps(
        make_df(session, rows, schema), "n", ["place"], ("a", "b"), ("c", "d")
    )
    assert sorted(values(result_df, "n", "overlaps", "planned_overlaps")) == expected


def test_counts_hot_key_overlaps_without_materializing_pairs(spark):
    row_count = 60_000
    start_expr = (
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + INTERVAL '1' SECOND * (id DIV 2)"
    )
    intervals_df = spark.range(row_count).selectExpr(
        "id", "id % 2 AS place", f"{start_expr} AS a"
    )
    intervals_df = intervals_df.withColumn("b", F.expr("a + INTERVAL '20' HOUR"))
    result_df = count_overlaps(intervals_df, "id", ["place"], ("a", "b"), ("a", "b"))
    assert values(
        result_df.groupBy("overlaps", "planned_overlaps").count(),
        "overlaps",
        "planned_overlaps",
        "count",
    ) == [(row_count // 2 - 1, row_count // 2 - 1, row_count)]


def test_grid_join_distributes_key_skewed_on_both_sides_across_partitions(large_scale):
    left_df = large_scale.range(60).selectExpr("id AS a", "greatest(id, 49) AS key")
    right_df = large_scale.range(55).selectExpr("id AS b", "greatest(id, 49) AS key")
    joined_df = grid_join(left_df, right_df, ["key"])
    assert values(joined_df, "a", "b") == values(
        left_df.join(right_df, "key"), "a", "b"
    )
    key_partitions = values(
        joined_df.selectExpr("key", "spark_partition_id() AS task"), "key", "task"
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 49}) > 2


def test_connected_components_handles_long_chains_and_star_graphs(session, pick):
    chain = pick.sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, n) for n in range(100, 160)],
        (1, 2),
        (2, 1),
        (1, 2),
    ]
    expected = [(1, 1, 2), (2, 1, 2), *[(n, 100, 61) for n in (*range(100, 160), 500)]]
    expected += [(n, 1000, 100) for n in sorted(chain)]
    result_df = connected_components(make_df(session, edges, "node int, other int"))
    assert sorted(values(result_df, "node", "component", "size")) == expected


def test_page_rank_matches_exact_solution_with_dangling_nodes_and_multiple_blocks(
    session, pick
):
    node_count, damping = 12, 0.5
    weights = np.array(
        [pick.choices([0, 0, 1, 5], k=node_count) for _ in range(node_count)]
    )
    weights[:2, :] = weights[:, -1] = 0
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(
        np.eye(node_count) - damping * transition_matrix,
        np.full(node_count, (1 - damping) / node_count),
    )
    ranks = dict(
        page_rank(
            make_df(session, edges, "node int, other int, weight int"),
            damping,
            tolerance=1e-5,
        ).collect()
    )
    assert np.abs([ranks[node] for node in range(node_count)] - exact).sum() <= 1e-5


def test_temporal_reachability_tracks_earliest_time_and_min_hops_independently(session):
    edges = [
        ("s", "c", 900),
        ("s", "a", 0),
        ("a", "b", 60),
        ("b", "c", 120),
        ("c", "d", 180),
        ("a", "x", 59),
        ("s", "y", -1),
        ("b", "s", 120),
    ]
    schema = "node string, other string, time timestamp_ntz"
    edges_df = make_df(
        session,
        [(src, dst, NOON + minutes(offset)) for src, dst, offset in edges],
        schema,
    )
    result_df = temporal_reachability(
        edges_df,
        make_df(session, [("s", NOON)], "node string, ready timestamp_ntz"),
        3600,
    )
    actual = [
        (node, (ts - NOON) / minutes(1), hops)
        for node, ts, hops in values(result_df, "node", "earliest", "fewest")
    ]
    assert actual == [("a", 0, 1), ("b", 60, 2), ("c", 120, 1), ("d", 180, 4)]
