import duckdb
import numpy as np
import pyarrow as pa
import pytest

from offblock.llm.jobs import embedding_neighbours
from offblock.llm.search import segment_statistics, top_k
from offblock.llm.search_sql import EMBEDDING_NEIGHBOURS
from tests.compare import assert_same_table
from tests.event_log import stages_run
from tests.llm.corpus import sort_rows, table, add_conflicting_columns


def vectors(spark, rows, element_type=pa.int64()):
    return add_conflicting_columns(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in candidates
            if key != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(EMBEDDING_NEIGHBOURS).to_arrow_table()
    assert_same_table(embedding_neighbours(spark, sample_dir).toArrow(), expected)


def test_distance_lower_bounds_tighten_with_finer_segments():
    points = np.random.default_rng(0).normal(size=(50, 64)).cumsum(axis=1)
    levels = [segment_statistics(points, length) for length in (16, 4, 2)] + [points]
    distances = [np.linalg.norm(level[:, None] - level, axis=2) for level in levels]
    assert all(
        (coarse <= fine + 1e-9).all() for coarse, fine in zip(distances, distances[1:])
    )
    assert distances[0].sum() > 0.8 * distances[-1].sum()


@pytest.mark.parametrize("width", [1, 7, 33])
def test_top_k_matches_brute_force_with_many_blocks_and_ties(spark, width):
    rows = list(
        enumerate(
            np.random.default_rng(width).integers(-2, 3, (400, width)).tolist(),
            start=-9,
        )
    )
    rows += [(1000 + i, rows[0][1]) for i in range(200)]
    block_sizes = {"query_block": 30 * width, "candidate_block": 200 * width}
    neighbours_df = top_k(
        vectors(spark, rows[::9]), vectors(spark, rows), 5, **block_sizes
    )
    assert sort_rows(neighbours_df.collect()) == sort_rows(
        brute_force_top_k(rows[::9], rows, 5)
    )


def test_handles_queries_with_no_score_threshold_from_initial_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-9, 10, (30, 4)).tolist()))
    neighbours_df = top_k(
        vectors(spark, rows), vectors(spark, rows), 25, candidate_block=8
    )
    assert sort_rows(neighbours_df.collect()) == sort_rows(
        brute_force_top_k(rows, rows, 25)
    )


def test_score_thresholds_reduce_shuffled_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    rows = list(
        enumerate(np.random.default_rng(2).integers(-99, 100, (2000, 8)).tolist())
    )
    with stages_run(session) as stages:
        actual = top_k(
            vectors(session, rows[:200]),
            vectors(session, rows),
            10,
            candidate_block=8 * 32,
        ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_top_k(rows[:200], rows, 10))
    # Without threshold pruning, nearly all 32 tasks would shuffle their local top 10 for each query.
    assert max(stage.rows_shuffled for stage in stages) < 200 * 10 * 16


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, -1.0, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [9.0]),
        (2, [0.5]),
    ]
    vectors_df = vectors(spark, valid_rows + valid_rows + invalid_rows, pa.float32())
    assert sort_rows(top_k(vectors_df, vectors_df, 10).collect()) == sort_rows(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    queries_df = vectors(spark, [(0, [2**31, 1])])
    candidates_df = vectors(spark, [(1, [2**31, 0]), (2, [2**31, 1]), (3, [2**40, 0])])
    assert [
        tuple(row)[2:]
        for row in top_k(queries_df, candidates_df, 3).orderBy("rank").collect()
    ] == [
        (3, 2**63 - 1),
        (2, 2**62 + 1),
        (1, 2**62),
    ]


def test_handles_empty_queries_or_candidates(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k(single_df, empty_df, 3).collect()
        == top_k(empty_df, single_df, 3).collect()
        == top_k(single_df, single_df, 3).collect()
        == []
    )
