"""Exact top-k inner product search, pruned with multi-resolution segment statistics.

Split two vectors into segments of length ``l``, with means ``m`` and standard deviations ``s``. Their squared
distance is at least the sum of ``l * ((m1 - m2) ** 2 + (s1 - s2) ** 2)`` (Hwang, Han and Ahn, 2012). Since
``2 * <a, b> = |a| ** 2 + |b| ** 2 - |a - b| ** 2``, this gives an upper bound on their inner product. Shorter
segments give a tighter but more expensive bound, so candidates are filtered from coarse to fine and only those
that remain are scored exactly.

Pruning requires a score threshold that is known to be achievable. A few candidate blocks are therefore searched
first, and each query's k-th best score from that pass is used as its threshold for the remaining blocks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from offblock.llm.batches import flatten_list_array
from offblock.llm.tables import materialize
from offblock.operators.ranking import first_per_key, top_n_per_key
from offblock.operators.skew import get_shuffle_partitions

# Tolerance for floating-point error in a bound, relative to the product of the two norms.
_TOLERANCE = 1e-9
_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 1024
_VALUES_AT_ONCE = 2**16


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled so their distances lower-bound the original distances.

    The scaling preserves norms, so the inner product of two output rows is an upper bound on that of the inputs.
    """
    padded = np.pad(
        vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % segment_length)]
    )
    segments = padded.reshape(len(vectors), -1, segment_length)
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _exact_scores(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    split_points = range(0, len(rows), max(1, _VALUES_AT_ONCE // queries.shape[1]))
    batches = zip(np.split(rows, split_points), np.split(columns, split_points))
    scores = np.concatenate(
        [
            np.einsum("ij,ij->i", queries.take(r, 0), candidates.take(c, 0))
            for r, c in batches
        ]
    )
    return (
        np.clip(scores, -(2**63) + 1, 2**63 - 1).astype(np.int64)
        if scores.dtype == object
        else scores
    )


class _Block:
    """A block of vectors sorted by id, with segment statistics at each resolution from coarse to fine."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by("vec_id")
        self.ids = table["vec_id"].to_numpy()
        self.vectors = _to_matrix(table["embedding"], width)
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        segment_lengths = [
            *(4**level for level in range(int(math.log(width, 4) - 0.5), 0, -1)),
            2,
        ]
        self.levels = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]

    def survivors(
        self, queries: "_Block", thresholds: np.ndarray, chunk: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs in `chunk` whose upper bound meets the query's threshold."""
        columns = np.arange(len(self.ids))[chunk]
        min_bounds = (
            thresholds - _TOLERANCE * queries.norms * self.norms[chunk].max()
        )[:, None]
        pair_mask = queries.ids[:, None] != self.ids[chunk]
        for query_stats, candidate_stats in zip(queries.levels, self.levels):
            pair_mask &= query_stats @ candidate_stats[columns].T >= min_bounds
            column_mask = pair_mask.any(axis=0)
            if not column_mask.all():
                columns = columns[column_mask]
                pair_mask = pair_mask[:, column_mask]
        rows, positions = pair_mask.nonzero()
        return rows, columns[positions]

    def best(self, queries: "_Block", thresholds: np.ndarray, k: int) -> pa.Table:
        """Return each query's top `k` candidates in this block that meet its threshold.

        As the scan proceeds, each threshold is raised to the query's k-th best score so far.
        """
        query_vectors = queries.vectors
        candidate_vectors = self.vectors
        if (
            query_vectors.dtype.kind == "i"
            and queries.norms.max() * self.norms.max() >= 2**62
        ):
            query_vectors = query_vectors.astype(object)
            candidate_vectors = candidate_vectors.astype(object)
        rows = np.empty(0, int)
        columns = np.empty(0, int)
        scores = np.empty(0, self.vectors.dtype)
        thresholds, start = thresholds.copy(), 0
        while start < len(self.ids):
            stop = start + min(start + k + 1, _CANDIDATES_AT_ONCE)
            new_rows, new_columns = self.survivors(
                queries, thresholds, slice(start, stop)
            )
            new_scores = _exact_scores(
                query_vectors, candidate_vectors, new_rows, new_columns
            )
            meets_threshold = new_scores >= thresholds[new_rows]
            rows = np.append(rows, new_rows[meets_threshold])
            columns = np.append(columns, new_columns[meets_threshold])
            scores = np.append(scores, new_scores[meets_threshold])
            order = np.lexsort([columns, -scores, rows])
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            kth_indices = order[ranks == k - 1]
            top_indices = order[ranks < k]
            thresholds[rows[kth_indices]] = scores[kth_indices]
            rows = rows[top_indices]
            columns = columns[top_indices]
            scores = scores[top_indices]
            start = stop
        return pa.table(
            {
                "query_id": queries.ids[rows],
                "vec_id": self.ids[columns],
                "score": scores,
            }
        )


def _prepare_vectors(vectors_df: DataFrame, value_type: str) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    valid_df = vectors_df.filter(is_finite & F.col("vec_id").isNotNull())
    typed_df = valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{value_type}>")
    )
    return materialize(
        first_per_key(typed_df, ["vec_id"], [F.desc("embedding")]), "vectors"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 2**18,
    candidate_block: int = 2**19,
) -> DataFrame:
    """Return the `k` candidates with the highest inner product for each query, breaking ties by the smaller id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. Each task compares one query block with one candidate block, of about
    `query_block` and `candidate_block` vector components, and Spark merges the per-block results. With n candidate
    blocks, the first sqrt(n) set the pruning thresholds, leaving about ``2 * k * sqrt(n)`` results to merge per
    query, barring ties.

    Integer vectors get exact integer scores, which saturate at 64 bits. A query never matches its own id, and
    gets all candidates if there are fewer than `k`. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest
    vector. The result is empty if either input is empty.
    """
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    value_type = (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(queries, value_type), _prepare_vectors(
        candidates, value_type
    )
    agg_exprs = F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")
    query_stats = queries.agg(*agg_exprs).first()
    candidate_stats = candidates.agg(*agg_exprs).first()
    width = max(query_stats.width or 1, candidate_stats.width or 1)
    num_blocks = {
        "row": query_stats.rows * width // query_block + 1,
        "column": candidate_stats.rows * width // candidate_block + 1,
    }

    def group_by_tile(
        vectors_df: DataFrame,
        hash_axis: str,
        replica_axis: str,
        block_ranges: dict[str, range],
    ) -> GroupedData:
        block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks[hash_axis])).cast(
            "int"
        )
        replica_id = F.explode(
            F.sequence(
                F.lit(block_ranges[replica_axis][0]),
                F.lit(block_ranges[replica_axis][-1]),
            )
        )
        filtered_df = vectors_df.filter(
            block_id.between(block_ranges[hash_axis][0], block_ranges[hash_axis][-1])
        )
        replicated_df = filtered_df.withColumns(
            {hash_axis: block_id, replica_axis: replica_id}
        )
        # Tiles are compute-heavy for their size, so set the partition count to stop AQE from coalescing them.
        return replicated_df.repartition(
            get_shuffle_partitions(replicated_df), *num_blocks
        ).groupBy(*num_blocks)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        score_type = pa.int64() if value_type == "bigint" else pa.float64()
        results = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
            ).empty_table()
        ]
        if len(candidate_table):
            block, query_table = _Block(candidate_table, width), query_table.sort_by(
                "vec_id"
            )
            for batch in (
                query_table.slice(start, _QUERIES_AT_ONCE)
                for start in range(0, len(query_table), _QUERIES_AT_ONCE)
            ):
                results.append(
                    block.best(
                        _Block(batch, width),
                        batch["floor"].fill_null(-math.inf).to_numpy(),
                        k,
                    )
                )
        return pa.concat_tables(results)

    def search_blocks(queries_df: DataFrame, candidate_block_ids: range) -> DataFrame:
        block_ranges = {"row": range(num_blocks["row"]), "column": candidate_block_ids}
        tiles = group_by_tile(queries_df, "row", "column", block_ranges).cogroup(
            group_by_tile(candidates, "column", "row", block_ranges)
        )
        return tiles.applyInArrow(
            search_tile, f"query_id bigint, vec_id bigint, score {value_type}"
        )

    def rank_results(results_df: DataFrame) -> DataFrame:
        top_df = top_n_per_key(
            results_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_df.select("query_id", "rank", "vec_id", "score")

    num_first_pass_blocks = math.isqrt(num_blocks["column"])
    first_pass_df = rank_results(
        search_blocks(
            queries.withColumn("floor", F.lit(None).cast("double")),
            range(num_first_pass_blocks),
        )
    )
    if num_first_pass_blocks == num_blocks["column"]:
        return first_pass_df
    first_pass_df = materialize(first_pass_df, "early-winners")
    thresholds_df = first_pass_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "double(score) AS floor"
    )
    second_pass_df = search_blocks(
        queries.join(thresholds_df, "vec_id", "left"),
        range(num_first_pass_blocks, num_blocks["column"]),
    )
    return rank_results(first_pass_df.drop("rank").union(second_pass_df))
