"""Distributed randomised singular value decomposition (Halko, Martinsson and Tropp, 2011)."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.llm.batches import flatten_list_array, sizes_to_offsets, aggregate_array

SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"

_OVERSAMPLING = 16
_ROW_BATCH_SIZE = 8192
# Small enough for the gathered rows to fit in the CPU cache.
_GATHER_BATCH_SIZE = 768

BatchExpander = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def _sparse_product(
    offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a CSR matrix by a dense matrix, batching rows of similar length together."""
    lengths = np.diff(offsets)
    bucket_widths = 2 ** np.maximum(np.frexp(lengths)[1] - 3, 0)
    padded_lengths = -(-lengths // bucket_widths) * bucket_widths
    product = np.zeros((len(lengths), dense.shape[1]), np.float32)
    for length in np.setdiff1d(padded_lengths, [0]).tolist():
        rows = np.flatnonzero(padded_lengths == length)
        positions = offsets[rows, None] + np.arange(length)
        padded_values = np.where(
            positions < offsets[rows + 1, None], values.take(positions, mode="clip"), 0
        )[:, None]
        column_indices = columns.take(positions, mode="clip")
        chunk_size = _GATHER_BATCH_SIZE // length + 1
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            product[rows[chunk]] = (
                padded_values[chunk] @ dense.take(column_indices[chunk], axis=0)
            )[:, 0]
    return product


def _gram_product(
    rows: DataFrame, basis: np.ndarray, expand: BatchExpander | None
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` in one pass over the rows of A."""
    basis = np.ascontiguousarray(basis, np.float32)

    def accumulate_batch(batch: pa.RecordBatch, product: np.ndarray) -> None:
        for sparse_batch in expand(batch) if expand else [batch]:
            for start in range(0, len(sparse_batch), _ROW_BATCH_SIZE):
                chunk = sparse_batch.slice(start, _ROW_BATCH_SIZE)
                (columns, offsets), (values, _) = flatten_list_array(
                    chunk["columns"]
                ), flatten_list_array(chunk["values"])
                projected = _sparse_product(offsets, columns, values, basis)
                column_order = np.argsort(
                    columns.astype(np.min_scalar_type(len(basis))), kind="stable"
                )
                row_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
                column_offsets = sizes_to_offsets(np.bincount(columns))
                product[: len(column_offsets) - 1] += _sparse_product(
                    column_offsets,
                    row_indices[column_order],
                    values[column_order],
                    projected,
                )

    return aggregate_array(rows, accumulate_batch, basis.shape)


def randomized_svd(
    rows: DataFrame,
    width: int,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
    expand: BatchExpander | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `rank` singular values of a tall sparse matrix, and its right singular vectors as columns.

    `rows` follows `SPARSE_ROW_SCHEMA`; values with duplicate column indices are summed. The rows are scanned
    ``power_iterations + 1`` times and never collected. Only matrices of about `width` by `rank` are transferred.

    A matrix too large to store can be generated on the executors: `expand` converts each batch of `rows`, which
    may then have any schema, into sparse rows.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (width, min(rank + _OVERSAMPLING, width))
    )
    basis = np.linalg.qr(basis).Q
    for _ in range(power_iterations):
        basis = np.linalg.qr(_gram_product(rows, basis, expand)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _gram_product(rows, basis, expand)
    )
    return (
        np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0)),
        basis @ eigenvectors[:, ::-1][:, :rank],
    )
