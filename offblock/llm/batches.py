"""Utilities for processing Arrow batches with NumPy inside Spark tasks, in chunks of bounded size."""

import io
import struct
from collections.abc import Callable, Iterable, Iterator
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

_CHUNK_VALUES = 4096
_MAX_BUFFER_BYTES = 2**25


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of at most `max_bytes` bytes and `max_rows` rows. Individual texts are never split."""
    return runs(
        np.maximum(
            pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes // max_rows
        ),
        max_bytes,
    )


def release_memory_after_each[T](items: Iterable[T]) -> Iterator[T]:
    """Yield the items unchanged, releasing unused Arrow memory after each one.

    Arrow pools freed memory and Spark keeps idle workers alive, so each worker would otherwise stay at its peak usage.
    """
    for item in items:
        yield item
        del item
        pa.default_memory_pool().release_unused()
    pa.default_memory_pool().release_unused()


def buffer_batches(
    batches: Batches, max_memory_bytes: int = _MAX_BUFFER_BYTES
) -> Batches:
    """Buffer all batches before yielding any, spilling to a temporary file above `max_memory_bytes`.

    A Python worker and its executor share one socket. If the worker writes a lot of output while unread input fills
    that socket, the connection can deadlock. A step with large input and large output therefore buffers the smaller.
    """
    with SpooledTemporaryFile(max_memory_bytes) as spool:
        batch_metadata = [
            (spool.write(batch.serialize()), batch.schema) for batch in batches
        ]
        spool.seek(0)
        for size, schema in batch_metadata:
            yield pa.ipc.read_record_batch(pa.py_buffer(spool.read(size)), schema)


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers with Zstandard, splitting each into byte planes first."""
    parts = []
    for array in arrays:
        width = np.min_scalar_type(array.max(initial=0)).itemsize
        planes = (
            np.ascontiguousarray(array, f"<u{width}").view(np.uint8).reshape(-1, width)
        )
        compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
        frame = b"".join(
            [
                *(compressor.compress(plane.copy()) for plane in planes.T),
                compressor.flush(),
            ]
        )
        parts += [struct.pack("<BI", width, len(frame)), frame]
    return b"".join(parts)


def unpacked(payload: bytes) -> list[np.ndarray]:
    """Decompress a payload produced by `compress_arrays`."""
    arrays, stream = [], io.BytesIO(payload)
    while header := stream.read(struct.calcsize("<BI")):
        width, size = struct.unpack("<BI", header)
        planes = np.frombuffer(
            zstandard.decompress(stream.read(size)), np.uint8
        ).reshape(width, -1)
        arrays.append(np.stack(planes, axis=1).ravel().view(f"<u{width}"))
    return arrays


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets, the inverse of `to_list_array`. Null lists are treated as empty."""
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return values, sizes_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def to_lowercase_code_points(
    texts: pa.Array, char_filter: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat array of lowercase code points, along with their offsets.

    Characters rejected by `char_filter` map to 0. Each text is prefixed with a 0, and a final 0 terminates the array.
    """
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(
        "\0".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    seen = np.zeros(code_points.max() + 1, bool)
    seen[code_points] = True
    lookup_table = np.zeros(len(seen), np.uint32)
    lookup_table[seen] = [
        ord(char.lower()[0]) if char_filter(char) else 0
        for char in map(chr, np.flatnonzero(seen))
    ]
    return lookup_table.take(code_points), sizes_to_offsets(
        [len(string) + 1 for string in strings]
    )


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate a DataFrame into an array of the given `shape` by calling ``accumulate(batch, array)`` on each batch.

    Each task computes a partial aggregate. These are split into chunks that Spark shuffles and sums, so the
    driver collects a single array regardless of the number of tasks.
    """
    size = int(np.prod(shape))
    schema = "start bigint, slab array<double>"

    def to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [
            pa.array(chunks.keys(), pa.int64()),
            pa.array(chunks.values(), pa.list_(pa.float64())),
        ]
        return pa.record_batch(columns, ["start", "slab"])

    def aggregate_partition(batches: Batches) -> Batches:
        partial = np.zeros(size)
        for batch in batches:
            accumulate(batch, partial.reshape(shape))
        chunks = {
            start: partial[start : start + _CHUNK_VALUES]
            for start in range(0, size, _CHUNK_VALUES)
        }
        yield to_record_batch(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def merge_partials(batches: Batches) -> Batches:
        chunks = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["slab"]):
                chunks[start] = chunks.get(start, 0) + chunk.values.to_numpy()
        yield to_record_batch(chunks)

    merged = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition("start")
        .mapInArrow(merge_partials, schema)
        .toArrow()
    )
    total = np.zeros(size)
    for start, chunk in zip(merged["start"].to_pylist(), merged["slab"]):
        total[start : start + len(chunk)] = chunk.values.to_numpy()
    return total.reshape(shape)
