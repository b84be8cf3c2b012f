"""Read and write a corpus as range-coded token ids.

A store is a directory of Parquet files that, in filename order, hold the documents in ascending ``doc_id`` order.
Each row is a segment: consecutive whole documents with their lengths, and their token ids split into the
self-contained, checksummed blocks of `range_coder`. Spark commits the files, so a lost executor leaves no
partial output.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from offblock.llm.batches import (
    Batches,
    flatten_list_array,
    sizes_to_offsets,
    release_memory_after_each,
    runs,
    iter_text_slices,
)
from offblock.llm.range_coder import MAX_BLOCK_IDS, decode_blocks, encode_blocks
from offblock.llm.tokens import Encoder, load_tokenizer

# ``part`` is the file's partition id, ``offset`` the segment's token offset in that file, and ``size`` its token count.
_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)

_MAX_BATCH_TEXT_BYTES = 2**23
_BLOCKS_PER_SEGMENT = 64
# Segments are large rows, so the writer must check the row group size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _transcode_segments(
    segments: Iterator[dict], codec: Callable[[Iterator], Iterator]
) -> Iterator[dict]:
    """Yield the segments with their blocks passed through `codec`, which reads far ahead of its output."""
    pending = deque()

    def iter_blocks() -> Iterator:
        for segment in segments:
            pending.append((segment, len(segment["blocks"])))
            yield from segment.pop("blocks")

    transcoded = codec(iter_blocks())
    for first_block in transcoded:
        segment, num_blocks = pending.popleft()
        yield segment | {"blocks": [first_block, *islice(transcoded, num_blocks - 1)]}


def _append_end_ids(
    encoded: pa.ListArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each document. Return the flattened ids, in the smallest dtype, and the document offsets."""
    ids, offsets = flatten_list_array(encoded)
    downcast_ids = ids.astype(np.min_scalar_type(max(int(ids.max(initial=0)), end_id)))
    return np.insert(downcast_ids, offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


def write_token_store(
    docs_df: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    block_ids: int = 8192,
    file_bytes: int = 2**28,
) -> None:
    """Tokenize each ``text`` in full, append `end_id`, and write the token ids in ascending ``doc_id`` order.

    Each block holds `block_ids` token ids, and each file covers about `file_bytes` of text. `path` must not exist.
    A null or empty text is stored as just `end_id`. Null document ids sort first, rows with duplicate ids are all
    kept and sorted by text, and other columns are ignored. Empty input produces a readable, empty store.
    """
    if not 1 <= block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    tokenizer_json = load_tokenizer(tokenizer)

    def tokenize_batches(batches: Batches) -> Iterator[dict]:
        encoder, token_offset = None, 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(
                batch["text"], _MAX_BATCH_TEXT_BYTES, len(batch)
            )
        ):
            encoder = encoder or Encoder(tokenizer_json)
            ids, offsets = _append_end_ids(encoder.encode_texts(chunk["text"]), end_id)
            # Release the memory that Arrow's pool retains after tokenizing; the range coder needs it next.
            pa.default_memory_pool().release_unused()
            lengths = np.diff(offsets)
            for doc_slice in runs(lengths, _BLOCKS_PER_SEGMENT * block_ids):
                segment_tokens = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
                yield {
                    "part": TaskContext.get().partitionId(),
                    "offset": token_offset,
                    "doc_ids": chunk["doc_id"][doc_slice].to_pylist(),
                    "lengths": lengths[doc_slice],
                    "size": len(segment_tokens),
                    "blocks": np.split(
                        segment_tokens, range(block_ids, len(segment_tokens), block_ids)
                    ),
                }
                token_offset += len(segment_tokens)

    def encode_partition(batches: Batches) -> Batches:
        for segment in _transcode_segments(tokenize_batches(batches), encode_blocks):
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)

    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_files = max(
        math.ceil(total_bytes / file_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_df = texts_df.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    segments_df = sorted_df.mapInArrow(
        encode_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    segments_df.write.options(**_WRITE_OPTIONS).parquet(path, compression="none")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode a token store. A corrupt block fails the read.

    Returns ``doc_id``, ``start`` (the document's global token offset) and ``ids``, which holds the
    document's token ids as little-endian unsigned 32-bit integers.
    """

    def iter_segments(batches: Batches) -> Iterator[dict]:
        for batch in release_memory_after_each(batches):
            for row_index in range(len(batch)):
                yield from batch.slice(row_index, 1).to_pylist()

    def decode_partition(batches: Batches) -> Batches:
        for segment in _transcode_segments(iter_segments(batches), decode_blocks):
            offsets = sizes_to_offsets(segment["lengths"])
            starts = part_offsets[segment["part"]] + segment["offset"] + offsets[:-1]
            ids = [
                doc_tokens.tobytes()
                for doc_tokens in np.split(
                    np.concatenate(segment["blocks"]), offsets[1:-1]
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": starts,
                    "ids": ids,
                }
            )

    segments_df = spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(path)
    # This collects only one row per file.
    part_sizes = sorted(segments_df.groupBy("part").agg(F.sum("size")).collect())
    part_offsets = dict(
        zip(
            [part for part, _ in part_sizes],
            sizes_to_offsets([size for _, size in part_sizes]),
        )
    )
    return segments_df.mapInArrow(
        decode_partition, "doc_id bigint, start bigint, ids binary"
    )
