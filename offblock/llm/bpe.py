"""Distributed BPE encoding via a table of distinct words, and decoding via a join with the vocabulary.

1. Each text is split into words (see `tokens`) by the task that reads it.
2. Each block of documents is dictionary-encoded into its distinct words and a layout: the word index at each position.
3. The words are hash-partitioned. Each task holds one partition of the corpus's distinct-word table, encodes each
   of its words once, and returns the token ids to every block that requested them.
4. The responses are joined with their block's layout to restore the token ids at every position.

Word frequencies are heavily skewed. Each word is shuffled only once per block, so frequent words do not become hot
keys. Words and ids are shuffled as compressed lists, which is much smaller and faster than one row per value.
Decoding similarly reduces each block to its distinct ids and joins them with the vocabulary table.

Every step consumes its task's entire input before producing any output (see `buffer_batches`).
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offblock.llm.batches import (
    Batches,
    to_list_array,
    buffer_batches,
    flatten_list_array,
    sizes_to_offsets,
    compress_arrays,
    release_memory_after_each,
    runs,
    iter_text_slices,
    unpacked,
)
from offblock.llm.tables import repartition_if_small, materialize
from offblock.llm.tokens import (
    Encoder,
    from_utf8_buffers,
    load_tokenizer,
    split_words,
    token_bytes,
    to_utf8_buffers,
)
from offblock.operators.skew import get_shuffle_partitions

# A message holds either its block's layout, or the block's words or ids for one partition of the word table.
_BLOCK_MESSAGE_SCHEMA = "block bigint, part int, payload binary, doc_ids array<bigint>"
_LAYOUT_PARTITION = -1
# Every block sends a message to every partition. Scaling partitions with the corpus would make the message count quadratic.
_WORD_PARTITIONS = 64

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_ID_BLOCK_SCHEMA = "distinct_ids array<int>, payload binary, doc_ids array<bigint>"
_MAX_BATCH_VALUES = 2**18
# Count at least one word per this many bytes, so that block size is also bounded for texts without spaces.
_WORD_BYTES = 8


def _split_by_list_size(batch: pa.RecordBatch, column: str, limit: int) -> Batches:
    sizes = pc.list_value_length(batch[column]).fill_null(0).to_numpy()
    return release_memory_after_each(
        batch[row_slice] for row_slice in runs(sizes, limit)
    )


def _regroup_by_block(
    batches: Batches, is_block_start: Callable[[pa.RecordBatch], pa.Array]
) -> Batches:
    """Yield one batch per block. Each block's rows must be contiguous in the input."""
    pending = []
    for batch in release_memory_after_each(batches):
        starts = np.flatnonzero(is_block_start(batch)).tolist()
        for start, stop in zip([0, *starts], [*starts, None]):
            pending += filter(len, [batch[start:stop]])
            if pending and stop is not None:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)


def _is_layout(parcels: pa.RecordBatch) -> pa.Array:
    return pc.equal(parcels["part"], _LAYOUT_PARTITION)


def _iter_document_blocks(batches: Batches, block_words: int) -> Iterator[pa.Table]:
    """Yield blocks of documents split into ``words``. Block size is independent of the input batch size."""
    pending, pending_size = [], 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], _MAX_BATCH_VALUES)
    ):
        words = split_words(docs["text"])
        min_sizes = (
            pc.binary_length(docs["text"]).fill_null(0).to_numpy() // _WORD_BYTES + 1
        )
        sizes = np.maximum(pc.list_value_length(words).to_numpy(), min_sizes)
        for row_slice in runs(sizes, block_words):
            size = sizes[row_slice].sum()
            if pending and pending_size + size > block_words:
                yield pa.Table.from_batches(pending)
                pending, pending_size = [], 0
            pending.append(
                pa.record_batch(
                    {"doc_id": docs["doc_id"][row_slice], "words": words[row_slice]}
                )
            )
            pending_size += size
    if pending:
        yield pa.Table.from_batches(pending)


def _dictionary_encode_words(words: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and the dictionary index of the word at each position."""
    chunks = words.dictionary_encode().chunks or [
        pa.array([], pa.string()).dictionary_encode()
    ]
    indices = pa.chunked_array([chunk.indices for chunk in chunks])
    # Assign the smallest indices to the most frequent words so that the layout compresses well.
    frequency_order = np.argsort(
        -pc.value_counts(indices).field("counts").to_numpy(), kind="stable"
    )
    word_indices = (
        pa.array(np.argsort(frequency_order), pa.uint32()).take(indices).to_numpy()
    )
    return chunks[-1].dictionary.take(frequency_order), word_indices


def _build_block_messages(block: int, docs: pa.Table, parts: int) -> pa.RecordBatch:
    """Build a block's messages: one with its layout, and one with its distinct words for each word table partition."""
    words, word_indices = _dictionary_encode_words(pc.list_flatten(docs["words"]))
    hashes = map(
        zlib.crc32, words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    partition_ids = (np.fromiter(hashes, np.int64, len(words)) % parts).astype(
        np.min_scalar_type(parts)
    )

    payloads = {
        _LAYOUT_PARTITION: compress_arrays(
            pc.list_value_length(docs["words"]).to_numpy(), word_indices, partition_ids
        )
    }
    data, offsets = to_utf8_buffers(
        words.take(np.argsort(partition_ids, kind="stable"))
    )
    bounds = sizes_to_offsets(np.bincount(partition_ids))
    for partition in np.flatnonzero(np.diff(bounds)).tolist():
        word_offsets = offsets[bounds[partition] : bounds[partition + 1] + 1]
        payloads[partition] = compress_arrays(
            data[word_offsets[0] : word_offsets[-1]], np.diff(word_offsets)
        )
    doc_ids = to_list_array(
        docs["doc_id"].combine_chunks(), [0] + [len(docs)] * len(payloads)
    )
    columns = [
        [block] * len(payloads),
        pa.array(list(payloads), pa.int32()),
        list(payloads.values()),
        doc_ids,
    ]
    return pa.record_batch(columns, ["block", "part", "payload", "doc_ids"])


def _encode_block_messages(parcels: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    """Replace the words in each message's payload with their token ids."""
    requests = [
        from_utf8_buffers(data, sizes_to_offsets(sizes))
        for data, sizes in map(unpacked, parcels["payload"].to_pylist())
    ]
    ids = encoder.look_up(pa.concat_arrays(requests))
    bounds = sizes_to_offsets([len(words) for words in requests])
    responses = (
        flatten_list_array(ids[start:stop]) for start, stop in zip(bounds, bounds[1:])
    )
    return parcels.set_column(
        2,
        "payload",
        pa.array(
            [compress_arrays(values, np.diff(offsets)) for values, offsets in responses]
        ),
    )


def _assemble_document_ids(parcels: pa.RecordBatch) -> Batches:
    """Join a block's encoded words with its layout to rebuild each document's token ids in order."""
    (word_counts, word_indices, partition_ids), *responses = map(
        unpacked, parcels["payload"].to_pylist()
    )
    ids_by_partition = [
        to_list_array(ids.astype(np.int32), sizes_to_offsets(sizes))
        for ids, sizes in responses
    ]
    word_ids = pa.chunked_array(ids_by_partition, pa.list_(pa.int32())).combine_chunks()
    word_ids = word_ids.take(np.argsort(np.argsort(partition_ids, kind="stable")))
    doc_ids = parcels["doc_ids"][0].values
    offsets = sizes_to_offsets(word_counts)
    for row_slice in runs(word_counts, _MAX_BATCH_VALUES):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        ids, id_offsets = flatten_list_array(
            word_ids.take(word_indices[bounds[0] : bounds[-1]])
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "ids": to_list_array(ids, id_offsets[bounds - bounds[0]]),
            }
        )


def _place(batches: Batches) -> Batches:
    for messages in _regroup_by_block(buffer_batches(batches), _is_layout):
        yield from _assemble_document_ids(messages)


def _encode_word_blocks(
    docs: DataFrame, tokenizer: str | None, block_words: int
) -> DataFrame:
    tokenizer_json = load_tokenizer(tokenizer)
    num_tasks = get_shuffle_partitions(docs)
    num_partitions = min(
        num_tasks,
        max(_WORD_PARTITIONS, docs.sparkSession.sparkContext.defaultParallelism),
    )

    def build_requests(batches: Batches) -> Batches:
        blocks = release_memory_after_each(_iter_document_blocks(batches, block_words))
        return buffer_batches(
            map(
                _build_block_messages,
                count(TaskContext.get().partitionId() << 32),
                blocks,
                repeat(num_partitions),
            )
        )

    def encode_requests(batches: Batches) -> Batches:
        encoder = None
        for batch in release_memory_after_each(buffer_batches(batches)):
            is_layout = _is_layout(batch)
            yield batch.filter(is_layout)
            requests = batch.filter(pc.invert(is_layout))
            for row_slice in runs(
                pc.binary_length(requests["payload"]).to_numpy(), 8 * _MAX_BATCH_VALUES
            ):
                encoder = encoder or Encoder(tokenizer_json)
                yield _encode_block_messages(requests[row_slice], encoder)

    # Sort so that a retried task produces the same blocks.
    texts_df = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).sortWithinPartitions("doc_id", "text")
    messages_df = texts_df.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    ).mapInArrow(build_requests, _BLOCK_MESSAGE_SCHEMA)
    task_id = F.when(
        F.col("part") == _LAYOUT_PARTITION, F.pmod(F.hash("block"), F.lit(num_tasks))
    ).otherwise(F.col("part"))
    encoded_df = messages_df.repartitionById(num_tasks, task_id).mapInArrow(
        encode_requests, _BLOCK_MESSAGE_SCHEMA
    )
    return encoded_df.repartition("block").sortWithinPartitions("block", "part")


def encode(
    docs: DataFrame, tokenizer: str | None = None, block_words: int = 2**23
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id`` and the token ``ids``.

    The word table has one partition per shuffle partition, capped at 64 or the number of cores, whichever is greater.
    A partition with well over a million distinct words evicts some from its cache and re-encodes them on demand.

    No tokens are added, truncated or padded; special token text maps to that token's id. Null or empty text
    produces no ids. Duplicate rows are preserved, ``doc_id`` may be null or non-unique, and other columns are ignored.
    Empty input produces empty output.
    """
    return _encode_word_blocks(docs, tokenizer, block_words).mapInArrow(
        _place, _ENCODED_SCHEMA
    )


def build_vocabulary_table(
    spark: SparkSession, tokenizer: str | None = None
) -> DataFrame:
    """Build a lookup table from each token ``id`` to its bytes (``piece``)."""
    pieces = token_bytes(Tokenizer.from_str(load_tokenizer(tokenizer)))
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(pieces), dtype=np.int32), "piece": pieces})
    )


def _build_id_blocks(batches: Batches) -> Batches:
    """Dictionary-encode each block of tokenized documents into its distinct ids and a layout of indices into them."""
    for block in (
        block
        for batch in batches
        for block in _split_by_list_size(batch, "ids", 4 * _MAX_BATCH_VALUES)
    ):
        dict_array = block["ids"].flatten().dictionary_encode(null_encoding="encode")
        layout = compress_arrays(
            pc.list_value_length(block["ids"]).fill_null(0).to_numpy(),
            dict_array.indices.to_numpy(),
        )
        ids, doc_ids = (
            to_list_array(values, [0, len(values)])
            for values in (dict_array.dictionary, block["doc_id"])
        )
        yield pa.record_batch(
            {"distinct_ids": ids, "payload": [layout], "doc_ids": doc_ids}
        )


def _decode_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Decode one block, given its layout row followed by one row per distinct id with that id's piece."""
    if (rows["place"].to_numpy() != np.arange(len(rows))).any():
        raise RuntimeError("the rows of a block arrived out of order")
    sizes, indices = unpacked(rows["payload"][0].as_py())
    dictionaries = rows["id"][1:], rows["piece"][1:].cast(pa.binary()).fill_null(b"")
    ids, pieces = (
        to_list_array(values.take(indices), sizes_to_offsets(sizes))
        for values in dictionaries
    )
    texts = [
        text.decode(errors="replace")
        for text in pc.binary_join(pieces, b"").to_pylist()
    ]
    return pa.record_batch(
        {"doc_id": rows["doc_ids"][0].values, "ids": ids, "text": texts}
    )


def _decode_batches(batches: Batches) -> Batches:
    # The broadcast join keeps each block's rows contiguous and ordered, so regrouping needs no shuffle.
    return map(
        _decode_block,
        _regroup_by_block(
            buffer_batches(batches), lambda batch: batch["payload"].is_valid()
        ),
    )


def _decode_with_vocabulary_join(
    blocks_df: DataFrame, tokenizer: str | None
) -> DataFrame:
    # Use empty lists instead of nulls: Spark takes quadratic time to write consecutive null lists to an Arrow batch.
    exploded_df = blocks_df.selectExpr("""posexplode(concat(
            array(struct(NULL::int AS id, payload, doc_ids)),
            transform(distinct_ids, id -> struct(id AS id, NULL::binary AS payload, array()::array<long> AS doc_ids))
        )) AS (place, row)""").select("place", "row.*")
    joined_df = exploded_df.join(
        F.broadcast(build_vocabulary_table(blocks_df.sparkSession, tokenizer)),
        "id",
        "left",
    )
    return joined_df.mapInArrow(_decode_batches, f"{_ENCODED_SCHEMA}, text string")


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and ``text``, including special tokens.

    Null and unknown ids decode to the empty string, and invalid UTF-8 becomes U+FFFD. A null list is treated as empty.
    Duplicate rows are preserved and other columns are ignored. Empty input produces empty output.
    """
    typed_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    blocks_df = typed_df.mapInArrow(
        lambda batches: buffer_batches(_build_id_blocks(batches)), _ID_BLOCK_SCHEMA
    )
    return _decode_with_vocabulary_join(blocks_df, tokenizer)


def encode_and_decode(
    docs: DataFrame,
    tokenizer: str | None = None,
    block_words: int = 2**23,
    store_ids: bool = False,
) -> DataFrame:
    """Compute ``decode(encode(docs))`` using fewer Python workers.

    Each task needs two workers, or only one if `store_ids` is set, which materializes the ids to the shared
    directory before decoding.
    """

    def assemble_id_blocks(batches: Batches) -> Batches:
        return _build_id_blocks(_place(batches))

    blocks_df = _encode_word_blocks(docs, tokenizer, block_words).mapInArrow(
        assemble_id_blocks, _ID_BLOCK_SCHEMA
    )
    return _decode_with_vocabulary_join(
        materialize(blocks_df, "id-blocks") if store_ids else blocks_df, tokenizer
    )
