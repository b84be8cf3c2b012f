import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from offblock.llm.jobs import token_store_round_trip
from offblock.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from offblock.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import make_edge_case_rows, documents, library_ids

TOKEN_ID_LISTS = st.lists(
    st.integers(0, 5) | st.integers(0, 2**32 - 1), min_size=1, max_size=300
)


def bits_per_id(ids):
    (block,) = encode_blocks([np.array(ids)])
    assert next(decode_blocks([block])).tolist() == list(ids)
    return 8 * len(block) / len(ids)


def pack_token_ids(text):
    return np.array([*library_ids(text), 2], "<u4").tobytes()


@settings(deadline=None, max_examples=40)
@given(st.lists(TOKEN_ID_LISTS, min_size=1, max_size=5))
def test_blocks_round_trip_independently(blocks):
    encoded = list(encode_blocks(map(np.array, blocks)))
    assert [ids.tolist() for ids in decode_blocks(encoded)] == blocks
    assert list(encode_blocks([np.array(blocks[-1])])) == encoded[-1:]
    assert next(decode_blocks(encoded[-1:])).tolist() == blocks[-1]


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    # Order 0: a skewed distribution over 8 IDs with 1.4 bits of entropy.
    assert bits_per_id(rng.choice(8, 4000, p=[0.79] + [0.03] * 7).tolist()) < 1.7
    # Order 1: 64 equally frequent IDs, each with one successor.
    assert bits_per_id(rng.permutation(64).tolist() * 60) < 1
    # Order 2: all IDs and pairs are equally frequent, and each pair has one successor.
    cycle = [0, 1]
    while len(cycle) < 4000:
        cycle.append((cycle[-1] + 3 * cycle[-2]) % 11)
    assert bits_per_id(cycle) < 1


def test_detects_corruption_in_encoded_bytes_and_decoded_ids():
    (block,) = encode_blocks([np.arange(500) % 37])
    # Simulate corruption: a bit flip, truncation, and a wrong token ID checksum inside a valid frame.
    body = bytes([block[8] ^ 1]) + block[9:]
    for corrupt_block in (
        block[:8] + body,
        block[:-1],
        b"",
        block[:4] + struct.pack("<I", zlib.crc32(body)) + body,
    ):
        with pytest.raises(CorruptBlockError):
            list(decode_blocks([corrupt_block]))


def test_job_round_trips_token_ids_through_compressed_files(
    spark, sample_dir, sample_documents, out
):
    packed_docs = [pack_token_ids(doc["text"]) for doc in sample_documents]
    offsets = accumulate((len(packed) // 4 for packed in packed_docs), initial=0)
    expected = [
        (doc["doc_id"], offset, len(packed) // 4, zlib.crc32(packed))
        for doc, offset, packed in zip(sample_documents, offsets, packed_docs)
    ]
    assert (
        sorted(map(tuple, token_store_round_trip(spark, sample_dir, out=out).collect()))
        == expected
    )
    files = sorted(Path(out).glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in doc_ids
    ]
    assert stored_doc_ids == sorted(stored_doc_ids)
    assert 8 * sum(file.stat().st_size for file in files) < 10 * sum(
        row[2] for row in expected
    )


def test_handles_edge_case_rows_and_multi_block_documents(spark, out):
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()),
    )
    write_token_store(documents(spark, rows[::-1]), out, end_id=2, block_ids=100)
    stored_rows = read_token_store(spark, out).toArrow().sort_by("start").to_pylist()
    assert [(row["doc_id"], row["ids"]) for row in stored_rows] == [
        (doc_id, pack_token_ids(text)) for doc_id, text in rows
    ]
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(len(row["ids"]) // 4 for row in stored_rows[:-1]),
    ]


def test_reading_corrupt_store_raises_checksum_error(spark, out, tmp_path):
    write_token_store(documents(spark, [(1, "some words")]), out, end_id=70_000)
    stored_table = pq.read_table(out)
    (segment,) = stored_table.to_pylist()
    # Corrupt the first block by appending a byte.
    segment["blocks"][0] += b"\0"
    pq.write_table(
        pa.Table.from_pylist([segment], stored_table.schema),
        tmp_path / "damaged.parquet",
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(tmp_path / "damaged.parquet")).collect()


def test_handles_empty_input(spark, out):
    write_token_store(documents(spark, []), out, end_id=2)
    assert read_token_store(spark, out).collect() == []
