import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm.batches import buffer_batches
from offblock.llm.bpe import decode, encode, encode_and_decode
from offblock.llm.jobs import bpe_round_trip
from offblock.llm.tokens import Encoder, load_tokenizer
from tests.event_log import stages_run
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    sort_rows,
    library_ids,
    library_tokenizer,
    generate_text,
    table,
)

FRAGMENTS = [*" \n\t\r,.'sé9日\x1c\x85\xa0  　🙂", "ab", "'ll", "  ", "<|endoftext|>"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_tokenizer())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none(),
        max_size=4,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoder, texts):
    assert encoder.encode_texts(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("block_words", [300, 2**22])
def test_edge_case_rows_round_trip_for_any_block_size(spark, block_words):
    triples = [f"x{a}{b}{c}" for a in FRAGMENTS for b in FRAGMENTS for c in FRAGMENTS]
    rows = [
        *make_edge_case_rows(),
        (50, "".join(triples)),
        *enumerate(triples[::7], start=100),
    ]
    expected = [(doc_id, library_ids(text), text or "") for doc_id, text in rows]
    assert sort_rows(
        decode(encode(documents(spark, rows), block_words=block_words)).collect()
    ) == sort_rows(expected)


def test_decodes_block_with_more_distinct_ids_than_batch_size(spark):
    ids = list(range(50257))
    (row,) = decode(
        table(spark, [(1, ids)], doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    ).collect()
    assert row.text == library_tokenizer().decode(ids, skip_special_tokens=False)


def test_handles_corpus_of_only_null_and_empty_texts(spark):
    assert sort_rows(
        encode_and_decode(documents(spark, [(1, None), (2, "")])).collect()
    ) == [(1, [], ""), (2, [], "")]


def test_decode_handles_invalid_and_special_token_ids(spark):
    partial_char_ids = library_ids("🙂")[:1]
    rows = [
        (1, None),
        (2, []),
        (3, [None, 64, 10**6, -1, 65]),
        (4, partial_char_ids + [64]),
        (5, [50256]),
    ]
    decoded = decode(
        table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    ).collect()
    expected = ["", "", "ab", library_tokenizer().decode(rows[3][1]), "<|endoftext|>"]
    assert [row.text for row in sorted(decoded)] == expected


def test_round_trip_job_matches_reference_tokenizer(
    spark, sample_dir, sample_documents
):
    encoded = [(doc, library_ids(doc["text"])) for doc in sample_documents]
    expected = [
        (doc["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(doc["text"]))
        for doc, ids in encoded
    ]
    assert sorted(map(tuple, bpe_round_trip(spark, sample_dir).collect())) == expected


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode(
            documents(spark, [(1, generate_text(1, 3))]),
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        )


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(documents(spark, []))).collect() == []


def test_shuffle_records_stay_bounded_with_more_partitions_and_smaller_batches(spark):
    rows = [(n, generate_text(n, 1500)) for n in range(32)]

    def count_shuffled_rows(num_partitions, batch_size):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        with stages_run(session) as stages:
            encoded = encode(documents(session, rows)).collect()
        assert sort_rows(encoded) == sort_rows(
            (n, library_ids(text)) for n, text in rows
        )
        return sum(stage.rows_shuffled for stage in stages)

    num_tasks = spark.sparkContext.defaultParallelism
    num_buckets = max(64, num_tasks)
    assert count_shuffled_rows(3 * num_buckets, 2) <= len(rows) + 2 * num_tasks * (
        num_buckets + 1
    )


@pytest.mark.parametrize("memory_bytes", [1, 2**20])
def test_buffering_preserves_batches_in_memory_or_spilled_to_disk(memory_bytes):
    batch = pa.record_batch({"text": ["a", None, "ccc"], "ids": [[1], [], [2, 3]]})
    batches = [batch, batch[:0], batch[1:]]
    assert list(buffer_batches(iter(batches), memory_bytes)) == batches


def test_arrow_udfs_consume_all_input_before_yielding(spark, monkeypatch):
    rows = [(n, generate_text(n, 200)) for n in range(16)]
    docs = documents(spark, rows)
    map_in_arrow = type(docs).mapInArrow

    def guarded_map(df, func, schema):
        def guarded_func(batches):
            input_exhausted = []

            def track_input():
                yield from batches
                input_exhausted.append(True)

            for batch in func(track_input()):
                if not input_exhausted:
                    raise RuntimeError("output before the end of the input")
                yield batch

        return map_in_arrow(df, guarded_func, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", guarded_map)
    for result in (encode_and_decode(docs, store_ids=True), decode(encode(docs))):
        assert sort_rows(result.collect()) == sort_rows(
            (n, library_ids(text), text) for n, text in rows
        )
