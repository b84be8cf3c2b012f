import heapq
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offblock.llm.jobs import balanced_shards
from offblock.llm.sharding import assign_shards, allocate_groups, write_shards
from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_rows, documents


def assign_shards_sequentially(sizes, num_shards):
    """Assign each group to the least-loaded shard and return the shard IDs. Expects sizes in descending order."""
    heap = [(0, shard) for shard in range(num_shards)]
    return [
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))[1] for size in sizes
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_by_text(docs_df, num_shards):
    return assign_shards(
        docs_df,
        num_shards,
        group=F.col("text"),
        size=F.length("text"),
        order=F.col("doc_id"),
    )


@given(
    st.dictionaries(st.integers(1, 12) | st.integers(1, 900), st.integers(1, 60)),
    st.integers(1, 9),
)
def test_batched_allocation_matches_sequential_assignment(counts, num_shards):
    histogram = sorted(counts.items(), reverse=True)
    shard_ids = iter(
        assign_shards_sequentially(
            [size for size, count in histogram for _ in range(count)], num_shards
        )
    )
    assert list(allocate_groups(histogram, num_shards)) == [
        Counter(next(shard_ids) for _ in range(count)) for _, count in histogram
    ]


def test_allocation_scales_to_a_trillion_groups_with_skewed_sizes():
    assert list(allocate_groups([(10**11, 1), (1, 10**12)], 2)) == [
        {0: 1},
        {0: 45 * 10**10, 1: 55 * 10**10},
    ]


def test_matches_sequential_assignment_with_edge_case_rows_and_hot_key(any_scale):
    rows = (
        make_edge_case_rows()
        + [(100 + n, "copy") for n in range(90)]
        + [(200 + n, f"{n:05}") for n in range(150)]
    )
    sizes = Counter()
    for _, text in rows:
        sizes[text] += max(len(text or ""), 1)
    sizes_desc = sorted(sizes.values(), reverse=True)

    sharded_df = shard_by_text(
        documents(any_scale, rows).withColumn("shard", F.lit("old")), 5
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    actual = sharded_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assignments = {(row.text, row.shard) for row in actual}
    assert Counter((sizes[text], shard) for text, shard in assignments) == Counter(
        zip(sizes_desc, assign_shards_sequentially(sizes_desc, 5))
    )
    assert_contiguous_slots(actual)


def test_job_balances_bytes_and_colocates_duplicates(
    spark, sample_dir, sample_documents, out
):
    sharded_df = balanced_shards(spark, sample_dir)
    actual = sorted(sharded_df.collect())
    shard_sizes = Counter()
    text_to_shard = {}
    for row, doc in zip(actual, sample_documents, strict=True):
        text = doc["text"].encode()
        assert (row.doc_id, row.size, row.text_crc32) == (
            doc["doc_id"],
            len(text) + 1,
            zlib.crc32(text),
        )
        assert text_to_shard.setdefault(text, row.shard) == row.shard
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())
    assert_contiguous_slots(actual)

    write_shards(sharded_df, out)
    files = sorted(Path(out, "shard=3").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(sum(row.shard == 3 for row in actual)))


def test_handles_empty_input(spark):
    assert shard_by_text(documents(spark, []), 3).collect() == []
