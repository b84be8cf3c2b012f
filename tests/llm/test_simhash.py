import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from offblock.llm.hamming_trie import find_spanning_edges
from offblock.llm.jobs import simhash_components
from offblock.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    table,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - position
        for position, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(hashes)
    )


def signed(key):
    return key - (key >> 63 << 64)


def find_connected_components(keys, edges):
    """Map each key to the set of keys in its connected component."""
    components = {key: {key} for key in keys}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def brute_force_clusters(keys, max_distance):
    return find_connected_components(
        keys,
        (
            (a, b)
            for a in keys
            for b in keys
            if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def expected_rows(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = brute_force_clusters(set(fingerprints), 4)
    doc_ids = {key: [] for key in fingerprints}
    for (doc_id, _), key in zip(rows, fingerprints):
        doc_ids[key] += [doc_id] * (doc_id is not None)
    return [
        (row[0], key, min(sum(map(doc_ids.get, clusters[key]), []), default=None))
        for row, key in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "task_keys"), [(0, 1000), (4, 10_000), (4, 200), (9, 10_000)]
)
def test_trie_join_components_match_brute_force(spark, distance, task_keys):
    rng = random.Random(distance)

    def flip_bits(key, num_bits):
        return key ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    # Cover pairs at and just above the distance threshold, a dense cluster, and a sparse one whose keys share their first block.
    centres = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(400)),
        *(rng.getrandbits(51) for _ in range(300)),
    ]
    keys = {
        *centres,
        *(flip_bits(key, distance + rng.randint(0, 1)) for key in centres),
    }
    keys = set(
        map(
            signed,
            keys | {flip_bits(centres[2], rng.randint(1, 5)) for _ in range(450)},
        )
    )
    edges = find_spanning_edges(
        table(spark, [(key,) for key in keys], node=pa.int64()), distance, task_keys
    ).collect()
    assert find_connected_components(keys, edges) == brute_force_clusters(
        keys, distance
    )
    assert len(edges) < 10 * len(keys)


def test_finds_pairs_differing_at_block_boundaries(spark):
    rng = random.Random(0)
    boundary_bits = [0, 11, 12, 13, 24, 25, 26, 37, 38, 39, 50, 51, 52, 63]
    masks = [
        sum(1 << 63 - bit for bit in bits) for bits in combinations(boundary_bits, 4)
    ]
    pairs = {
        tuple(sorted([signed(key := rng.getrandbits(64)), signed(key ^ mask)]))
        for mask in masks
    }
    nodes_df = table(spark, [(key,) for pair in pairs for key in pair], node=pa.int64())
    assert set(map(tuple, find_spanning_edges(nodes_df, 4).collect())) == pairs


def test_handles_edge_case_rows_and_many_duplicates(any_scale):
    text = generate_text(5, 3000)
    rows = (
        make_edge_case_rows()
        + [(100 + n, text) for n in range(40)]
        + [(200 + n, f"{text} Tail{n}") for n in range(10)]
    )
    actual = near_duplicate_groups(documents(any_scale, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, signed(key), component_id)
        for doc_id, key, component_id in expected_rows(rows)
    )
    assert {row.component_id for row in actual if (row.doc_id or 0) >= 100} == {100}


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (None, text)]
    rows += [(3, other_text), (None, "alone"), (8, None), (9, "")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        [rows[1], (3, other_text), (None, "alone"), (8, None)]
    )


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    expected = expected_rows([(doc["doc_id"], doc["text"]) for doc in sample_documents])
    actual = simhash_components(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{key:016x}", component_id) for doc_id, key, component_id in expected
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
