"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a binary trie self-join."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.hamming_trie import find_spanning_edges
from offblock.llm.tables import (
    with_evaluation_barrier,
    row_key,
    repartition_if_small,
    materialize,
)
from offblock.operators.graphs import connected_components
from offblock.operators.ranking import first_per_key
from offblock.operators.skew import Lookup

_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() only affects A to Z, and split() only splits on spaces and U+0009 to U+000D.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
    ).reshape(-1, 8)
    bit_counts = (
        np.unpackbits(hashes)
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams of length `shingle_words`, including duplicates, with ASCII letters lowercased.
    A text with fewer words forms a single shingle, and a null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    return simhash(text)


def _with_representatives(
    docs_df: DataFrame, shingle_words: int, max_distance: int, task_keys: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's representative (``leader``)."""
    fingerprints_df = repartition_if_small(docs_df).select(
        row_key().alias("key"), fingerprint("text", shingle_words).alias("node")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    # Exact duplicates share a fingerprint, so deduplicate by fingerprint before the self-join.
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    components_df = nodes_df.join(
        connected_components(find_spanning_edges(nodes_df, max_distance, task_keys)),
        "node",
    )
    min_key_lookup = Lookup(
        components_df.groupBy("component").agg(F.min("first").alias("linked_first")),
        ["component"],
    )
    min_keys_df = min_key_lookup.join(components_df, spread_by="node").select(
        "node", "linked_first"
    )
    representatives_df = nodes_df.join(min_keys_df, "node", "left").select(
        "node", F.coalesce("linked_first", "first").key.alias("leader")
    )
    return (
        Lookup(representatives_df, ["node"])
        .join(fingerprints_df, spread_by="key")
        .withColumnRenamed("node", "fingerprint")
    )


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    task_keys: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`; no link is
    missed. Null and blank texts have fingerprint 0 and are linked as usual. Duplicate rows are preserved. Rows
    with a null id are also linked, and a group with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input gives empty output. See `find_spanning_edges` for `task_keys`.
    """
    grouped_df = _with_representatives(docs_df, shingle_words, max_distance, task_keys)
    return grouped_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    task_keys: int = 50_000,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`: the one with the lowest id, with all columns.

    Null ids sort last. Ties are broken by a hash of the row's values.
    """
    representatives_df = (
        _with_representatives(docs_df, shingle_words, max_distance, task_keys)
        .filter("key = leader")
        .select("key")
    )
    # With the key as a plain column, the join and the deduplication share one shuffle of the texts.
    retained_df = with_evaluation_barrier(
        docs_df.select(row_key().alias("key"), F.struct("*").alias("row"))
    ).join(representatives_df, "key", "left_semi")
    return first_per_key(
        retained_df, ["key"], [F.xxhash64(F.col("row").cast("string"))]
    ).select("row.*")
