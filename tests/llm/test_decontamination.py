import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm import decontamination
from offblock.llm.decontamination import (
    RetrievalConfig,
    lcs_length,
    drop_contaminated,
    find_contamination,
)
from offblock.llm.jobs import benchmark_contamination
from offblock.llm.svd import randomized_svd
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    table,
    add_conflicting_columns,
)


def benchmark(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string())
    )


def collect_matched_pairs(df):
    return {
        (row.doc_id, match.item_id) for row in df.collect() for match in row.matches
    }


def perturb_text(text, interval):
    """Replace one word in every `interval`, uppercase the rest and join them with commas."""
    return ", ".join(
        f"new{i}" if i % interval == 0 else word.upper()
        for i, word in enumerate(text.split())
    )


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 5)))
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, words):
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [0]
        for i, word in enumerate(words):
            row.append(
                prev_row[i] + 1
                if word == pattern_word
                else max(row[-1], prev_row[i + 1])
            )
    assert lcs_length(pattern, words) == row[-1]


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 5)) @ rng.normal(size=(5, 300)) + 0.01 * rng.normal(
        size=(600, 300)
    )
    schema = {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    matrix_df = table(
        spark, [(list(range(300)), row) for row in matrix.tolist()], **schema
    ).repartition(3)
    singular_values, singular_vectors = randomized_svd(matrix_df, width=300, rank=5)
    exact = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(singular_values, exact.S[:5], rtol=1e-3)
    assert np.allclose(np.abs(exact.Vh[:5] @ singular_vectors), np.eye(5), atol=1e-2)


@pytest.mark.parametrize(
    "settings",
    [RetrievalConfig(), RetrievalConfig(fit_passages=None, block_bytes=100_000)],
)
def test_detects_perturbed_items_when_item_count_exceeds_dimensions(spark, settings):
    rng = random.Random(0)
    items = [generate_text(seed, rng.randint(15, 70)) for seed in range(400)]
    texts = [
        f"{generate_text(2000 + n, n % 99)} {perturb_text(items[n], 5)} {generate_text(1000 + n, 60)}"
        for n in range(200)
    ]
    texts += [generate_text(5000 + n, 400) for n in range(200)]
    benchmark_df = benchmark(spark, [(n, item, None) for n, item in enumerate(items)])
    pairs = collect_matched_pairs(
        find_contamination(
            documents(spark, list(enumerate(texts))), benchmark_df, settings
        )
    )
    assert pairs <= {(n, n) for n in range(200)} and len(pairs) >= 0.97 * 200


def test_partial_question_match_requires_answer(spark):
    question = " ".join(f"term{number}" for number in range(30))
    partial_question = " ".join(question.split()[:16])
    rows = [
        (1, f"{partial_question} so it is Forty-Two"),
        (2, f"{partial_question} so it is forty-one"),
        (3, "forty two"),
    ]
    rows += [(n, generate_text(n, 200)) for n in range(4, 40)]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(7, question, "forty two")])
    )
    assert collect_matched_pairs(matches_df) == {(1, 7)}


def test_detects_short_item_with_high_document_frequency(spark):
    item = generate_text(0, 10, "south")
    rows = [
        (n, f"{generate_text(n, 20, 'east')} {item if n % 3 == 0 else ''}")
        for n in range(3000)
    ]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(7, item, None)])
    )
    assert collect_matched_pairs(matches_df) == {(n, 7) for n in range(0, 3000, 3)}


def test_handles_edge_case_rows_and_item_at_end_of_long_text(spark):
    item = generate_text(77, 25, "south")
    items = [
        (1, item, ""),
        (1, item, ""),
        (2, None, "x"),
        (3, "?!", None),
        (None, "aa bb cc dd ee", None),
    ]
    contaminated_rows = [
        (60, f"{generate_text(3, 50_000, 'east')} {item}"),
        (61, item),
        (61, item),
        (None, "Aa, bb, cc, dd, ee."),
    ]
    clean_df = drop_contaminated(
        documents(spark, make_edge_case_rows() + contaminated_rows),
        benchmark(spark, items),
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        make_edge_case_rows()
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "some words")]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "some words", None)])
        ).collect()
        == []
    )


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    def extract_trigrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(words, words[1:], words[2:]))

    item_trigrams = [
        extract_trigrams(text)
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    doc_trigrams = [extract_trigrams(doc["text"]) for doc in sample_documents]
    overlaps = [
        max(len(item & doc) / len(item) for item in item_trigrams)
        for doc in doc_trigrams
    ]
    flags = [
        row.contaminated
        for row in sorted(benchmark_contamination(spark, sample_dir).collect())
    ]
    assert any(flags) and flags == [overlap >= 0.5 for overlap in overlaps]


def test_full_rank_svd_is_exact_for_ragged_rows_with_duplicate_columns(spark):
    rng = np.random.default_rng(1)
    ragged_rows = [
        (rng.integers(0, 12, n % 45).tolist(), rng.normal(size=n % 45).tolist())
        for n in range(900)
    ]
    matrix = np.array(
        [
            np.bincount(np.array(columns, int), values, 14)
            for columns, values in ragged_rows
        ]
    )
    matrix_df = table(
        spark, ragged_rows, columns=pa.list_(pa.int32()), values=pa.list_(pa.float32())
    )
    assert np.allclose(
        randomized_svd(matrix_df, width=14, rank=12)[0],
        np.linalg.svd(matrix).S[:12],
        rtol=1e-4,
    )


def test_fits_svd_on_all_passages_of_large_corpus(spark, monkeypatch):
    svd_results = []

    def svd_spy(*args, **kwargs):
        svd_results.append(randomized_svd(*args, **kwargs))
        return svd_results[-1]

    monkeypatch.setattr(decontamination, "randomized_svd", svd_spy)
    words = [f"term{n}" for n in range(20)]
    num_docs = 120_000
    docs_df = documents(
        spark, list(enumerate(words + ["filler"] * (num_docs - len(words))))
    )
    find_contamination(docs_df, benchmark(spark, [(1, " ".join(words), None)]))
    # The item contributes one SVD component. The rest appear only if the fit includes every one-word document.
    ((singular_values, _),) = svd_results
    assert np.allclose(
        singular_values[1 : len(words)] ** 2, 1 / (num_docs + 1), rtol=0.1
    )


def test_setting_fit_passages_warns_and_still_fits_on_all_documents(
    spark, monkeypatch, recwarn
):
    fitted_texts = []

    def svd_spy(df, *args, **kwargs):
        fitted_texts.extend(row.text for row in df.collect())
        return randomized_svd(df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "randomized_svd", svd_spy)
    item = generate_text(0, 20, "south")
    texts = [item, *(generate_text(n % 150, 40) for n in range(200))]
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = benchmark(spark, [(7, item, None)])
    matches_df = find_contamination(
        docs_df, benchmark_df, RetrievalConfig(fit_passages=20)
    )
    assert sorted(fitted_texts) == sorted([item, *texts])
    assert collect_matched_pairs(matches_df) == {(0, 7)}
    assert any("fit_passages" in str(warning.message) for warning in recwarn)
