import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm.jobs import document_languages
from offblock.llm.language import (
    keep_known_languages,
    fit_language_model,
    compute_profiles,
    trigram_vectors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    SYLLABLES,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)


def make_labelled_df(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, lang=pa.string(), text=pa.string())
    )


def collect_predictions(spark, model, texts):
    rows = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", model.predict("text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(seed, 80, language))
        for language in SYLLABLES
        for seed in range(20)
    ]
    return fit_language_model(
        make_labelled_df(
            spark,
            [*rows, rows[0], (None, "unlabelled"), ("north", None), ("digits", "123")],
        )
    )


def test_profiles_match_weighted_sum_of_trigram_vectors():
    for text, profile in zip(
        EDGE_CASE_TEXTS, compute_profiles(pa.array(EDGE_CASE_TEXTS), 256)
    ):
        codes = [
            0,
            *(ord(char.lower()[0]) if char.isalpha() else 0 for char in text or ""),
            0,
        ]
        counts = Counter(
            a << 42 | b << 21 | c for a, b, c in zip(codes, codes[1:], codes[2:]) if b
        )
        expected = sum(
            count**0.5 * trigram_vectors(np.array([trigram]), 256)[0]
            for trigram, count in counts.items()
        )
        assert np.allclose(profile, expected, atol=1e-3)


def test_profiles_depend_on_character_order():
    forward, backward = compute_profiles(pa.array(["abcdef", "fedcba"]), 4096)
    assert abs(forward @ backward) < 0.1 * (forward @ forward)


def test_classifies_unseen_and_edge_case_texts(spark, model):
    assert model.languages == ("east", "north", "south")
    long_text = (
        generate_text(1, 2000, "north") + " " + generate_text(2, 100_000, "south")
    )
    texts = [
        generate_text(99, 4, "north"),
        generate_text(99, 4, "east").upper(),
        long_text,
        None,
        "",
        "12 + 3 = 15 🙂",
    ]
    predictions = collect_predictions(spark, model, texts)
    assert [language for language, _ in predictions] == [
        "north",
        "east",
        "south",
        "und",
        "und",
        "und",
    ]
    assert [0.2 < score <= 1 for _, score in predictions[:3]] + [
        score == 0 for _, score in predictions[3:]
    ] == [True] * 6


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, model):
    rows = [
        (1, generate_text(7, 3)),
        (1, generate_text(7, 3)),
        (None, generate_text(8, 50, "south")),
    ]
    rows += [(2, "αβγδ εζηθ ικλμ"), (3, None), (4, "!")]
    filtered_df = keep_known_languages(documents(spark, rows), model)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert collect_predictions(spark, tied_model, ["same"])[0][0] == "a"


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert collect_predictions(spark, empty_model, ["words"]) == [("und", 0.0)]
    assert (
        keep_known_languages(
            documents(spark, [(1, "words"), (2, "42")]), empty_model
        ).count()
        == 1
    )
    assert collect_predictions(spark, model, []) == []


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    pairs = list(
        zip(
            sorted(document_languages(spark, sample_dir).collect()),
            sample_documents,
            strict=True,
        )
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1)
        for row, doc in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        >= 0.98
    )
