"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm.jobs import personal_data_spans
from offblock.llm.pii import BootstrapConfig, find_pii, redact_pii
from offblock.llm.pii_rules import find_rule_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- ()_é🙂09",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0007.",
    "4111 1111",
    "4111111111111111",
    "+1 (202) 555",
]

# Phone numbers seed the "call me" context pattern. It matches the staff IDs, which in turn seed "badge no".
STAFF_IDS = [f"ST-{number}" for number in range(90210, 90218)]
PHONE_TEXT_CHAIN = [f"Please call me +1 202 555 01{number:02}" for number in range(90)]
PHONE_TEXT_CHAIN += [f"So call me {staff_id}" for staff_id in STAFF_IDS] + [
    f"Their badge no {staff_id}" for staff_id in STAFF_IDS
]
PHONE_TEXT_CHAIN += [
    "Their badge no Z/778899",
    "We ship part 55-1234-X today",
    "Again: Z/778899.",
    "Do call me later, at 10",
]


def find_reference_spans(text):
    spans = []
    for priority, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            is_valid = {
                "email": True,
                "ip": all(
                    int(octet) <= 255 for octet in re.findall("[0-9]+", match[0])
                ),
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            spans += [(match.start(), priority, kind, match.end())] * is_valid[kind]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def learned(rows):
    return sorted(
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "learned"
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_rules_match_reference_regexes(text):
    assert find_rule_spans(text) == find_reference_spans(text)


def test_rules_run_in_linear_time_on_long_repetitive_input():
    start_time = time.process_time()
    assert [
        find_rule_spans(fragment * 200_000) for fragment in ("a", "1", "1 ", "a@")
    ] == [[]] * 4
    assert find_rule_spans("0" * 200_000 + ".1.1.1") == [("ip", 0, 200_006)]
    assert time.process_time() - start_time < 10


def test_learned_instances_seed_next_iteration(any_scale):
    docs_df = documents(any_scale, list(enumerate(PHONE_TEXT_CHAIN)))
    assert learned(find_pii(docs_df).collect()) == sorted(
        STAFF_IDS * 2 + ["Z/778899"] * 2
    )


def test_learns_single_word_pattern_across_varying_contexts(spark):
    emails = [f"user{number}@example.org" for number in range(9)] + ["kim@intranet"]
    texts = [
        f"{generate_text(number, 20)} Contact {email} {generate_text(-number, 5, 'south')}"
        for number, email in enumerate(emails)
    ]
    pii_df = find_pii(
        documents(spark, list(enumerate(texts))), settings=BootstrapConfig(iterations=1)
    )
    assert learned(pii_df.collect()) == ["kim@intranet"]


def test_learns_patterns_from_custom_seeds_but_not_from_duplicates(spark):
    texts = [f"my passport P{number}" for number in range(1234560, 1234567)]
    texts += ["write to a@example.org"] * 50 + ["write to box-123456"]
    seeds_df = table(
        spark,
        [(f"p{number}",) for number in range(1234560, 1234566)] + [(None,)],
        instance=pa.string(),
    )
    pii_df = find_pii(
        documents(spark, list(enumerate(texts))),
        seeds_df,
        BootstrapConfig(iterations=1),
    )
    assert learned(pii_df.collect()) == [
        f"P{number}" for number in range(1234560, 1234567)
    ]


def test_redaction_changes_only_pii_spans(spark):
    redactions = {
        "é🙂 a.b@example.org, 10.0.0.1 or 300.1.1.1": "é🙂 [EMAIL], [IP] or 300.1.1.1",
        "4111 1111 1111 1111 and 4111111111111111@example.org": "[CARD] and [EMAIL]",
        "+1 (202) 555-0100 " * 5000: "[PHONE] " * 5000,
    }
    rows = make_edge_case_rows() + [
        (doc_id, text) for text in redactions for doc_id in (70, 70, None)
    ]
    redacted_df = redact_pii(documents(spark, rows).selectExpr("*", "1 AS spans"))
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "spans"]
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    assert sort_rows(row[:2] for row in redacted_df.collect()) == sort_rows(expected)


def test_job_preserves_all_rule_based_spans(spark, sample_dir, sample_documents):
    for row, doc in zip(
        sorted(personal_data_spans(spark, sample_dir).collect()),
        sample_documents,
        strict=True,
    ):
        spans = find_reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ] == serialized_spans


def test_handles_empty_input(spark):
    assert find_pii(documents(spark, [])).collect() == []
