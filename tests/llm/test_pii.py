"""Test PII detection and masking. All addresses and numbers are synthetic."""

import random

import pytest

from newsieve.llm.pii import find_personal_data, mask_personal_data, find_spans
from tests.llm import by_hand
from tests.llm.corpora import documents, sort_rows, with_conflicting_columns


def find_pii(text):
    return [(span.kind, text[span.start : span.end]) for span in find_spans(text)]


def test_base_spans_match_reference_patterns_regardless_of_context(spark):
    rng = random.Random(1)
    fragments = "a@b.c 1.2 .255 .256 .007 +4 ( ) 4111111111111111 0000 12345 order version npm".split()
    fragments += [*" -._@+😀é٣\n", " ", "call ", "555-010-0199"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(4000)]
    kinds = set()
    for row in find_personal_data(documents(spark, rows)).collect():
        spans = [
            span[:3]
            for span in row.spans
            if span.kind in ("email", "ip", "card", "phone")
        ]
        assert spans == by_hand.find_base_spans(row.text)
        kinds.update(span.kind for span in row.spans)
    assert len(kinds) > 4


@pytest.mark.parametrize(
    "text, spans",
    [
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("4111 1111 1111 1112 or 7 4111111111111111", []),
        (
            "to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("DE89370400440532013000.", [("iban", "DE89370400440532013000")]),
        ("iban GB82 WEST 1234 5698 7654 33", []),
        ("SSN: 219-09-9999", [("ssn", "219-09-9999")]),
        ("219-09-9999, and far, far further on in this line ssn 000-12-3456", []),
        ("Call (202) 555-0143.", [("local_phone", "(202) 555-0143")]),
        ("we sold 202 555 0143 units", []),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("from 2001:db8::8a2e:370:7334: hi", [("ipv6", "2001:db8::8a2e:370:7334")]),
        ("at 2024:10:12 use std::cout", []),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
    ],
)
def test_matches_are_filtered_by_validators_and_context(text, spans):
    assert find_pii(text) == spans


def test_only_whole_words_in_context_window_affect_score():
    texts = ["version 1.2.3.4", "1.2.3.4", "1.2.3.4 is my IP", f"ship{' ' * 38}1.2.3.4"]
    assert [find_spans(text)[0].score for text in texts] == [0.5, 0.7, 0.95, 0.7]
    assert find_spans(texts[0], min_score=0.6) == []


def test_long_near_matches_avoid_catastrophic_backtracking():
    for unit in ("a", "1", "1 ", "a.", "+1", "@a", "A1"):
        assert find_pii(f"{unit * 200_000}; x@y.example") == [("email", "x@y.example")]


def test_masking_and_detection_handle_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.c!"),
        *[(3, "+4111 1111 1117 and 1.2.3.4")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sort_rows(masked.select("doc_id", "text").collect()) == [
        (1, None),
        (2, ""),
        *[(3, "[PHONE] and [IP]")] * 2,
        (None, "😀 [EMAIL]!"),
    ]
    span_counts = find_personal_data(docs).selectExpr("doc_id", "size(spans)").collect()
    assert sort_rows(span_counts) == [(1, 0), (2, 0), (3, 3), (3, 3), (None, 1)]
    for operator in (find_personal_data, mask_personal_data):
        assert operator(documents(spark, [])).collect() == []
