"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic or published examples."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lorehouse.llm import queries
from lorehouse.llm.pii import MIN_SCORE, RECOGNIZERS, detect_pii
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_stored_rows

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    "1.2",
    "256",
    "007",
    "4111",
    "1111",
    "0000",
    " ",
    "-",
    "+",
    "+1 (555) ",
    " order ",
]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            int("0246813579"[digit]) if i % 2 else digit
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]


def find_recognizer_spans(text):
    return [
        span
        for recognizer in RECOGNIZERS
        if not recognizer.is_fallback
        for span in recognizer.spans(text)
    ]


@settings(deadline=None, max_examples=2_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8).map("".join))
def test_linear_time_search_matches_reference_regexes_in_any_context(text):
    actual = [
        span[:3]
        for span in find_recognizer_spans(text)
        if span.kind in REFERENCE_RULES and span.score >= MIN_SCORE
    ]
    assert actual == find_reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("4111 1111 1111 1111", [("card", 0.7)]),
        ("Visa: 4111-1111-1111-1111", [("card", 1.0)]),
        ("tracking 4111111111111111", [("card", 0.5)]),
        ("card 4111 1111 1111 1112", []),
        ("GB82 WEST 1234 5698 7654 32 and DE89370400440532013000", [("iban", 0.8)] * 2),
        ("IBAN GB83WEST12345698765432", []),
        ("078-05-1120", [("ssn", 0.4)]),
        ("SSN 078-05-1120, not 000-05-1120", [("ssn", 0.7)]),
        ("call (212) 555-0199", [("local_phone", 0.7)]),
        ("call +1 (212) 555-0199", [("phone", 1.0)]),
        ("a@b.c_d@e.f", [("email", 0.8)] * 2),
        ("host [2001:db8::8a2e:370:7334]:443", [("ipv6", 1.0)]),
        ("2001:0db8:0:0:0:0:0:1.", [("ipv6", 0.7)]),
        ("at 12:30:45, values[1::2], Face::add or 00:1a:2b:3c:4d:5e", []),
    ],
)
def test_validates_checksums_and_scores_by_context(text, expected):
    assert [(span.kind, span.score) for span in find_recognizer_spans(text)] == expected


def test_spans_use_code_point_offsets_and_redaction_merges_overlaps(spark):
    docs_df = make_documents_df(
        spark,
        ["🌙 10.0.0.1@example.org, 078-05-1120 or +4111 1111 1117."] * 2,
        [None, None],
    )
    spans = [
        ("email", 2, 22, 0.8),
        ("ip", 2, 10, 0.7),
        ("phone", 39, 54, 0.7),
        ("card", 40, 54, 0.7),
    ]
    assert (
        collect_sorted_rows(detect_pii(docs_df))
        == [(None, spans, "🌙 [EMAIL], 078-05-1120 or [PHONE].")] * 2
    )


def test_redacts_numbers_adjacent_to_other_digits_without_duplicate_spans(spark):
    cases = [
        ("4111 1111 1111 1111 12/25", ["grouped_card"], "[GROUPED_CARD] 12/25"),
        ("no. 7 378282246310005 1234", ["grouped_card"], "no. 7 [GROUPED_CARD] 1234"),
        (
            "4111-1111-1111-1111 3782 822463 10005",
            ["grouped_card"] * 2,
            "[GROUPED_CARD] [GROUPED_CARD]",
        ),
        (
            "+1 (212) 555-0199 192.0.2.10",
            ["grouped_phone", "ip"],
            "[GROUPED_PHONE] [IP]",
        ),
        (
            "+44 20 7946 0958 or 4111 1111 1111 1111",
            ["phone", "card"],
            "[PHONE] or [CARD]",
        ),
        ("4111 1111 1111 1112 12/25", [], "4111 1111 1111 1112 12/25"),
    ]
    result_df = detect_pii(make_documents_df(spark, [text for text, *_ in cases]))
    expected = [
        (doc_id, kinds, redacted) for doc_id, (_, kinds, redacted) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(result_df.select("doc_id", "spans.kind", "redacted"))
        == expected
    )


def test_detects_no_pii_in_edge_cases_or_long_character_runs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 500_000 + " @",
        "1" * 500_000 + ".2.3.4",
        "9" * 500_000 + " .5",
        "+1" + "." * 500_000,
    ]
    expected = [(doc_id, [], text or "") for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(detect_pii(make_documents_df(spark, texts))) == expected
    assert detect_pii(make_documents_df(spark, [])).collect() == []


def test_sample_matches_reference_spans(spark, sample_dir):
    actual = queries.personal_data(spark, sample_dir).collect()
    for row, doc in zip(
        sorted(actual), read_stored_rows(sample_dir, "documents"), strict=True
    ):
        spans = sorted(find_reference_spans(doc["text"]), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
