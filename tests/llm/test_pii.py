import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.llm import jobs
from lotlens.llm.pii import find_personal_data, scan
from tests.llm.plain import collect_by_key, sha256, with_conflicting_columns

# All addresses and numbers in this file are made up for the tests.
PII_TYPES = ("email", "ip", "card", "phone")
FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "007",
    "300",
    "1.2",
    "4111 1111 ",
    "1111",
    "test",
]


def find_baseline_spans(text):
    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def passes_luhn(value):
        return (
            sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4)
                for n, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_TYPES, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_linear_time_patterns_match_baseline(text):
    assert [
        span[:3] for span in scan(text) if span.kind in PII_TYPES and span.score >= 0.5
    ] == find_baseline_spans(text)


def test_job_matches_brute_force(spark, small, sample_texts):
    actual = collect_by_key(
        jobs.personal_data(spark, small),
        *(f"n_{kind}" for kind in PII_TYPES),
        "base_sha256",
        "spans",
    )
    for doc_id, text in sample_texts.items():
        spans = find_baseline_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert actual[doc_id][:5] == (
            *(sum(span[0] == kind for span in spans) for kind in PII_TYPES),
            sha256(serialized),
        )
        assert actual[doc_id][5].startswith(serialized)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111", [("card", 0.8)]),
        ("Visa: 4111-1111-1111-1111", [("card", 1.0)]),
        ("serial 4111111111111111", [("card", 0.6)]),
        ("card 4111111111111112", []),
        ("GB82 WEST 1234 5698 7654 32 ASAP", [("iban", 0.85)]),
        ("BE68 5390 0754 7034 BIC", [("iban", 0.85)]),
        ("GB83WEST12345698765432", []),
        ("12345678Z but not 12345678A", [("dni", 0.6)]),
        ("at 12:30:45 from 2001:db8::1", [("ipv6", 0.6)]),
        ("219-09-9999", [("ssn", 0.4)]),
        ("SSN 219-09-9999 and 666-09-9999", [("ssn", 0.65)]),
        ("amex 378282246310005", [("short_card", 0.65)]),
        ("call (202) 555-0143", [("local_phone", 0.6)]),
        ("call +1 (202) 555-0143", [("phone", 0.95)]),
    ],
)
def test_validates_checksums_and_adjusts_scores_by_context(text, expected):
    assert [(span.kind, span.score) for span in scan(text)] == expected


def test_redacts_edge_case_rows(documents):
    long_prefix = "a" * 300_000 + " " + "7" * 300_000 + ".1.1.1 "
    texts = [
        None,
        "",
        "🍐 kim@example.org, 219-09-9999",
        "+10.200.100.200",
        long_prefix + "0255.0.0.1 x@y.z",
    ]
    docs = with_conflicting_columns(
        documents([(None, text, None) for text in texts]), "spans", "redacted"
    )
    rows = find_personal_data(docs).collect()
    assert [row.redacted for row in rows] == [
        "",
        "",
        "🍐 [EMAIL], 219-09-9999",
        "[PHONE]",
        long_prefix + "[IP] [EMAIL]",
    ]
    assert rows[2].spans == [("email", 2, 17, 0.9)]
    assert [span.kind for span in rows[3].spans] == ["ip", "phone"]


def test_handles_empty_input(documents):
    assert find_personal_data(documents([])).collect() == []
