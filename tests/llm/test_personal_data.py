"""Test PII detection and redaction. All addresses, numbers and names are synthetic."""

import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cindergrid.llm.identifiers import find_identifiers, replace_spans
from cindergrid.llm.personal_data import (
    RedactionPolicy,
    sanitise,
    compute_term_disclosures,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_extra_columns,
    generate_text,
)

EMAIL = "kim@example.com"
MENTION_ROWS = [
    (n, f"{word} the Zoologist of Quuxville {EMAIL}")
    for n, word in enumerate(("ask", "call", "see"))
]
DUPLICATE_ROWS = [(10 + n, "chance meeting 10.0.0.1") for n in range(4)]
CLEAN_ROWS = [(20 + n, f"the zoo of {generate_text(n, 5)}") for n in range(45)]


def extract_identifiers(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in find_identifiers(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a@b.c_d@e.f x@y", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("1.2.3.0255 256.1.1.1.1", [("ip", "1.2.3.0255")]),
        (
            "4111-1111 1111-1111, 4111111111111112, 4111111111111111 1",
            [("card", "4111-1111 1111-1111")],
        ),
        (
            "+1 (555) 010-0000. +12345678 +1234567890123456",
            [("phone", "+1 (555) 010-0000")],
        ),
        ("9" * 200_000 + ".1.1.1 " + "a" * 200_000 + " @", []),
    ],
    ids=["email", "ip", "card", "phone", "long_runs"],
)
def test_validates_identifiers_without_backtracking(text, expected):
    assert extract_identifiers(text) == expected


@given(
    st.lists(
        st.sampled_from(["a", "_", "@", "b.c", ".", "1", "1.2.", "300", " "]),
        max_size=30,
    ).map("".join)
)
def test_linear_time_patterns_match_naive_regexes(text):
    emails = [
        m[0]
        for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ]
    ip_addresses = [
        m[0]
        for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
        if max(map(int, m[0].split("."))) <= 255
    ]
    assert [
        value for kind, value in extract_identifiers(text) if kind in ("email", "ip")
    ] == emails + ip_addresses


def test_overlapping_spans_are_replaced_together():
    text = "to a@10.0.0.1 now"
    assert replace_spans(text, find_identifiers(text)) == "to [EMAIL] now"


def reference_disclosures(
    rows: list[tuple], smoothing: float
) -> dict[tuple[str, str], float]:
    words_per_doc = [re.findall("[a-z]+", text.lower()) for _, text in rows]
    term_sets = [
        {form for word in words for form in (word, f"{word[:3]}*")}
        for words in words_per_doc
    ]
    expected = {}
    for kind, value in (("email", EMAIL), ("ip", "10.0.0.1")):
        entity_term_sets = [
            terms for terms, (_, text) in zip(term_sets, rows) if value in text
        ]
        prior = len(entity_term_sets) / len(rows)
        for term in set().union(*entity_term_sets):
            n_joint, n_term = (
                sum(term in terms for terms in group)
                for group in (entity_term_sets, term_sets)
            )
            posterior = (n_joint + smoothing * prior) / (n_term + smoothing)
            expected[f"{kind}:{value}", term] = math.log(posterior / prior) / -math.log(
                prior
            )
    return expected


def test_disclosure_is_pmi_normalized_by_information_content(spark):
    rows = MENTION_ROWS + DUPLICATE_ROWS + CLEAN_ROWS
    unsmoothed, smoothed = (
        {
            (row.entity, row.term): row.disclosure
            for row in compute_term_disclosures(
                make_documents(spark, rows), policy
            ).collect()
        }
        for policy in (RedactionPolicy(smoothing=0), RedactionPolicy())
    )
    common_term_disclosure = math.log((3 / 52) / (3 / 52 * 48 / 52)) / -math.log(3 / 52)
    expected = dict.fromkeys(("zoologist", "quuxville", "quu*"), 1) | dict.fromkeys(
        ("the", "the*", "of", "of*", "zoo*"), common_term_disclosure
    )
    assert {
        term: unsmoothed[f"email:{EMAIL}", term] for term in expected
    } == pytest.approx(expected)
    assert unsmoothed == pytest.approx(reference_disclosures(rows, 0))
    assert smoothed == pytest.approx(reference_disclosures(rows, 0.5))


def test_masks_unique_word_anywhere_in_document_with_unique_identifier(spark):
    filler = "the zoo of " * 20
    rows = [
        (1, f"Quuxley of {EMAIL}"),
        (2, f"Zoonberg {filler}lee@example.com 10.0.0.2"),
        (3, "Vexworth of the zoo"),
    ]
    clean_rows = [(20 + n, f"the zoo of {generate_text(n, 5)}") for n in range(100)]
    texts = {
        row.doc_id: row.text
        for row in sanitise(make_documents(spark, rows + clean_rows)).collect()
    }
    assert [texts[n] for n in (1, 2, 3)] == [
        "[REDACTED] of [EMAIL]",
        f"zoo* {filler}[EMAIL] [IP]",
        rows[2][1],
    ]


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_quasi_identifiers_are_generalized_or_redacted(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    docs = make_documents(
        spark,
        [
            *MENTION_ROWS,
            *DUPLICATE_ROWS,
            *CLEAN_ROWS,
            *EDGE_CASE_ROWS,
            (99, "by ADA Stone, not Ada Stones"),
        ],
    )
    result = sanitise(docs, RedactionPolicy(names=["Ada Stone"]))
    rows = result.collect()
    redacted_by_id = {row.doc_id: row for row in rows if row.pii_spans}
    assert redacted_by_id[0].text == "ask the zoo* of [REDACTED] [EMAIL]"
    assert [span[:3] for span in redacted_by_id[0].pii_spans] == [
        ("email", 31, 46),
        ("term", 8, 17),
        ("term", 21, 30),
    ]
    # The words in these two documents occur only together with their entity.
    assert redacted_by_id[10].text == "[REDACTED] [REDACTED] [IP]"
    assert (
        redacted_by_id[99].text == "[REDACTED] [NAME], [REDACTED] [REDACTED] [REDACTED]"
    )
    assert [
        span[:3] for span in redacted_by_id[99].pii_spans if span.kind != "term"
    ] == [("name", 3, 12)]
    unchanged_rows = [(row.doc_id, row.text) for row in rows if not row.pii_spans]
    assert sorted(unchanged_rows, key=str) == sorted(
        (row[:2] for row in CLEAN_ROWS + EDGE_CASE_ROWS), key=str
    )
    assert preserves_extra_columns(result)
