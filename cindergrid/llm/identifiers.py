"""Linear-time PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A code point range ``[start, end)`` in a string, and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ipv4_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = extract_digits(found)
    luhn_values = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_values) % 10 == 0
    )


# Regex and validator for each identifier type. The email pattern also consumes local parts without a domain, and an
# IP match never starts inside a number. Neither affects the results, but both avoid rescanning long character runs.
DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}
IDENTIFIER_TYPES = tuple(DETECTORS)


def find_identifiers(text: str) -> list[Span]:
    """Return each type's leftmost non-overlapping matches that pass validation, ordered by type and start offset."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (pattern, is_valid) in DETECTORS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def replace_spans(text: str, spans: list[Span]) -> str:
    """Replace each span in the text. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
