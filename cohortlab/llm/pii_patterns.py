"""Strict patterns and validators for high-precision PII detection: emails, IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "[A-Za-z0-9._%+-]"
EMAIL = re.compile(rf"{LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
# The lookbehinds stop the search from retrying at every position in a long run of characters.
EMAIL_AT_BOUNDARY = re.compile(rf"(?<!{LOCAL_PART}){EMAIL.pattern}")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    confidence: float = 1.0
    learned: bool = False


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(text))]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10
        == 0
    )


def is_ip_address(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def has_phone_length(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[re.Match]:
    offset = 0 if "@" in text else len(text)
    while match := EMAIL.match(text, offset) or EMAIL_AT_BOUNDARY.search(text, offset):
        yield match
        offset = match.end()


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping any that fail validation. Runs in linear time."""
    spans = [Span("email", *match.span()) for match in _find_emails(text)]
    rules = (
        ("ip", IP, is_ip_address),
        ("card", CARD, passes_luhn),
        ("phone", PHONE, has_phone_length),
    )
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
