"""Strict patterns for well-formed email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Matches are leftmost and non-overlapping. The patterns avoid rescanning long runs of letters or digits.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"
)
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for card numbers."""
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def find_base_spans(text: str) -> list[Span]:
    """Return valid matches, sorted by start offset and then kind. Matches that fail validation are not rescanned."""
    spans = []
    for kind, required_char, pattern, is_valid in _RULES:
        if required_char in text:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


# Each rule is (kind, required character, pattern, validator).
_RULES = (
    ("email", "@", _EMAIL_PATTERN, lambda value: "@" in value),
    ("ip", ".", _IPV4_PATTERN, _is_ip),
    ("card", "", _CARD_PATTERN, _is_card),
    ("phone", "+", _PHONE_PATTERN, lambda value: 9 <= len(extract_digits(value)) <= 15),
)
