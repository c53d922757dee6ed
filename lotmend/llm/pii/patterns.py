"""Regex-based detection of PII in standard formats.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without a retry. Every search runs in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid pattern matches, ordered by kind and then by start offset."""
    return [
        *_find_email_spans(text),
        *_find_validated_spans(
            "ip",
            _IP_PATTERN,
            text,
            lambda value: all(map(fits_a_byte, value.split("."))),
        ),
        *_find_validated_spans("card", _CARD_PATTERN, text, _is_valid_card_number),
        *_find_validated_spans(
            "phone",
            _PHONE_PATTERN,
            text,
            lambda value: 9 <= len(_extract_digits(value)) <= 15,
        ),
    ]


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum, which is a multiple of 10 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def fits_a_byte(digits: str) -> bool:
    """Return whether the number is at most 255, ignoring any leading zeros."""
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _find_validated_spans(
    kind: str, pattern: re.Pattern, text: str, is_valid: Callable[[str], bool]
) -> Iterator[Span]:
    return (
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by matching each domain, then scanning back from ``@`` for the local part."""
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)
