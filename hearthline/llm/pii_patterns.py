"""Regex-based detection of fixed-format PII: email addresses, IP addresses, card numbers and phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped, and its characters
are not rescanned. Every search runs in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_START_OF_RUN = re.compile(f"(?<!{_MAILBOX}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A labeled text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid regex matches in ``text``, sorted by kind, then position."""
    spans = (
        [Span("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if any(digit in text for digit in "0123456789"):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[re.Match[str]]:
    """Yield email matches that begin at the start of a run of local-part characters or right after the last match."""
    pos = 0
    while match := _EMAIL.match(text, pos) or _EMAIL_AT_START_OF_RUN.search(text, pos):
        yield match
        pos = match.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15
