"""Detect email addresses, IP addresses, card numbers and phone numbers in text, in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from lintel.llm.spans import Span

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains a match for this pattern.
IDENTIFIER_PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]+\.|[0-9]\.[0-9]+\.[0-9]|\+[0-9]|(?:[0-9][ -]?){14}"
)

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each identifier kind that pass its validation."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def normalize_identifier(kind: str, written: str) -> str:
    """Return the canonical form of an identifier: digits only for card and phone numbers, otherwise lowercase."""
    return _extract_digits(written) if kind in ("card", "phone") else written.lower()


def _find_emails(text: str) -> Iterator[Span]:
    # Scan backwards from each domain to avoid trying to match a local part at every character.
    search_pos = prev_end = 0
    while domain := _DOMAIN.search(text, search_pos):
        min_start = max(search_pos, prev_end)
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
            prev_end = domain.end()
        search_pos = domain.start() + 1


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _is_ip(written: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in written.split("."))


def _is_card(written: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(written))]
    luhn_sum = sum(digits[0::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(written: str) -> bool:
    return 10 <= len(_extract_digits(written)) <= 15
