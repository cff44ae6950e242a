"""PII detection for direct identifiers: email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, left to right and without overlaps. A match that fails validation is discarded,
and its substrings are not retried. Runtime is linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match for this RE2 pattern, so texts that do not match can be skipped.
PII_PREFILTER_PATTERN = r"@[A-Za-z0-9-]+\.|[0-9](\.[0-9]+){3}|([0-9][ -]?){16}|\+[0-9]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Mention(NamedTuple):
    """An entity's span in code points (``end`` is exclusive) and its normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield the identifiers in ``text``, in ``PII_KINDS`` order and then by position."""
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Mention("ip", *match.span(), ".".join(octets))
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Mention("card", *match.span(), digits)
    for match in _PHONE.finditer(text):
        if 8 <= len(digits := _extract_digits(match[0])) <= 15:
            yield Mention("phone", *match.span(), digits)


def _find_emails(text: str) -> Iterator[Mention]:
    """Match each domain, then scan backwards for the local part. Trying every start position would be quadratic."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        at_index, end = domain.span()
        start = search_start + len(
            text[search_start:at_index].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < at_index:
            yield Mention("email", start, end, text[start:end].lower())
        search_start = end if start < at_index else at_index + 1


def _extract_digits(number: str) -> str:
    return "".join(filter(str.isdigit, number))


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
