"""Linear-time detectors for unobfuscated PII identifiers.

For each type, matches are leftmost and non-overlapping. A match that fails validation is discarded
entirely.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from stormledger.workspace import register_pickle_by_value

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

register_pickle_by_value(__name__)


class Span(NamedTuple):
    """A detected identifier's type and code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    """Find each domain, then scan backward for the local part.

    A forward search would be quadratic in the word length.
    """
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        at_pos = domain.start()
        start = min_start + len(text[min_start:at_pos].rstrip(_LOCAL_PART_CHARACTERS))
        min_start = domain.end() if start < at_pos else at_pos
        if start < at_pos:
            yield Span("email", start, domain.end())


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and a valid Luhn checksum."""
    if not 14 <= len(number := _NOT_DIGIT.sub("", match)) <= 19:
        return False
    digits = [int(digit) for digit in reversed(number)]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", match)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield spans of emails, IPv4 addresses, card and international phone numbers, by type."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in _NUMERIC_DETECTORS:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
