"""Detectors for fixed-format PII. Each runs in time linear in the text length, for any input."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

Span = tuple[int, int]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors a match to the start of a digit run, which avoids rescanning from every later digit.
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_GROUPED_DIGITS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")

# The digit sum of each doubled digit, for the Luhn check.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outward from each @. Matching the local part first would be quadratic on long words."""
    search_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        at_index = match.start()
        start = search_start + len(
            text[search_start:at_index].rstrip(_LOCAL_PART_CHARS)
        )
        search_start = match.end() if start < at_index else at_index
        if start < at_index:
            yield start, match.end()


def ip_addresses(text: str) -> Iterator[Span]:
    for match in _IPV4_PATTERN.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield match.span()


def card_numbers(text: str) -> Iterator[Span]:
    """Yield spans of 16 to 19 digits, optionally grouped, that pass the Luhn check."""
    for match in _GROUPED_DIGITS_PATTERN.finditer(text):
        if (
            16 <= len(match[0])
            and 16 <= len(digits := _strip_non_digits(match[0])) <= 19
        ):
            if (
                sum(map(int, digits[::-2]))
                + sum(_LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2])
            ) % 10 == 0:
                yield match.span()


def phone_numbers(text: str) -> Iterator[Span]:
    """Yield spans of a plus sign followed by 8 to 15 digits, with optional separators between them."""
    return (
        match.span()
        for match in _INTERNATIONAL_PHONE_PATTERN.finditer(text)
        if 8 <= len(_strip_non_digits(match[0])) <= 15
    )


# Each detector yields leftmost non-overlapping matches. One that fails validation is dropped without retrying substrings.
PII_DETECTORS = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
}


def normalize_identifier(pii_type: str, mention: str) -> str:
    """Return the canonical form of an identifier: digits only for cards and phones, lowercase otherwise."""
    return (
        _strip_non_digits(mention) if pii_type in ("card", "phone") else mention.lower()
    )


def _strip_non_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)
