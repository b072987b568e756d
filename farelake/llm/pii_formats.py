"""Rule-based PII detection and checksum validation for well-known formats."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# PII types detected by `find_rule_based_spans`, in output order.
RULE_BASED_KINDS = ("email", "ip", "card", "phone")

# The patterns avoid rescanning input, so matching is linear in the text length. This is why the
# email pattern also matches words without a domain; those matches are filtered out later.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII match, with code point offsets `start` (inclusive) and `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_rule_based_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches of each type are leftmost and non-overlapping. Those that fail validation are dropped.
    """
    rules = (
        ("ip", _IP, is_ipv4),
        ("card", _CARD, is_card_number),
        ("phone", _PHONE, lambda value: 9 <= len(extract_digits(value)) <= 15),
    )
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    email_matches = (
        match for match in find_matches_around("@", _EMAIL, text) if match[1]
    )
    return [*(Span("email", *match.span()) for match in email_matches), *numeric_spans]


def find_matches_around(
    marker: str, pattern: re.Pattern, text: str
) -> Iterator[re.Match]:
    """Yield matches of `pattern`, searching only space-delimited tokens that contain `marker`."""
    end = 0
    while (marker_pos := text.find(marker, end)) >= 0:
        start = text.rfind(" ", 0, marker_pos) + 1
        end = text.find(" ", marker_pos)
        end = len(text) if end < 0 else end
        yield from pattern.finditer(text, start, end)


def extract_digits(value: str) -> str:
    """Remove all characters except ASCII digits."""
    return _NOT_DIGITS.sub("", value)


def is_ipv4(value: str) -> bool:
    """Return whether `value` consists of four dot-separated integers from 0 to 255."""
    parts = [part.lstrip("0") or "0" for part in value.split(".")]
    return len(parts) == 4 and all(
        len(n) <= 3 and n.isdecimal() and int(n) <= 255 for n in parts
    )


def is_card_number(value: str) -> bool:
    """Return whether `value` has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the trailing check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    chars = [char for char in value if char.isascii() and char.isalnum()]
    return int("0" + "".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97
