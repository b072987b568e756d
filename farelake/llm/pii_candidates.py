"""Candidate span generation and feature extraction for the PII model.

The generators favour recall. They produce many false positives and overlapping variants of the
same value, such as every plausible contiguous run within a sequence of digit groups.
"""

import re
from collections import deque
from collections.abc import Iterator

from farelake.llm.pii_formats import (
    Span,
    extract_digits,
    iban_remainder,
    is_ipv4,
    luhn_remainder,
    find_matches_around,
)

# contact: obfuscated or non-ASCII email addresses, and national-format phone numbers.
# host: IPv6 and MAC addresses. account: bank accounts, and card numbers adjacent to other digits.
# identity: social security numbers and similar identifiers.
LEARNED_KINDS = ("contact", "host", "account", "identity")

# Matches every text that contains PII or a candidate. Compatible with both RE2 and Python's `re`.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({] ?at ?[\])}]| dot |:[a-f]{0,4}:"

_LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+'-])[\w.%+'-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+){0,8}"
)
_AT = re.compile(r"(?i) ?[\[({] ?at ?[\])}] ?| at | @ ")
_NAME = re.compile(r"(?i)(?:[\w.+-]+ dot )?[\w.+-]+\Z")
_DOMAIN = re.compile(
    r"(?i)[\w-]{1,63}+(?:(?:\.| dot | ?[\[({] ?dot ?[\])}] ?)[\w-]{1,63}+){1,4}"
)
_COLON_GROUPS = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
_BANK_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?")
_DIGIT_GROUP = re.compile(r"\([0-9]++\)|[0-9]++")
_GROUP_SEPARATORS = ("", " ", "-", ".", "/", " - ")
_KIND_BY_DIGITS = {n: "account" if n > 12 else "contact" for n in range(7, 20)} | {
    9: "identity"
}
_MAX_DIGIT_GROUPS = 6
_MAX_NUMBER_LENGTH = 48
_MAX_NAME_LENGTH = 64

_DATE = re.compile(
    r"(19|20)\d\d[-/.][01]\d[-/.][0-3]\d|[0-3]?\d[-/.][0-3]?\d[-/.](19|20)\d\d"
)
_WORD = re.compile(r"[^\W\d_]+")
_PART = re.compile(r"[^\W_]+")
_CONTEXT_CHARS = 48

# Context keywords that precede each PII kind. Those under "other" indicate a non-PII number or name.
CUES = {
    "contact": "call phone tel telephone mobile cell fax contact mail email write reach "
    "telefon handy téléphone portable courriel teléfono móvil correo",
    "host": "ip ipv host address client server mac device adresse dirección",
    "account": "card visa mastercard amex credit debit iban account bank pay "
    "karte konto carte compte tarjeta cuenta",
    "identity": "ssn social security passport taxpayer insurance ausweis passeport pasaporte",
    "other": "order invoice isbn serial version ticket tracking ref sku part item price total "
    "page date time build run bestellung rechnung commande facture pedido factura",
}
_CUE_WORDS = [frozenset(words.split()) for words in CUES.values()]

N_FEATURES = 26 + len(CUES)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans from all generators."""
    for match in find_matches_around("@", _LOOSE_EMAIL, text):
        yield Span("contact", *match.span())
    for match in find_matches_around(":", _COLON_GROUPS, text):
        yield Span("host", *match.span())
    for match in _BANK_ACCOUNT.finditer(text):
        yield Span("account", *match.span())
    yield from _find_obfuscated_emails(text)
    yield from _find_digit_groups(text)


def features(text: str, span: Span) -> tuple[int, ...]:
    """Extract small integer features describing a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    prefix = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    suffix = text[span.end : span.end + 2]
    digits = extract_digits(value)
    part_lengths = [len(part) for part in _PART.findall(value)] or [0]
    words_by_proximity = _WORD.findall(prefix.lower())[::-1]
    return (
        LEARNED_KINDS.index(span.kind),
        len(value),
        len(digits),
        sum(part_lengths) - len(digits),
        *(
            len(part_lengths),
            part_lengths[0],
            part_lengths[-1],
            min(part_lengths),
            max(part_lengths),
        ),
        *map(value.count, " -./:(@"),
        int(digits[0]) + 1 if digits else 0,
        luhn_remainder(digits) == 0,
        value[:2].isalpha() and iban_remainder(value) == 1,
        is_ipv4(value),
        _DATE.search(value) is not None,
        "dot" in value.lower() or "[" in value or "{" in value,
        *map(_char_class, (prefix[-2:-1], prefix[-1:], suffix[:1], suffix[1:])),
        *(_cue_proximity(words_by_proximity, cues) for cues in _CUE_WORDS),
    )


def _find_obfuscated_emails(text: str) -> Iterator[Span]:
    for at_match in _AT.finditer(text):
        if domain := _DOMAIN.match(text, at_match.end()):
            if local_part := _NAME.search(
                text, max(at_match.start() - _MAX_NAME_LENGTH, 0), at_match.start()
            ):
                yield Span("contact", local_part.start(), domain.end())


def _find_digit_groups(text: str) -> Iterator[Span]:
    """Yield a span for every run of adjacent digit groups totalling 7 to 19 digits."""
    starts, last_end = deque(maxlen=_MAX_DIGIT_GROUPS), 0
    for group in _DIGIT_GROUP.finditer(text):
        if text[last_end : group.start()] not in _GROUP_SEPARATORS:
            starts.clear()
        starts.append(group.start())
        last_end = group.end()
        for start in (
            start for start in starts if last_end - start <= _MAX_NUMBER_LENGTH
        ):
            if kind := _KIND_BY_DIGITS.get(len(extract_digits(text[start:last_end]))):
                yield Span(kind, start, last_end)


def _char_class(sign: str) -> int:
    """Classify a character: 0 empty or whitespace, 1 other punctuation, 2 connector, 3 letter, 4 digit."""
    if sign.isalnum():
        return 4 if sign.isdigit() else 3
    return 0 if not sign.strip() else 2 if sign in "-/+)" else 1


def _cue_proximity(words: list[str], cues: frozenset[str]) -> int:
    """Score the first cue in `words`, with earlier positions scoring higher. Return 0 if there is none."""
    return next(
        (max(8 - distance, 1) for distance, word in enumerate(words) if word in cues), 0
    )
