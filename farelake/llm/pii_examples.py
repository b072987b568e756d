"""Synthetic sentences with labelled PII and hard negatives, for users without labelled data.

All values are random. In a format template, # is a digit, N a digit from 2 to 9, % a hexadecimal
digit and * a word. A trailing L is a Luhn check digit, and ?? are IBAN check digits.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from farelake.llm.pii_candidates import CUES
from farelake.llm.pii_formats import (
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

# Formats that are PII in any context, unless a cue indicates otherwise.
_DISTINCTIVE_FORMATS = {
    "contact": (
        "*@*.*",
        "*.##@*#.*.*",
        "* [at] * [dot] *",
        "*.*(at)*.*",
        "* {at} *.*",
        "* at * dot *",
        "* dot * at * dot * dot *",
        "(N##) N##-####",
        "(N##)N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N##/#######",
    ),
    "host": (
        "2%%%:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
        "2%%%:%%%%:%%::%%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
        "%%:%%:%%:%%:%%:%%",
    ),
    "account": (
        "4### #### #### ###L",
        "5###-####-####-###L",
        "4###.####.####.###L",
        "4##############L",
        "5##############L",
        "37## ###### ####L",
        "DE?? #### #### #### #### ##",
        "ES??####################",
        "GB?? ABCD #### #### #### ##",
        "FR?? #### #### #### #### #### ###",
    ),
    "identity": ("N##-##-####", "0##-##-####"),
}

# Formats that are PII only when preceded by a cue for their kind.
_AMBIGUOUS_FORMATS = {
    "contact": (
        "N##N######",
        "N## N## ####",
        "N##-####",
        "0N## #######",
        "0N## ### ####",
    ),
    "identity": ("#########", "### ## ####"),
}

# Formats that are never PII.
_HARD_NEGATIVE_FORMATS = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/2#/20##",
    "19##-20##",
    "20##-0N-1# 1#:2#:3#",
    "1#:0#:4#",
    "978-#-###-#####-#",
    "#.##.####.###",
    "N ### ###",
    "N#.###.###",
    "N#.######",
    "## ## ### # ####",
    "### ### ## #### ## ###",
    "1##.##.1##.##",
    "N#.1##.1##.1##",
    "#######",
    "########",
    "1############",
    "################",
    "4###############",
    "#### #### #### ####",
    "%" * 32,
    "%" * 40,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "AB##############",
    "*@#.#.#",
    "*@*",
    "* at *.*",
    "* at #.##",
    "%%::%%",
)

_SYLLABLES = "an bel co dé en fi gor hu in jo ka lü mar ne os pe qui ra sen to ul vi wen ñe".split()


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short synthetic texts with their labelled PII spans."""
    rng = Random(seed)
    for _ in range(count):
        kind, template, cue_kind = _sample_case(rng)
        value = _fill_template(template, rng)
        if (
            kind is None
            and len(extract_digits(value)) == 16
            and not luhn_remainder(extract_digits(value))
        ):
            continue
        prefix = _words(rng) + rng.choice((" ", " ", ". ", "\n"))
        if cue_kind:
            prefix += rng.choice(CUES[cue_kind].split()) + rng.choice(
                (" ", ": ", " is ", " no. ")
            )
        suffix = rng.choice((" ", " ", ". ", ", ", "\n", "! ", ""))
        suffix += _words(rng) if suffix else ""
        # In real text, card numbers often appear next to other numbers.
        if template.endswith("L") and rng.random() < 0.4:
            suffix = (
                _fill_template(rng.choice((" 1#/2#", " ###", " " + "#" * 16)), rng)
                + suffix
            )
        if template.endswith("L") and not cue_kind and rng.random() < 0.3:
            prefix += _fill_template(rng.choice(("20## ", "#" * 16 + " ")), rng)
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        text = prefix + value + suffix
        yield text.upper() if rng.random() < 0.1 else text, spans


def _sample_case(rng: Random) -> tuple[str | None, str, str | None]:
    """Sample an example's PII kind (None for a hard negative), format template and cue kind."""
    random_value = rng.random()
    if random_value < 0.4:
        kind, template = rng.choice(_flatten_formats(_DISTINCTIVE_FORMATS))
        if template.startswith("N") and rng.random() < 0.25:
            return None, template, "other"
        return kind, template, rng.choice((kind, None))
    if random_value < 0.6:
        kind, template = rng.choice(_flatten_formats(_AMBIGUOUS_FORMATS))
        cue_kind = rng.choice((kind, kind, "other", None))
        return kind if cue_kind == kind else None, template, cue_kind
    return (
        None,
        rng.choice(_HARD_NEGATIVE_FORMATS),
        rng.choice(("other", None, None, *CUES)),
    )


def _flatten_formats(formats: dict[str, tuple[str, ...]]) -> list[tuple[str, str]]:
    return [
        (kind, template)
        for kind, templates in formats.items()
        for template in templates
    ]


def _fill_template(template: str, rng: Random) -> str:
    charsets = {"#": string.digits, "N": string.digits[2:], "%": string.hexdigits[:16]}
    value = re.sub(r"[#N%]", lambda match: rng.choice(charsets[match[0]]), template)
    if value.endswith("L"):
        value = value[:-1] + str(-luhn_remainder(extract_digits(value) + "0") % 10)
    if "??" in value:
        value = value.replace(
            "??", f"{98 - iban_remainder(value.replace('??', '00')):02d}"
        )
    return re.sub(r"\*", lambda _: _random_word(rng), value)


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def _words(rng: Random) -> str:
    return " ".join(_random_word(rng) for _ in range(rng.randint(0, 6)))
