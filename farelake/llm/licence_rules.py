"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lower case, words and numbers separated by single spaces,
and all `EQUIVALENTS` substitutions applied. Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Categories from the least to the most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "unknown",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter: a sentence is matched only if its lower-case form contains one of these keywords.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "advertising materials",
    "misrepresented",
    "verbatim copies",
    "public domain",
    "creative commons",
    "creativecommons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
    "rechte vorbehalten",
    "droits réservés",
    "derechos reservados",
)

# Regex substitutions that normalise equivalent phrases, applied in this order.
EQUIVALENTS = (
    (r"\blicenc", "licens"),
    (
        r"\b(released|distributed|published|provided|(made )?available) under\b"
        r"(?=.{0,80}(licens|gpl|commons|\b(cc0?|mit|bsd|apache)\b))",
        "licensed under",
    ),
    (r"\bunder the terms (and conditions )?of\b", "under"),
    (r"\b(gnu )?affero general public license\b", "agpl"),
    (r"\b(gnu )?(lesser|library) general public license\b", "lgpl"),
    (r"\b(gnu )?general public license\b", "gpl"),
    (r"\b(gnu )?free documentation license\b", "gfdl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative ?commons( org licenses)?\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(ative)?s\b", "nd"),
    (r" as published by the free software foundation\b", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(either )?(version|ver|v) ?(?=\d)", ""),
    (r"\b(a|an|the) ", ""),
)


class Rule(NamedTuple):
    """A licence, the sentence identifiers that match it, and any others its text `mentions`."""

    licence: str
    category: str
    sentences: tuple[str, ...]
    mentions: tuple[str, ...] = ()


# Rule wildcard matching the CLAUSES and mentions between two anchor sentences of a long licence.
GAP = "..."

# The date in each GNU licence's title, keyed by family and version.
_GNU_VERSIONS = {
    ("AGPL", "3.0"): "19 november 2007",
    ("LGPL", "3.0"): "29 june 2007",
    ("LGPL", "2.1"): "february 1999",
    ("LGPL", "2.0"): "june 1991",
    ("GPL", "3.0"): "29 june 2007",
    ("GPL", "2.0"): "june 1991",
    ("GPL", "1.0"): "february 1989",
    ("GFDL", "1.3"): "3 november 2008",
    ("GFDL", "1.2"): "november 2002",
}
_CC_TERMS = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_CATEGORIES = {"BY": "permissive", "BY-SA": "copyleft"}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", " ") + r"\b"


# Licences identifiable by name in a single sentence, mapped to (category, name pattern).
_NAMED_LICENCES = {
    **{
        f"{family}-{version}-{suffix}": (
            "copyleft",
            rf"\b{family.lower()} (license )?{_version_pattern(version)}{suffix_pattern}",
        )
        for family, version in _GNU_VERSIONS
        for suffix, suffix_pattern in (
            ("or-later", r".{0,60}\b(later|newer)\b"),
            ("only", ""),
        )
    },
    **{
        f"CC-{terms}-{version}": (
            _CC_CATEGORIES.get(terms, "restricted"),
            rf"\bcc {terms.lower().replace('-', ' ')} (license )?{_version_pattern(version)}",
        )
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
    "CC0-1.0": ("public_domain", r"\bcc(0| zero)\b"),
    "Unlicense": ("public_domain", r"\bunlicense\b"),
    "Apache-2.0": ("permissive", r"\bapache (software )?(license )?2\b"),
    "MIT": ("permissive", r"\bmit licensed?\b|\b(under|license|identifier) mit\b"),
    "ISC": ("permissive", r"\bisc license\b|\b(under|license|identifier) isc\b"),
    "BSD-3-Clause": ("permissive", r"\bbsd 3 clause\b|\b(3 clause|new|modified) bsd\b"),
    "BSD-2-Clause": ("permissive", r"\bbsd 2 clause\b|\b(2 clause|simplified) bsd\b"),
    "MPL-2.0": ("copyleft", r"\bmpl 2\b"),
    "MPL-1.1": ("copyleft", r"\bmpl 1 1\b"),
    "EPL-2.0": ("copyleft", r"\bepl 2\b"),
}

# A licence name counts as a grant only if the sentence also contains one of these phrases.
_GRANT_PATTERN = (
    r"^(?=.*?(\blicensed\b|\b(it|document) under\b|\bsubject to\b|\bgoverned by\b"
    r"|\blicense identifier\b|^license\b|^cc|^(\S+ ){0,3}license( \d+){0,4}$)).*?"
)

# Patterns keyed by sentence identifier. The first matching pattern takes precedence.
SENTENCE_PATTERNS = {
    "Denial": r"\b(not|never|no longer|isn t) (be |been )?licensed under\b",
    **{
        licence: f"{_GRANT_PATTERN}({pattern})"
        for licence, (_, pattern) in _NAMED_LICENCES.items()
    },
    **{
        f"{family}-{version}-Title": rf"\b{family.lower()} {_version_pattern(version)} {date}\b"
        for (family, version), date in _GNU_VERSIONS.items()
    },
    "GnuVerbatim": r"everyone is permitted to copy and distribute verbatim copies",
    "MplTitle": r"^mpl \d \d$",
    "MplGrant": r"hereby grants you world wide royalty free non exclusive license",
    "ApacheTerms": r"license shall mean terms and conditions for use reproduction and distribution",
    "ApacheGrant": r"each contributor hereby grants to you perpetual .{0,80}copyright license",
    "ApachePatents": r"each contributor hereby grants to you perpetual .{0,120}patent license",
    "ApacheIndemnity": r"by reason of your accepting any such warranty or additional liability",
    "Cc0Grant": r"affirmer hereby grants to each affected person royalty free",
    "PsfParties": r"license agreement is between python software foundation",
    "PsfGrant": r"psf hereby grants licensee nonexclusive royalty free world wide license",
    "BoostGrant": r"permission is hereby granted free of charge to any person or organization",
    "BoostNotice": r"copyright notices in software and this entire statement",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose including",
    "ZlibOrigin": r"origin of this software must not be misrepresented",
    "ZlibAltered": r"altered source versions must be plainly marked",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining copy",
    "MitNotice": r"above copyright notice and this permission notice .{0,40}shall be included",
    "ZeroBsdGrant": r"this software for any purpose with or without fee is hereby granted$",
    "IscGrant": r"permission to use copy modify and (or )?distribute this software for any purpose",
    "BsdGrant": r"redistribution and use in source and binary forms .{0,40}permitted",
    "BsdSource": r"redistributions? of source code must retain",
    "BsdBinary": r"redistributions? in binary form must reproduce",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdNames": r"to endorse or promote products derived from this software",
    "UnlicenseGrant": r"free and unencumbered software released into public domain",
    "Dedication": r"\b(dedicated to|released into|placed in(to)?|work is in) public domain\b",
    "NoWarranty": r"\bas is\b.{0,120}\bwarrant|\bwithout any warranty\b",
    "AllRights": (
        r"\ball rights reserved\b|\balle rechte vorbehalten\b|\btous droits réservés"
        r"|\btodos los derechos reservados\b"
    ),
    "Copyright": r"\bcopyright (c )?\d{4}\b",
    "OtherGrant": (
        r"\blicensed under\b|\blicense identifier\b|\bhereby grants\b.{0,120}\blicense\b"
        r"|\bpermission (is (hereby )?granted )?to (use copy|copy distribute)\b|\bverbatim copies\b"
    ),
}

# The identifier of a sentence that has a keyword but matches no pattern.
UNRECOGNISED = "Unrecognised"

# Sentences that name no licence, so a GAP can skip them without missing one.
CLAUSES = (UNRECOGNISED, "Copyright", "Denial", "NoWarranty", "OtherGrant")

_GNU_MENTIONS = {"GFDL-1.3": ("CC-BY-SA-3.0",)}
_APACHE = (
    "ApacheTerms",
    GAP,
    "ApacheGrant",
    GAP,
    "ApachePatents",
    GAP,
    "ApacheIndemnity",
)
_MPL = ("MplTitle", GAP, "MplGrant", GAP)
_BSD = ("BsdGrant", "BsdSource", "BsdBinary")

# Each rule consumes the sentences it matches, so a longer rule must precede any rule it contains.
RULES = (
    # A full GNU licence text ends with either a sample notice (not a grant) or its disclaimer.
    *(
        Rule(
            f"{name}-only",
            "copyleft",
            (f"{name}-Title", GAP, "GnuVerbatim", *ending),
            _GNU_MENTIONS.get(name, ()),
        )
        for name in map("-".join, _GNU_VERSIONS)
        for ending in ((GAP, f"{name}-or-later"), (GAP, "NoWarranty"), ())
    ),
    Rule("MPL-2.0", "copyleft", (*_MPL, "MPL-2.0")),
    Rule("MPL-1.1", "copyleft", (*_MPL, "MPL-1.1", GAP, "AllRights"), ("MplGrant",)),
    Rule("Apache-2.0", "permissive", _APACHE),
    Rule("CC0-1.0", "public_domain", ("Cc0Grant",)),
    Rule("PSF-2.0", "permissive", ("PsfParties", "PsfGrant")),
    Rule("BSL-1.0", "permissive", ("BoostGrant", "BoostNotice")),
    Rule(
        "Zlib", "permissive", ("NoWarranty", "ZlibGrant", "ZlibOrigin", "ZlibAltered")
    ),
    Rule("BSD-4-Clause", "permissive", (*_BSD, "BsdAdvertising", "BsdNames")),
    Rule("BSD-3-Clause", "permissive", (*_BSD, "BsdNames")),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("MIT", "permissive", ("MitGrant", "MitNotice")),
    Rule("MIT-0", "permissive", ("MitGrant", "NoWarranty")),
    Rule("0BSD", "permissive", ("ZeroBsdGrant", "NoWarranty")),
    Rule("ISC", "permissive", ("IscGrant", "NoWarranty")),
    Rule("Unlicense", "public_domain", ("UnlicenseGrant",)),
    *(
        Rule(licence, category, (licence,))
        for licence, (category, _) in _NAMED_LICENCES.items()
    ),
    Rule("LicenseRef-Public-Domain", "public_domain", ("Dedication",)),
    Rule("LicenseRef-Unknown", "unknown", (r"\w+Grant",)),
    Rule("LicenseRef-All-Rights-Reserved", "proprietary", ("AllRights",)),
)

# Common opening sentences, treated as part of a licence when they precede its own sentences.
PREAMBLE = ("Copyright", "AllRights")
