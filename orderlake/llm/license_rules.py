"""Licence detection rules: sentence patterns and the sequences that identify each licence.

Patterns match normalised sentences: lower-case words and version numbers separated by single
spaces, in American spelling. Licences are named by their SPDX identifiers.
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# A sentence is treated as legal text only if it contains one of these keywords.
LEGAL_WORDS = (
    "cc by",
    "cc0",
    "copyright",
    "creative commons",
    "derechos reservados",
    "droits réservés",
    "endorse or promote",
    "free software",
    "gpl",
    "in no event",
    "licen",
    "rechte vorbehalten",
    "redistribut",
    "released under",
    "rights reserved",
    "software is provided",
    "source versions",
    "the public domain",
    "this software",
)

_GRANT = (
    "(?:(?:licensed|released|distributed|available|published|provided|shared|modify it) under"
    "|subject to|governed by|covered by|license identifier|^license)"
)
_CC = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = "(?:sa|share ?alike)"
_GPL = "(?:(?<!lesser |library |affero )general public license|gpl)"
_LGPL = "(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:affero general public license|agpl)"
_BEFORE_VERSION = (
    "(?: software)?(?: license)?(?: [al]?gpl)?"
    "(?: as published by the free software foundation)?(?: either)?(?: version| ?v)? ?"
)


def _grant_pattern(name: str, version: str | None = None) -> str:
    """Build a regex for a grant of the named licence. An empty version means none is stated."""
    if version:
        name += _BEFORE_VERSION + version.replace(".0", "(?:.0)?").replace(".", r"\.")
    elif version == "":
        name += rf"(?!{_BEFORE_VERSION}\d\b)"
    return rf"{_GRANT}(?: \S+){{0,16}}? {name}(?!\S)"


# A negated sentence is not a grant, even if it names a licence.
NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|available|in the public)\b"

# Notices that name a licence explicitly, as licence -> (category, pattern).
_NOTICES = {
    "AGPL-3.0": ("copyleft", _grant_pattern(_AGPL, "3.0")),
    "AGPL": ("copyleft", _grant_pattern(_AGPL, "")),
    "Apache-1.1": ("permissive", _grant_pattern("apache", "1.1")),
    "Apache-2.0": ("permissive", _grant_pattern("apache", "2.0")),
    "Apache": ("permissive", _grant_pattern("apache", "")),
    "BSD-2-Clause": (
        "permissive",
        _grant_pattern("(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ),
    "BSD-3-Clause": (
        "permissive",
        _grant_pattern("(?:bsd 3 clause|(?:3 clause|new|revised) bsd)"),
    ),
    "BSD": (
        "permissive",
        _grant_pattern(r"(?<!clause |simplified |new |revised )bsd(?! \d)"),
    ),
    "BSL-1.0": ("permissive", _grant_pattern("(?:boost software license|bsl 1.0)")),
    "CC0-1.0": ("public_domain", _grant_pattern("(?:cc0|creative commons zero)")),
    "EPL-1.0": ("copyleft", _grant_pattern("(?:eclipse public|epl)", "1.0")),
    "EPL-2.0": ("copyleft", _grant_pattern("(?:eclipse public|epl)", "2.0")),
    "GFDL": ("copyleft", _grant_pattern("(?:free documentation license|gfdl)")),
    "GPL-2.0": ("copyleft", _grant_pattern(_GPL, "2.0")),
    "GPL-3.0": ("copyleft", _grant_pattern(_GPL, "3.0")),
    "GPL": ("copyleft", _grant_pattern(_GPL, "")),
    "ISC": ("permissive", _grant_pattern("isc")),
    "LGPL-2.0": ("copyleft", _grant_pattern(_LGPL, "2.0")),
    "LGPL-2.1": ("copyleft", _grant_pattern(_LGPL, "2.1")),
    "LGPL-3.0": ("copyleft", _grant_pattern(_LGPL, "3.0")),
    "LGPL": ("copyleft", _grant_pattern(_LGPL, "")),
    "MIT": ("permissive", _grant_pattern("mit")),
    "MPL-1.1": ("copyleft", _grant_pattern("(?:mozilla public|mpl)", "1.1")),
    "MPL-2.0": ("copyleft", _grant_pattern("(?:mozilla public|mpl)", "2.0")),
    "Unlicense": ("public_domain", _grant_pattern("unlicense")),
    "Zlib": ("permissive", _grant_pattern("zlib")),
} | {
    f"CC-BY{suffix}-{version}".rstrip("-"): (
        category,
        _grant_pattern(_CC + suffix_pattern, version),
    )
    for suffix, category, suffix_pattern in (
        ("", "permissive", rf"(?! (?:{_NC}|{_ND}|{_SA})\b)"),
        ("-NC", "restricted", rf" {_NC}(?! (?:{_ND}|{_SA})\b)"),
        ("-NC-ND", "restricted", f" {_NC} {_ND}"),
        ("-NC-SA", "restricted", f" {_NC} {_SA}"),
        ("-ND", "restricted", f" {_ND}"),
        ("-SA", "copyleft", f" {_SA}"),
    )
    for version in ("2.0", "2.5", "3.0", "4.0", "")
}

# Clauses that do not name a licence and identify one only when they appear in sequence.
_CLAUSES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "include_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc_condition": "provided that the above copyright notice and this permission notice appear",
    "hpnd_grant": "permission to use copy modify (?:and distribute|distribute and sell) this"
    " software and its (?:associated )?documentation for any purpose",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked",
    "unencumbered": "this is free and unencumbered software",
    "dedication": "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "as_is": r"software is provided (?:\S+ ){0,12}as is",
    "no_liability": r"in no event (?:shall|will) (?:\S+ ){1,12}liable",
    "reserved": "all rights reserved(?! are retained)|alle rechte vorbehalten"
    "|todos los derechos reservados|tous droits réservés",
}

# Titles of full licence texts, as licence -> (category, pattern).
_TITLES = {
    "AGPL-3.0": (
        "copyleft",
        "gnu affero general public license version 3 19 november 2007",
    ),
    "Apache-2.0": ("permissive", "apache license version 2.0 january 2004"),
    "EPL-1.0": ("copyleft", "^eclipse public license v 1.0$"),
    "EPL-2.0": ("copyleft", "^eclipse public license v 2.0$"),
    "GFDL": (
        "copyleft",
        r"gnu free documentation license version 1.\d (?:\d+ )?[a-z]+ 200\d",
    ),
    "GPL-1.0": ("copyleft", "gnu general public license version 1 february 1989"),
    "GPL-2.0": ("copyleft", "gnu general public license version 2 june 1991"),
    "GPL-3.0": ("copyleft", "gnu general public license version 3 29 june 2007"),
    "LGPL-2.0": ("copyleft", "gnu library general public license version 2 june 1991"),
    "LGPL-2.1": (
        "copyleft",
        "gnu lesser general public license version 2.1 february 1999",
    ),
    "LGPL-3.0": (
        "copyleft",
        "gnu lesser general public license version 3 29 june 2007",
    ),
    "MPL-1.1": ("copyleft", "^mozilla public license version 1.1$"),
    "MPL-2.0": ("copyleft", "^mozilla public license version 2.0$"),
    "PSF-2.0": ("permissive", "^python software foundation license version 2$"),
}
# GNU licences reference each other, and MPL-1.1 ends in a template with "All Rights Reserved".
_GNU_MENTIONS = "names_AGPL|names_GPL|names_LGPL"
_LICENSES_QUOTING_RIGHTS_RESERVED = ("MPL-1.1",)
# A licence text starts with its copyright holders and up to two sentences on what it covers.
_COPYRIGHT_HOLDERS = "reserved? unknown? unknown?"
_BSD = f"{_COPYRIGHT_HOLDERS} bsd_grant bsd_source bsd_binary"

UNKNOWN = "unknown"
SENTENCES = (
    {f"title_{name}": pattern for name, (_, pattern) in _TITLES.items()}
    | {f"names_{name}": pattern for name, (_, pattern) in _NOTICES.items()}
    | _CLAUSES
)


@dataclass(frozen=True)
class Rule:
    """A rule that identifies a licence by a sequence of consecutive legal ``sentences``.

    ``|`` separates alternatives, ``?`` marks an optional sentence and ``*`` matches zero or more.
    Consecutive ``reserved`` sentences count as one.
    """

    license: str
    category: str
    sentences: str


def _full_text_sequence(name: str) -> str:
    """Build the sequence for a title and body, where mentions of other licences are not grants."""
    body_labels = [UNKNOWN, "as_is", "no_liability"]
    if name in _NOTICES:
        body_labels.append(f"names_{name}")
    if "GPL" in name:
        body_labels.append(_GNU_MENTIONS)
    suffix = "reserved?" if name in _LICENSES_QUOTING_RIGHTS_RESERVED else ""
    return f"reserved? title_{name} {'|'.join(body_labels)}* {suffix}"


# The first matching rule consumes its sentences. "All rights reserved" before a grant is part of
# its copyright notice, so only an unconsumed occurrence marks a work as proprietary.
RULES = (
    Rule("BSD-4-Clause", "permissive", f"{_BSD} bsd_advertising bsd_endorsement"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsement"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} as_is"),
    Rule("MIT", "permissive", f"{_COPYRIGHT_HOLDERS} mit_grant include_notice"),
    Rule("MIT-0", "permissive", f"{_COPYRIGHT_HOLDERS} mit_grant as_is"),
    Rule("ISC", "permissive", f"{_COPYRIGHT_HOLDERS} isc_grant isc_condition"),
    Rule("0BSD", "permissive", f"{_COPYRIGHT_HOLDERS} isc_grant as_is"),
    Rule("HPND", "permissive", f"{_COPYRIGHT_HOLDERS} hpnd_grant"),
    Rule(
        "Zlib",
        "permissive",
        "reserved? as_is? no_liability? zlib_grant zlib_origin unknown? zlib_altered",
    ),
    Rule("Unlicense", "public_domain", "unencumbered dedication"),
    *(
        Rule(name, category, _full_text_sequence(name))
        for name, (category, _) in _TITLES.items()
    ),
    *(
        Rule(name, category, f"reserved? names_{name}")
        for name, (category, _) in _NOTICES.items()
    ),
    Rule("Public-Domain", "public_domain", "dedication"),
    Rule("All-Rights-Reserved", "proprietary", "reserved"),
)
