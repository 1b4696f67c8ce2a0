"""Catalog of known license sentences and the rules that map them to licenses.

Patterns match normalized sentences: lowercase letters and digits separated by single spaces, with
"licence" normalized to "license". Phrases are taken from the public license texts. Licenses are
named by their SPDX identifier, or by their family name if a notice gives no version.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "restricted",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class License(NamedTuple):
    """A license identifier, its category, and the regex matching its name in a grant sentence."""

    identifier: str
    category: str
    name: str


class Rule(NamedTuple):
    """Ordered sentence identifiers that indicate a license. A ``?`` suffix marks one as optional."""

    license: str
    sentences: str


@dataclass(frozen=True)
class Catalog:
    """Patterns and rules for license detection. If several match, the first takes precedence.

    Texts and sentences that contain none of the lowercase ``keywords`` are skipped.
    """

    licenses: Sequence[License]
    sentences: Mapping[str, str]
    rules: Sequence[Rule]
    keywords: Sequence[str]


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return (
        rf" ?(?:version |ver |v ?)?{major}{'(?: 0)?' if minor == '0' else f' {minor}'}"
    )


def _gnu_licenses() -> Iterator[License]:
    publisher_pattern = "(?: as published by the free software foundation)?(?: either)?"
    or_later_pattern = (
        "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)"
    )
    for family, category, title, versions in (
        ("AGPL", "copyleft", "affero general public", ["3.0"]),
        (
            "LGPL",
            "weak_copyleft",
            "(?:lesser|library) general public",
            ["3.0", "2.1", "2.0"],
        ),
        ("GPL", "copyleft", "general public", ["3.0", "2.0"]),
        ("GFDL", "copyleft", "free documentation", ["1.3", "1.2"]),
    ):
        acronym = family.lower()
        name = f"(?:gnu )?(?:{title} license(?: {acronym})?|{acronym}(?: license)?)"
        for version in versions:
            versioned_name = name + publisher_pattern + _version_pattern(version)
            yield License(
                f"{family}-{version}-or-later",
                category,
                versioned_name + or_later_pattern,
            )
            yield License(
                f"{family}-{version}-only", category, f"{versioned_name}(?: only)?"
            )
        yield License(family, category, name)


def _creative_commons_licenses() -> Iterator[License]:
    term_patterns = {
        "BY": "(?:by|attribution)",
        "NC": "(?:nc|non ?commercial)",
        "SA": "(?:sa|share ?alike)",
        "ND": "(?:nd|no ?deriv(?:ative)?s)",
    }
    prefix_pattern = "(?:cc|creative commons|creativecommons org licenses)"
    for terms in ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-ND", "BY-SA", "BY"):
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(terms, "restricted")
        name = " ".join([prefix_pattern, *map(term_patterns.get, terms.split("-"))])
        for version in ("4.0", "3.0", "2.5", "2.0"):
            versioned_name = f"{name}(?: license)?{_version_pattern(version)}"
            yield License(f"CC-{terms}-{version}", category, versioned_name)
        yield License(f"CC-{terms}", category, name)


_LICENSES = (
    *_gnu_licenses(),
    *_creative_commons_licenses(),
    License("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:cc0|zero))"),
    License(
        "Apache-2.0",
        "permissive",
        "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
    ),
    License("Apache", "permissive", "apache(?: software)? license"),
    License(
        "MPL-2.0",
        "weak_copyleft",
        "(?:mozilla public license|mpl)" + _version_pattern("2.0"),
    ),
    License(
        "EPL-2.0",
        "weak_copyleft",
        "(?:eclipse public license|epl)" + _version_pattern("2.0"),
    ),
    License(
        "EPL-1.0",
        "weak_copyleft",
        "(?:eclipse public license|epl)" + _version_pattern("1.0"),
    ),
    License(
        "EUPL-1.2",
        "copyleft",
        "(?:european union public license|eupl)" + _version_pattern("1.2"),
    ),
    License(
        "OFL-1.1",
        "weak_copyleft",
        "(?:sil )?(?:open font license|ofl)" + _version_pattern("1.1"),
    ),
    License("ODbL-1.0", "copyleft", "(?:open database license|odbl)"),
    License("BUSL-1.1", "restricted", "(?:business source license|busl)"),
    License("SSPL-1.0", "restricted", "(?:server side public license|sspl)"),
    License("BSD-4-Clause", "permissive", "(?:bsd 4 clause|(?:4 clause|original) bsd)"),
    License(
        "BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"
    ),
    License(
        "BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"
    ),
    License("BSD", "permissive", "bsd(?: style)? license"),
    License("BSL-1.0", "permissive", "(?:boost software license|bsl 1 0)"),
    License("0BSD", "permissive", "(?:0bsd|zero clause bsd)"),
    License("MIT-0", "permissive", "mit (?:0|no attribution)"),
    License("MIT", "permissive", "(?:mit|expat)"),
    License("ISC", "permissive", "isc"),
    License("Zlib", "permissive", "zlib"),
    License("Unlicense", "public_domain", "unlicense"),
    License("LicenseRef-Public-Domain", "public_domain", "public domain"),
    License(ALL_RIGHTS_RESERVED, "proprietary", "proprietary"),
)

_GRANT_VERBS = (
    "(?:licensed|released|distributed|published|available"
    r"|provided|shared|offered|covered|modify (?:it|this \w+)|licenses this \w+ to you)"
)

# Matches the text preceding a license name in a grant sentence. The last alternative continues a
# previous grant with a second license. The name may also appear at the end of a URL.
GRANT_PATTERN = (
    rf"(?:(?:{_GRANT_VERBS} under|subject to|governed by)(?: the terms(?: and conditions)? of)?"
    r"|spdx license identifier|^license|\G(?!^)(?: license)? (?:or|and)(?: under)?)"
    r"(?: either)?(?: the| an?| https?(?: www)?(?: (?:opensource|spdx|gnu) org licenses?)?)? "
)

_SENTENCE_PATTERNS = {
    "denial": f"(?:not|never|no longer)(?: be)? (?:{_GRANT_VERBS} under|subject to|governed by)",
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": "all rights reserved",
    "no_copying": "(?:may not be|no part of .{1,40} may be) (?:copied|reproduced|redistributed)",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice (?:.{1,40} )?shall be included in all copies",
    "bsd_permission": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features",
    "bsd_endorsement": "be used to endorse or promote products derived from",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc_notice": "this permission notice appears? in all copies",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "boost_permission": "permission is hereby granted free of charge to any person or organization",
    "unlicense_dedication": "free and unencumbered software released into the public domain",
    "public_domain": "(?:dedicated to|released into|placed in|this work is in) the public domain",
    "apache_title": "apache license version 2 0 january 2004",
    "gpl2_title": "gnu general public license version 2 june 1991",
    "gpl3_title": "gnu general public license version 3 29 june 2007",
    "lgpl2_title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3_title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3_title": "gnu affero general public license version 3 19 november 2007",
    "as_is": "software is provided (?:by .{1,80}? )?as is",
}

_RULES = (
    Rule(
        "BSD-4-Clause",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement?",
    ),
    Rule("BSD-3-Clause", "bsd_permission bsd_source bsd_binary bsd_endorsement"),
    Rule("BSD-2-Clause", "bsd_permission bsd_source bsd_binary as_is"),
    Rule("MIT", "mit_permission mit_notice as_is?"),
    Rule("ISC", "isc_permission isc_notice as_is?"),
    Rule("0BSD", "isc_permission as_is"),
    Rule("Zlib", "zlib_permission zlib_origin"),
    Rule("BSL-1.0", "boost_permission"),
    Rule("Unlicense", "unlicense_dedication"),
    Rule("Apache-2.0", "apache_title"),
    Rule("GPL-2.0-only", "gpl2_title"),
    Rule("GPL-3.0-only", "gpl3_title"),
    Rule("LGPL-2.1-only", "lgpl2_title"),
    Rule("LGPL-3.0-only", "lgpl3_title"),
    Rule("AGPL-3.0-only", "agpl3_title"),
    Rule("LicenseRef-Public-Domain", "public_domain"),
    Rule(ALL_RIGHTS_RESERVED, "rights_reserved? no_copying"),
)

_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "reproduced",
    "copied",
    "software",
    "domain",
    "under",
    "subject",
    "governed",
)

DEFAULT_CATALOG = Catalog(_LICENSES, _SENTENCE_PATTERNS, _RULES, _KEYWORDS)
