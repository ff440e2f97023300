"""Normalisation rules, sentence patterns and matching rules for licence detection.

Sentence patterns match normalised text: lower-case words and numbers separated by single spaces,
after applying ``NORMALISATION_RULES``. They are based on the published licence texts.
"""

from __future__ import annotations

from typing import NamedTuple

# Prefilter: sentences without any of these keywords are irrelevant to licence detection.
LEGAL_KEYWORDS_PATTERN = (
    "licen[cs]|copyright|©|rights reserved|permission|redistribut|warrant|liable|public domain|creative commons"
    "|(?:released|distributed|published|available) under|(?:this|the|free|original) software|this notice"
)

# Applied in order.
NORMALISATION_RULES = (
    (r"licenc(?=e|ing)", "licens"),
    (r"\b(?:version |ver |v ?)(?=[0-9])", ""),
    (r"(?<=gpl)v?(?=[0-9])", " "),
    (r"general public license", "gpl"),
    (r"(?:lesser|library) gpl", "lgpl"),
    (r"affero gpl", "agpl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative commons", "cc"),
    (r"(?<=cc )attribution", "by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative works|atives|s)", "nd"),
    (r"under the terms (?:and conditions )?of", "under"),
    (r"(?:released|distributed|published|available|modify it) under", "licensed under"),
    (
        r"subject to the terms of|spdx license identifier|^license(?= (?!is))",
        "licensed under",
    ),
)

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A rule that identifies a licence when its sentences appear in sequence."""

    license: str
    terms: str
    sentences: tuple[str, ...]


# Sentence patterns for licences that are quoted in full.
CLAUSE_SENTENCES = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"above copyright notice and this permission notice shall be included in all copies",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"origin of this software must not be misrepresented",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "unlicense_grant": r"anyone is free to copy modify publish use compile sell or distribute this software",
    "dedication": r"(?<!not )(?:is in|placed in|released into|dedicated to) the public domain",
    "rights_reserved": r"all rights reserved",
    "warranty_disclaimer": r"provided (?:\w+ ){0,8}as is|on an as is basis|without any warranty",
    "liability_disclaimer": r"in no event (?:shall|will) (?:\w+ ){1,12}liable",
    "license_pointer": r"(?:obtain|received|if) a copy of the|see the (?:\w+ ){1,3}for (?:the specific|more details)",
    "copyright_line": r"copyright (?:c )?[0-9]{4}",
}

# Longer sequences are listed before their prefixes.
_CLAUSE_RULES = (
    LicenseRule(
        "MIT", "permissive", ("mit_grant", "mit_notice", "warranty_disclaimer")
    ),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "warranty_disclaimer")),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "warranty_disclaimer"),
    ),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_notice")),
    LicenseRule("0BSD", "permissive", ("isc_grant", "warranty_disclaimer")),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    LicenseRule("Unlicense", "public_domain", ("unlicense_release", "unlicense_grant")),
    LicenseRule("Public-Domain", "public_domain", ("dedication",)),
)

# Fallback for a text that reserves all rights and grants no licence.
ALL_RIGHTS_RESERVED = LicenseRule(
    "All-Rights-Reserved", "proprietary", ("rights_reserved",)
)

_GNU = {
    "AGPL": ("copyleft", ("3.0",)),
    "LGPL": ("weak_copyleft", ("2.1", "2.0", "3.0")),
    "GPL": ("copyleft", ("1.0", "2.0", "3.0")),
}
_CREATIVE_COMMONS = {
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}


def _build_version_pattern(version: str) -> str:
    return version.replace(".0", "(?: 0)?").replace(".", " ")


def _build_notices() -> list[tuple[str, str, str]]:
    """Return (name, category, pattern) for each licence a notice can refer to, most specific first."""
    notices = [
        ("MIT", "permissive", "mit"),
        ("Apache-2.0", "permissive", "apache (?:software )?(?:license )?2(?: 0)?"),
        ("Apache", "permissive", "apache"),
        ("BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        ("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        ("BSD", "permissive", "bsd"),
        ("ISC", "permissive", "isc"),
        ("Zlib", "permissive", "zlib"),
        ("BSL-1.0", "permissive", "boost software|bsl 1 0"),
        ("Unlicense", "public_domain", "unlicense"),
        ("CC0-1.0", "public_domain", "(?:cc )?(?:cc0|cc zero)(?: 1 0)?"),
    ]
    for family, version in (
        ("MPL", "2.0"),
        ("MPL", "1.1"),
        ("EPL", "2.0"),
        ("EPL", "1.0"),
    ):
        notices.append(
            (
                f"{family}-{version}",
                "weak_copyleft",
                f"{family.lower()} {_build_version_pattern(version)}",
            )
        )
    for family, (category, versions) in _GNU.items():
        name_pattern = f"(?:gnu )?{family.lower()}"
        for version in versions:
            versioned_pattern = f"{name_pattern} (?:as published by the free software foundation )?(?:either )?{_build_version_pattern(version)}"
            or_later_pattern = (
                "(?: of the license)? or (?:at your option )?(?:any )?later"
            )
            notices.append(
                (
                    f"{family}-{version}-or-later",
                    category,
                    versioned_pattern + or_later_pattern,
                )
            )
            notices.append(
                (f"{family}-{version}-only", category, f"{versioned_pattern}(?: only)?")
            )
        notices.append((family, category, name_pattern))
    for variant, category in _CREATIVE_COMMONS.items():
        name_pattern = f"(?:cc )?cc {variant.lower().replace('-', ' ')}"
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            notices.append(
                (
                    f"CC-{variant}-{version}",
                    category,
                    f"{name_pattern} (?:license )?{_build_version_pattern(version)}",
                )
            )
        notices.append((f"CC-{variant}", category, name_pattern))
    return notices


# A notice starts with a non-negated grant, or directly follows another notice as an alternative.
NOTICE_PREFIX_PATTERN = r"(?:\b(?<!(?:not|never|no longer|n t) )licensed under|\G (?:or|and)) (?:(?:either|the|an?) )*"

_NOTICES = _build_notices()
NOTICE_SENTENCES = {
    f"notice:{name}": f"(?:{pattern})(?: license)?" for name, _, pattern in _NOTICES
}
RULES = (
    *_CLAUSE_RULES,
    *(
        LicenseRule(name, category, (f"notice:{name}",))
        for name, category, _ in _NOTICES
    ),
    ALL_RIGHTS_RESERVED,
)
