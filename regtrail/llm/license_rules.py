"""Sentence patterns and matching rules for detecting common licence notices.

Patterns are Java regular expressions over normalised sentences: lowercase, American spelling,
words and numbers separated by single spaces, and both "v2" and "version 2.0" reduced to "2".
"""

from typing import NamedTuple

# Prefilter: every known sentence contains one of these, so text with none can be skipped.
# No keyword spans two words: they are matched before normalisation, when a line break may intervene.
KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "acknowledg",
    "misrepresent",
    "under",
    "subject",
    "governed",
    "covered",
    "conditions",
    "contributor",
    "verbatim",
    "legal",
    "cc0",
    "©",
)

# Regex replacements applied in order to normalise a lowercased sentence.
SPELLING_REPLACEMENTS = (
    ("©", " copyright "),
    ("licenc", "licens"),
    # Creative Commons licences are usually granted by linking to the licence deed.
    (r"creativecommons\.org/licenses/", " licensed under cc "),
    (r"creativecommons\.org/publicdomain/zero", " licensed under cc0"),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?<=[0-9])\.0\b", ""),
    (r"(?:\bversion|\bv|(?<=gpl)v?)\.?\s*(?=[0-9])", " "),
    (r"[^\p{L}0-9]+", " "),
    (
        r"terms of ([0-9](?: [0-9])?) of the (gnu (?:\w+ )?general public license)",
        "terms of $2 $1",
    ),
)

# Ordered from most to least restrictive for use as training data.
LICENSE_CLASSES = (
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
    "proprietary",
)

# SPDX identifier -> (licence class, name pattern, versions). Longer names come first.
_CC = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_GNU = {
    "AGPL": ("copyleft", "(?:affero general public license|agpl)", ["3.0"]),
    "LGPL": (
        "weak_copyleft",
        "(?:(?:lesser|library) general public license|lgpl)",
        ["2.1", "2.0", "3.0"],
    ),
    "GPL": ("copyleft", "(?:general public license|gpl)", ["1.0", "2.0", "3.0"]),
    "GFDL": ("copyleft", "(?:free documentation license|gfdl)", ["1.1", "1.2", "1.3"]),
}
_CC_VERSIONS = ["2.5", "2.0", "3.0", "4.0"]
LICENSE_FAMILIES = {
    **_GNU,
    "Apache": ("permissive", "apache(?: software)?(?: license)?", ["1.1", "2.0"]),
    "MPL": ("weak_copyleft", "(?:mozilla public license|mpl)", ["1.1", "2.0"]),
    "EPL": ("weak_copyleft", "(?:eclipse public license|epl)", ["1.0", "2.0"]),
    "CDDL": (
        "weak_copyleft",
        "(?:common development and distribution license(?: cddl)?|cddl)",
        ["1.1", "1.0"],
    ),
    "OFL": ("weak_copyleft", "(?:sil )?(?:open font license|ofl)", ["1.1"]),
    "Artistic": ("weak_copyleft", "artistic(?: license|(?= [12]))", ["1.0", "2.0"]),
    "EUPL": ("copyleft", "(?:european union public license|eupl)", ["1.1", "1.2"]),
    "ODbL": (
        "copyleft",
        "(?:(?:open data commons )?open database license|odbl)",
        ["1.0"],
    ),
    "PSF": ("permissive", "(?:python software foundation license|psf)", ["2.0"]),
    "BSL": ("permissive", "(?:boost software license|bsl)", ["1.0"]),
    "CC-BY-NC-SA": ("noncommercial", f"{_CC} {_NC} {_SA}", _CC_VERSIONS),
    "CC-BY-NC-ND": ("noncommercial", f"{_CC} {_NC} {_ND}", _CC_VERSIONS),
    "CC-BY-NC": ("noncommercial", f"{_CC} {_NC}", _CC_VERSIONS),
    "CC-BY-ND": ("no_derivatives", f"{_CC} {_ND}", _CC_VERSIONS),
    "CC-BY-SA": ("copyleft", f"{_CC} {_SA}", _CC_VERSIONS),
    "CC-BY": ("permissive", _CC, _CC_VERSIONS),
    "CC0": ("public_domain", "(?:cc0|creative commons (?:zero|cc0))", ["1.0"]),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)", []),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        [],
    ),
    "BSD-4-Clause": ("permissive", "(?:bsd 4 clause|(?:4 clause|original) bsd)", []),
    "BSD": ("permissive", "bsd", []),
    "MIT-0": ("permissive", "mit (?:0|no attribution)", []),
    "MIT": ("permissive", "mit", []),
    "ISC": ("permissive", "isc", []),
    "0BSD": ("permissive", "(?:0bsd|zero clause bsd)", []),
    "HPND": ("permissive", "hpnd", []),
    "WTFPL": ("permissive", "wtfpl", []),
    "Zlib": ("permissive", "zlib", []),
    "Unlicense": ("public_domain", "unlicense", []),
}

_LICENSE_NAME = rf"(?:{'|'.join(name for _, name, _ in LICENSE_FAMILIES.values())})\b"
# Phrases that introduce a licence name in a grant.
_GRANT_PREFIX = (
    r"\b(?:(?:licensed|released|distributed|published|available|provided|it|this file) under"
    r"|subject to|governed by|covered by|spdx license identifier|^license)"
)
_FILLER = "(?: (?:the|an?|terms|and conditions|of|gnu|either|both|under)){0,8} "
_MONTH = "(?:january|february|march|april|may|june|july|august|september|october|november|december)"

# Matches a licence grant, capturing from the first licence name to the end of the sentence.
GRANT_PATTERN = rf"{_GRANT_PREFIX}{_FILLER}({_LICENSE_NAME}.*)"
# Matches the separator between licence names in a grant, as in "MIT or the Apache License".
NAME_SEPARATOR_PATTERN = (
    rf"(?:{_GRANT_PREFIX}|\band|\bor(?: at your option)?){_FILLER}(?={_LICENSE_NAME})"
)
# Matches a heading containing only a licence name, version and date, plus an optional URL.
TITLE_PATTERN = (
    rf"^(?:the )?(?:gnu )?({_LICENSE_NAME}"
    rf"(?: (?:[0-9]+|{_MONTH}|license|public|international|universal)){{0,8}})(?: https? .*)?$"
)

# Patterns by sentence identifier, excluding plain grants. The first matching pattern is used.
SENTENCE_PATTERNS = {
    "Denial": r"\b(?:not|never|no longer|previously|formerly)(?: been| be)? "
    "(?:licensed|released|distributed) under",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "this permission notice (?:including the next paragraph )?shall be included in",
    "BoostPermission": "permission is hereby granted free of charge to any person or organization",
    "IscPermission": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted provided",
    "BarePermission": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted$",
    "HistoricalPermission": "permission to use copy modify (?:and distribute|distribute and sell) "
    "this software and its (?:associated )?documentation for any purpose",
    "PsfPermission": "psf hereby grants licensee a nonexclusive royalty free world wide license",
    "ZlibPermission": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "BsdPermission": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "must display the following acknowledge?ment",
    "BsdEndorsement": "to endorse or promote products derived from this software without specific "
    "prior written permission",
    "UnlicenseDedication": "free and unencumbered software released into the public domain",
    "PublicDomain": r"\b(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    # Opening phrases of the full GNU, Apache, Mozilla, Eclipse and Creative Commons licence texts.
    "Terms": "everyone is permitted to copy and distribute verbatim copies"
    "|terms and conditions for use reproduction and distribution"
    "|contributor means each individual or (?:legal )?entity that creates"
    "|commercial use means distribution or otherwise making the covered code available"
    "|accompanying program is provided under the terms of this eclipse public license"
    "|by exercising the licensed rights|is not a law firm and does not provide legal services",
    "NoWarranty": "without (?:any )?warrant(?:y|ies)|disclaims all warranties|implied warranties",
    "AllRightsReserved": r"\ball rights reserved\b",
    "Copyright": r"\bcopyright (?:c |copyright )?[0-9]{4}\b",
}


class LicenseRule(NamedTuple):
    """A licence and the ordered sequence of sentence identifiers used to detect it."""

    license: str
    sentences: tuple[str, ...]


# Applied in order. A match consumes its sentences, so longer rules must precede their prefixes.
TEXT_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        ("BsdPermission", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause", ("BsdPermission", "BsdSource", "BsdBinary", "BsdEndorsement")
    ),
    LicenseRule("BSD-2-Clause", ("BsdPermission", "BsdSource", "BsdBinary")),
    LicenseRule("MIT", ("MitPermission", "MitNotice")),
    LicenseRule("MIT-0", ("MitPermission", "NoWarranty")),
    LicenseRule("BSL-1.0", ("BoostPermission", "NoWarranty")),
    LicenseRule("ISC", ("IscPermission", "NoWarranty")),
    LicenseRule("0BSD", ("BarePermission", "NoWarranty")),
    LicenseRule("HPND", ("HistoricalPermission",)),
    LicenseRule("PSF-2.0", ("PsfPermission",)),
    LicenseRule("Zlib", ("ZlibPermission", "ZlibOrigin")),
    LicenseRule("Unlicense", ("UnlicenseDedication",)),
    LicenseRule("Public-Domain", ("PublicDomain",)),
    LicenseRule("All-Rights-Reserved", ("AllRightsReserved",)),
)


def build_license_name_patterns() -> dict[str, str]:
    """Map each licence to the regex for its name in a ``GRANT_PATTERN`` or ``TITLE_PATTERN`` match.

    The bare family identifier is the fallback when no version is specified.
    """
    filler = (
        "(?: (?:license|[al]?gpl|as published by the free software foundation|either))*"
    )
    patterns = {}
    for family, (_, name, versions) in LICENSE_FAMILIES.items():
        for version in versions:
            versioned = (
                rf"{name}{filler} {version.removesuffix('.0').replace('.', ' ')}\b"
            )
            if family in _GNU:
                patterns[f"{family}-{version}-or-later"] = (
                    versioned + ".{0,50} (?:later|newer|higher)"
                )
            patterns[f"{family}-{version}"] = versioned
        patterns[family] = rf"{name}\b"
    return patterns


def build_license_class_map() -> dict[str, str]:
    classes = {"Public-Domain": "public_domain", "All-Rights-Reserved": "proprietary"}
    for name in build_license_name_patterns():
        family = max(
            (family for family in LICENSE_FAMILIES if name.startswith(family)), key=len
        )
        classes[name] = LICENSE_FAMILIES[family][0]
    return classes
