"""Signature rules for detecting license notices.

Each pattern is a regular expression over lowercase words separated by single spaces, so
'Apache-2.0' is matched as ``apache 2 0``. The first word of a pattern is its keyword, and the rule
is evaluated only where that keyword occurs.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Rule priorities, from a passing mention (lowest) to verbatim license text (highest).
MENTION = 40
NAME = 60
VERSION = 80
VARIANT = 90
WORDING = 100

# Tokenizes a pattern, classifying each token by its effect on how many spaces can be matched.
_REGEX_TOKEN_PATTERN = re.compile(
    r"""
      \[\^\ \] | \[(?:[\w-]|\\[dw])+\] | \\[bdwS]
    | (?P<reference> \\[1-9k] )
    | (?P<space> [ .] | \[(?:\\.|[^]])+\] | \\[pPxN]\{[^}]*\} | \\(?:x..|u....|0[0-7]+|.) )
    | (?P<endless> [*+] | \{\d+,\} )
    | \{ (?:\d+,)? (?P<most> \d+ ) \}
    | .
    """,
    re.VERBOSE | re.DOTALL,
)


class LicenseRule(NamedTuple):
    """A rule that detects ``label``. An unlabeled rule only suppresses matches within its span."""

    label: str | None
    priority: int
    pattern: str

    @property
    def keyword(self) -> str:
        first_word = re.match(r"[^\W_]+(?= |\( |\(\?[=!] |$)", self.pattern)
        if not first_word:
            raise ValueError(
                f"a pattern must begin with a whole word: {self.pattern!r}"
            )
        return first_word[0]

    @property
    def reach(self) -> int:
        """Upper bound on the words the pattern can inspect. Raises ``ValueError`` if unbounded."""
        group_spaces, last_spaces = [0], 0
        for token in _REGEX_TOKEN_PATTERN.finditer(self.pattern):
            if token["reference"] or (token["endless"] and last_spaces):
                raise ValueError(
                    f"a pattern must span a bounded number of words: {self.pattern!r}"
                )
            if token[0] == "(":
                group_spaces.append(0)
            if token["most"]:
                group_spaces[-1] += last_spaces * (int(token["most"]) - 1)
            else:
                last_spaces = (
                    group_spaces.pop()
                    if token[0] == ")"
                    else int(token["space"] is not None)
                )
                group_spaces[-1] += last_spaces
        return group_spaces[0] + 1


# Unversioned names of the four most common license families.
FAMILY_RULES = (
    LicenseRule("gpl", NAME, "gnu general public license"),
    LicenseRule("apache", NAME, "apache license"),
    LicenseRule("cc-by", NAME, "cc by"),
    LicenseRule("mit", NAME, "mit license"),
)

LICENSE_PATTERN = "licen[sc]e"
PUBLISHED_BY_FSF_PATTERN = (
    "( as published by the free software foundation( inc)?( either)?)?"
)
OR_LATER_PATTERN = (
    f"( of the {LICENSE_PATTERN})? or( at your option)?( any)? (later|newer|higher)"
)

# Versioned license families as (label, versions, full names, short names).
# A full name matches on its own; a short name must be followed by a version or the word 'license'.
VERSIONED_LICENSES = (
    ("gpl", "1.0 2.0 3.0", [f"gnu (general public {LICENSE_PATTERN}|gpl)"], ["gpl"]),
    (
        "lgpl",
        "2.0 2.1 3.0",
        [f"gnu ((lesser|library)( general)? public {LICENSE_PATTERN}|lgpl)"],
        ["lgpl", "lesser general public"],
    ),
    (
        "agpl",
        "1.0 3.0",
        [f"gnu (affero( general)? public {LICENSE_PATTERN}|agpl)"],
        ["agpl", "affero (general public|gpl)"],
    ),
    (
        "gfdl",
        "1.1 1.2 1.3",
        [f"gnu (free documentation {LICENSE_PATTERN}|fdl)"],
        ["gfdl"],
    ),
    ("apache", "1.0 1.1 2.0", [f"apache( software)? {LICENSE_PATTERN}"], ["apache"]),
    ("mpl", "1.0 1.1 2.0", [f"mozilla public {LICENSE_PATTERN}"], ["mpl"]),
    ("epl", "1.0 2.0", [f"eclipse public {LICENSE_PATTERN}"], ["epl"]),
    ("eupl", "1.0 1.1 1.2", [f"european union public {LICENSE_PATTERN}"], ["eupl"]),
    (
        "cddl",
        "1.0 1.1",
        [f"common development and distribution {LICENSE_PATTERN}"],
        ["cddl"],
    ),
    ("cpl", "1.0", [f"common public {LICENSE_PATTERN}"], []),
    ("artistic", "1.0 2.0", [f"perl artistic {LICENSE_PATTERN}"], []),
    ("afl", "2.0 2.1 3.0", [f"academic free {LICENSE_PATTERN}"], []),
    ("osl", "2.0 2.1 3.0", [f"open software {LICENSE_PATTERN}"], ["osl"]),
    ("ecl", "1.0 2.0", [f"educational community {LICENSE_PATTERN}"], []),
    ("lppl", "1.2 1.3", [f"latex project public {LICENSE_PATTERN}"], ["lppl"]),
    ("ofl", "1.0 1.1", [f"sil open font {LICENSE_PATTERN}"], ["ofl"]),
    ("bsl", "1.0", [f"boost software {LICENSE_PATTERN}"], []),
    ("busl", "1.1", [f"business source {LICENSE_PATTERN}"], ["busl"]),
    ("sspl", "1.0", [f"server side public {LICENSE_PATTERN}"], ["sspl"]),
    ("upl", "1.0", [f"universal permissive {LICENSE_PATTERN}"], []),
    ("odbl", "1.0", [f"open database {LICENSE_PATTERN}"], ["odbl"]),
    ("ogl", "1.0 2.0 3.0", [f"open government {LICENSE_PATTERN}"], []),
    ("cecill", "2.0 2.1", [], ["cecill"]),
    ("cc0", "1.0", ["cc0", "creative commons (zero|cc0)"], []),
)

NON_COMMERCIAL = "(nc|non ?commercial)"
SHARE_ALIKE = "(sa|share ?alike)"
NO_DERIVATIVES_PATTERN = "(nd|no ?deriv(s|atives|ative works))"
# Creative Commons licenses mapped to patterns for the terms that follow 'attribution'.
CC_TERM_PATTERNS = {
    "cc-by": "",
    "cc-by-sa": f" {SHARE_ALIKE}",
    "cc-by-nd": f" {NO_DERIVATIVES_PATTERN}",
    "cc-by-nc": f" {NON_COMMERCIAL}",
    "cc-by-nc-sa": f" {NON_COMMERCIAL} {SHARE_ALIKE}",
    "cc-by-nc-nd": f" {NON_COMMERCIAL} {NO_DERIVATIVES_PATTERN}",
}
CC_NAME_PATTERNS = (
    "cc by",
    "creative commons( cc)? (attribution|by)",
    "creativecommons org licenses by",
)
CC_VERSIONS = "2.0 2.5 3.0 4.0"

STANDALONE_RULES = (
    # Excerpts from license texts and their standard headers.
    LicenseRule(
        "mit",
        WORDING,
        "permission is hereby granted free of charge to any person obtaining",
    ),
    LicenseRule(
        "mit",
        VARIANT,
        "permission notice shall be included in all copies or substantial",
    ),
    LicenseRule(
        "bsl-1.0",
        WORDING,
        "permission is hereby granted free of charge to any person or",
    ),
    LicenseRule(
        "isc",
        WORDING,
        "permission to use copy modify and( or)? distribute this software for",
    ),
    LicenseRule("bsd", WORDING, "redistribution and use in source and binary forms"),
    LicenseRule(
        "bsd-3-clause",
        WORDING,
        "endorse or promote products derived from this software",
    ),
    LicenseRule(
        "bsd-4-clause",
        WORDING,
        "advertising materials mentioning features or use of this",
    ),
    LicenseRule(
        "zlib", WORDING, "altered source versions must be plainly marked as such"
    ),
    LicenseRule(
        "unlicense", WORDING, "unencumbered software released into the public domain"
    ),
    LicenseRule(
        "beerware",
        WORDING,
        "retain this notice you can do whatever you want with this stuff",
    ),
    LicenseRule("json", WORDING, "software shall be used for good not evil"),
    LicenseRule(
        "fsfap",
        WORDING,
        "copying and distribution of this file with or without modification",
    ),
    LicenseRule(
        "apache-2.0",
        WORDING,
        "licensed to the apache software foundation asf under one or more",
    ),
    LicenseRule("artistic", VARIANT, "terms as perl itself"),
    # License URLs.
    LicenseRule("apache-2.0", VARIANT, "apache org licenses license 2 0"),
    LicenseRule("mit", VARIANT, "opensource org licenses? mit"),
    LicenseRule("gpl", NAME, "gnu org (licenses|copyleft) gpl"),
    LicenseRule("lgpl", NAME, "gnu org (licenses|copyleft) (lgpl|lesser)"),
    LicenseRule("agpl", NAME, "gnu org licenses agpl"),
    LicenseRule("gfdl", NAME, "gnu org (licenses|copyleft) fdl"),
    LicenseRule("cc0-1.0", VARIANT, "creativecommons org publicdomain zero 1 0"),
    LicenseRule("public-domain", VARIANT, "creativecommons org publicdomain mark"),
    LicenseRule("unlicense", VARIANT, "unlicense org"),
    # License names without a version series.
    LicenseRule("mit", NAME, "mit( x11| expat| style)? licen[sc]ed?"),
    LicenseRule("mit", NAME, f"expat {LICENSE_PATTERN}"),
    LicenseRule("mit", VARIANT, "spdx license identifier mit(?! 0)"),
    LicenseRule("mit", MENTION, "license mit(?! 0)"),
    LicenseRule("mit-0", VARIANT, f"mit (no attribution|0 {LICENSE_PATTERN})"),
    LicenseRule("mit-0", VARIANT, "spdx license identifier mit 0"),
    LicenseRule("isc", NAME, f"isc {LICENSE_PATTERN}"),
    LicenseRule("isc", VARIANT, "spdx license identifier isc"),
    LicenseRule("zlib", NAME, f"zlib( libpng)? {LICENSE_PATTERN}"),
    LicenseRule("zlib", VARIANT, "spdx license identifier zlib"),
    LicenseRule("bsd", NAME, "bsd( style)? licen[sc]ed?"),
    LicenseRule("0bsd", VERSION, "0bsd"),
    LicenseRule("0bsd", VERSION, "bsd zero clause"),
    LicenseRule("bsd-2-clause", VERSION, "bsd (2|two) clause"),
    LicenseRule("bsd-2-clause", VERSION, f"simplified bsd {LICENSE_PATTERN}"),
    LicenseRule("bsd-2-clause", VERSION, f"freebsd {LICENSE_PATTERN}"),
    LicenseRule("bsd-3-clause", VERSION, "bsd (3|three) clause"),
    LicenseRule("bsd-3-clause", VERSION, f"modified bsd {LICENSE_PATTERN}"),
    LicenseRule("bsd-3-clause", VERSION, f"revised bsd {LICENSE_PATTERN}"),
    LicenseRule("bsd-4-clause", VERSION, "bsd (4|four) clause"),
    LicenseRule(
        "artistic-1.0", VERSION, f"artistic( {LICENSE_PATTERN})?( version)? 1 0"
    ),
    LicenseRule(
        "artistic-2.0", VERSION, f"artistic( {LICENSE_PATTERN})?( version)? 2 0"
    ),
    LicenseRule("unlicense", NAME, "unlicense"),
    LicenseRule("wtfpl", NAME, "wtfpl"),
    LicenseRule("beerware", NAME, f"beerware {LICENSE_PATTERN}"),
    LicenseRule("psf", NAME, f"python software foundation {LICENSE_PATTERN}"),
    LicenseRule("postgresql", NAME, f"postgresql {LICENSE_PATTERN}"),
    LicenseRule("openssl", NAME, f"openssl {LICENSE_PATTERN}"),
    LicenseRule("ncsa", NAME, f"ncsa open source {LICENSE_PATTERN}"),
    LicenseRule("ms-pl", NAME, f"microsoft public {LICENSE_PATTERN}"),
    LicenseRule("ms-rl", NAME, f"microsoft reciprocal {LICENSE_PATTERN}"),
    LicenseRule("elastic-2.0", VERSION, f"elastic {LICENSE_PATTERN} (2 0|v2)"),
    LicenseRule("polyform-noncommercial", NAME, "polyform noncommercial"),
    LicenseRule("commons-clause", NAME, f"commons clause {LICENSE_PATTERN} condition"),
    LicenseRule("odc-by", NAME, f"open data commons attribution {LICENSE_PATTERN}"),
    LicenseRule("pddl", NAME, f"public domain dedication and {LICENSE_PATTERN}"),
    LicenseRule("cdla", NAME, f"community data {LICENSE_PATTERN} agreement"),
    LicenseRule("openrail", NAME, "openrail"),
    # Public domain dedications and notices that grant no license.
    LicenseRule("public-domain", NAME, "released (in|into|to) the public domain"),
    LicenseRule("public-domain", NAME, "dedicated to the public domain"),
    LicenseRule("public-domain", NAME, "placed (in|into) the public domain"),
    LicenseRule("all-rights-reserved", MENTION, "rights reserved"),
    LicenseRule("all-rights-reserved", MENTION, "rechte vorbehalten"),
    LicenseRule("all-rights-reserved", MENTION, "droits r[eéÉ]serv[eéÉ]s"),
    LicenseRule("all-rights-reserved", MENTION, "derechos reservados"),
    LicenseRule("all-rights-reserved", MENTION, "direitos reservados"),
    LicenseRule("all-rights-reserved", MENTION, "diritti riservati"),
    LicenseRule("proprietary", NAME, "proprietary and confidential"),
    LicenseRule("proprietary", NAME, "confidential and proprietary"),
    LicenseRule(
        "proprietary",
        NAME,
        r"unauthorized (copying|reproduction)( \S+){0,10} prohibited",
    ),
    LicenseRule(
        "proprietary",
        NAME,
        r"reproduced( \S+){0,12} without( the)?( prior)? written permission",
    ),
    # Suppression rules for known false positives.
    LicenseRule(None, NAME, "some rights reserved"),
    LicenseRule(None, NAME, "no rights reserved"),
    LicenseRule(None, NAME, "certains droits r[eéÉ]serv[eéÉ]s"),
    LicenseRule(None, NAME, "algunos derechos reservados"),
    LicenseRule(None, VARIANT, "cc by (e ?mail|default|mistake|accident)"),
    LicenseRule(None, VARIANT, r"apache [12] [01]( \d+)? (web |http )?server"),
)


def _generate_versioned_rules(
    label: str, name: str, versions: str, priority: int
) -> Iterator[LicenseRule]:
    """Yield one rule per version, matching ``name`` followed by e.g. 'version 2', 'v2.0' or '2.0'."""
    for version in versions.split():
        major, minor = version.split(".")
        major_minor = f"{major} {minor}"
        major_only = rf"|(version |v ?){major}(?! [1-9]\b)" if minor == "0" else ""
        pattern = f"{name}( {LICENSE_PATTERN})?{PUBLISHED_BY_FSF_PATTERN} ((version |v ?)?{major_minor}{major_only})"
        yield LicenseRule(f"{label}-{version}", priority, pattern)


def _generate_all_rules() -> Iterator[LicenseRule]:
    yield from FAMILY_RULES
    yield from STANDALONE_RULES
    for label, versions, full_names, short_names in VERSIONED_LICENSES:
        yield from (LicenseRule(label, NAME, name) for name in full_names)
        yield from (
            LicenseRule(label, NAME, f"{name} {LICENSE_PATTERN}d?")
            for name in short_names
        )
        versioned_rules = [
            rule
            for name in full_names + short_names
            for rule in _generate_versioned_rules(label, name, versions, VERSION)
        ]
        if label.endswith("gpl"):
            for version in versions.split():
                version_pattern = version.replace(".0", r"( 0|(?! [1-9]\b))").replace(
                    ".", " "
                )
                versioned_rules.append(
                    LicenseRule(
                        f"{label}-{version}", VERSION, f"{label}v{version_pattern}"
                    )
                )
            for rule in versioned_rules:
                yield LicenseRule(
                    f"{rule.label}-or-later", VARIANT, rule.pattern + OR_LATER_PATTERN
                )
        yield from versioned_rules
    for label, terms in CC_TERM_PATTERNS.items():
        # Each additional term raises the priority, so the more specific license takes precedence.
        priority_boost = label.count("-") - 1
        for name in CC_NAME_PATTERNS:
            yield LicenseRule(label, NAME + priority_boost, name + terms)
            yield from _generate_versioned_rules(
                label, name + terms, CC_VERSIONS, VERSION + priority_boost
            )


RULES = tuple(dict.fromkeys(_generate_all_rules()))
