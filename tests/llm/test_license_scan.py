import re

import pytest

from pagetide.llm import queries
from pagetide.llm.license_rules import FAMILY_RULES, RULES, LicenseRule
from pagetide.llm.license_scan import WORD_PATTERN, scan_licenses
from tests.helpers import assert_rows_equal, get_physical_plan, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows, records

# Synthetic license notices with typical wording, mapped to their expected labels.
LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General\nPublic License, version 3.": ["gpl-3.0"],
    "under the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version": [
        "gpl-2.0-or-later"
    ],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "LGPLv2.1 and GPLv3": ["gpl-3.0", "lgpl-2.1"],
    "SPDX-License-Identifier: MIT OR BSD-3-Clause": ["bsd-3-clause", "mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd-3.0"],
    "cc by cc by": ["cc-by"],
    "All rights reserved. MIT License": ["all-rights-reserved", "mit"],
    "Some rights reserved.": [],
    "Put me on cc by email.": [],
    "Er kam mit dem Zug. The permit license of an Apache 2.0 web server.": [],
    "mit licenseé and émit license": [],
    f"{EDGE_CASE_TEXTS[-1]} Mozilla Public License, v. 2.0": ["mpl-2.0"],
}


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_license_scan(text: str | None) -> list[tuple]:
    """Match every rule against the full text and check all detection pairs for suppression."""
    normalized = " ".join(extract_words(text))
    detections = [
        (rule_index, rule.priority, start, start + match[1].count(" ") + 1)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"(?<![^ ])(?=((?:{rule.pattern})(?![^ ])))", normalized
        )
        for start in [normalized.count(" ", 0, match.start())]
    ]
    rank = {hit: (hit[1], hit[3] - hit[2], -hit[0]) for hit in detections}
    return sorted(
        (
            *hit,
            any(
                other[2] <= hit[2] and other[3] >= hit[3] and rank[other] > rank[hit]
                for other in detections
            ),
        )
        for hit in detections
    )


def test_reports_most_specific_license(spark):
    scanned = scan_licenses(documents(spark, enumerate(LICENSE_NOTICES)))
    assert_rows_equal(
        scanned.select("doc_id", "labels"), enumerate(LICENSE_NOTICES.values())
    )


def test_keyword_prefilter_and_local_suppression_match_brute_force(spark):
    texts = [
        *list(LICENSE_NOTICES)[:-1],
        " ".join(list(LICENSE_NOTICES)[:-1] * 3),
        *EDGE_CASE_TEXTS[:-1],
    ]
    fields = ("rule", "priority", "start", "end", "suppressed")
    for row in records(scan_licenses(documents(spark, enumerate(texts)))):
        actual = sorted(
            tuple(detection[name] for name in fields) for detection in row["detections"]
        )
        assert actual == brute_force_license_scan(texts[row["doc_id"]])


def test_ties_prefer_earlier_rule_and_partial_overlap_does_not_suppress(spark):
    rules = [
        LicenseRule("first", 1, "a b"),
        LicenseRule("second", 1, "a b"),
        LicenseRule("overlapping", 4, "b c"),
    ]
    scanned = scan_licenses(documents(spark, [(1, "a b c"), (2, "a b")]), rules)
    expected = [(["first", "overlapping"], 1.0), (["first"], 0.25)]
    assert_rows_equal(scanned.select("labels", "score"), expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_texts_without_license_notice_have_no_labels(spark, rows):
    expected = [
        (doc_id, len(extract_words(text)), [], [], 0.0) for doc_id, text in rows
    ]
    assert_rows_equal(scan_licenses(documents(spark, rows)), expected)


def test_pattern_must_start_with_literal_keyword():
    with pytest.raises(ValueError, match="whole word"):
        assert LicenseRule("mit", 1, "licen[sc]e mit").keyword


def test_sample_query_locates_license_families_without_python_udfs(spark, sample_dir):
    def build_expected_row(doc_id, text, **_):
        words = extract_words(text)
        phrases = [(rule.pattern.split(), rule.label) for rule in FAMILY_RULES]
        matches = {
            start: label
            for phrase, label in phrases
            for start, word in enumerate(words)
            if word == phrase[0] and words[start : start + len(phrase)] == phrase
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        return (
            doc_id,
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted({*matches.values()})),
        )

    result = queries.document_licenses(spark, sample_dir)
    actual = result.toArrow()
    expected = [
        build_expected_row(**row) for row in read_records(sample_dir, "documents")
    ]
    assert_rows_equal(actual.select(range(6)), expected)
    assert "cc-by,cc-by-nc-4.0" in actual["labels"].to_pylist()
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_long_rules_match_and_suppress_nested_detections(spark):
    text = " ".join(["begin", *["term"] * 60, "end"])
    rules = [
        LicenseRule("long", 2, text),
        LicenseRule("inner", 1, "term"),
        LicenseRule("gap", 3, r"x( \w+){0,70} y"),
    ]
    scanned = scan_licenses(documents(spark, [(1, text), (2, f"x {text} y")]), rules)
    assert_rows_equal(scanned.select("doc_id", "labels"), [(1, ["long"]), (2, ["gap"])])


@pytest.mark.parametrize(
    "pattern", ["a .* b", r"a( \w+)+", "a [a-z ]{2,}", r"a (b c) \1"]
)
def test_rejects_unbounded_patterns(spark, pattern):
    with pytest.raises(ValueError, match="bounded"):
        scan_licenses(documents(spark, []), [LicenseRule("any", 1, pattern)])
