"""Detect license notices with ordered signature rules, using only built-in DataFrame functions.

A rule's regex is evaluated only where its keyword occurs, on a bounded window of words, so hundreds
of rules cost little more than tokenizing the text. All work is row-local and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    exists,
    flatten,
    get,
    greatest,
    inline_outer,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    size,
    struct,
    transform,
    when,
)

from pagetide.functions.binding import bind_once
from pagetide.llm.license_rules import RULES, LicenseRule
from pagetide.llm.tables import ascii_lower, text_or_empty
from pagetide.runtime.literals import nested_literal

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan each document for license notices.

    Returns ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each input row.

    Each detection holds its ``rule`` index, ``label``, ``priority``, zero-based word offsets
    ``start`` (inclusive) and ``end`` (exclusive), and a ``suppressed`` flag. A detection is
    suppressed if it is contained in one that takes precedence: higher priority first, then longer
    span, then earlier rule. ``labels`` holds the sorted, distinct labels of the unsuppressed
    detections, and ``score`` is their highest priority divided by the highest priority of any rule.

    The full ``text`` is scanned. Null or empty text has no words, no labels and a score of 0.
    Duplicate rows and null ids are scanned normally. Other columns are dropped, and empty input
    returns no rows. Rules may be of any length, but an unbounded rule raises ``ValueError``.
    """
    max_reach = max((rule.reach for rule in rules), default=1)

    def scan_words(words: Column) -> Column:
        detections = bind_once(
            _detections_by_position(words, rules),
            partial(_apply_suppression, max_reach),
        )
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
    scanned_df = docs.select(
        "doc_id", inline_outer(transform(array(words), scan_words))
    )
    active_detections = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    max_priority = max((rule.priority for rule in rules), default=1)
    return scanned_df.withColumns(
        {
            "labels": array_sort(array_distinct(active_detections.label)),
            "score": coalesce(
                array_max(active_detections.priority) / max_priority, lit(0.0)
            ),
        }
    )


def _detections_by_position(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return an array of detections for each word position where a match starts, in text order."""
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        anchored = {"rule": rule_index, "pattern": f"^(?:{rule.pattern})(?![^ ])"}
        rules_by_keyword[rule.keyword].append(rule._asdict() | anchored)
    map_type = "map<string, array<struct<rule: int, label: string, priority: int, pattern: string>>>"
    rule_lookup = nested_literal(rules_by_keyword, map_type)
    keyword_reach = {
        word: max(rules[spec["rule"]].reach for spec in specs)
        for word, specs in rules_by_keyword.items()
    }
    max_reach = max(keyword_reach.values(), default=1)

    def extract_passage(start: Column, length: int) -> Column:
        return array_join(F.slice(words, start + 1, length), " ")

    def matches_any_rule(word: Column, start: Column) -> Column:
        """Prefilter with one compiled regex per keyword to avoid testing each rule on common words."""
        is_match = when(~word.isin(*rules_by_keyword), False)
        for keyword, specs in rules_by_keyword.items():
            combined_pattern = "|".join(
                spec["pattern"].removeprefix("^") for spec in specs
            )
            passage = extract_passage(start, keyword_reach[keyword])
            is_match = is_match.when(
                word == keyword, passage.rlike(f"^(?:{combined_pattern})")
            )
        return is_match

    def find_detections(start: Column, passage: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            length = regexp_count(regexp_substr(passage, rule.pattern), lit("[^ ]+"))
            fields = (rule[name].alias(name) for name in ("rule", "label", "priority"))
            return struct(*fields, start.alias("start"), (start + length).alias("end"))

        candidates = transform(rule_lookup[get(words, start)], apply_rule)
        return F.filter(candidates, lambda candidate: candidate.end.isNotNull())

    match_starts = transform(
        words, lambda word, start: when(matches_any_rule(word, start), start)
    )
    return transform(
        array_compact(match_starts),
        lambda start: bind_once(
            extract_passage(start, max_reach),
            lambda passage: find_detections(start, passage),
        ),
    )


def _apply_suppression(reach: int, by_place: Column) -> Column:
    """Flatten the per-position detections and add a ``suppressed`` flag to each.

    A containing detection starts at most ``reach`` positions earlier, which bounds the lookback.
    """

    def get_precedence(detection: Column) -> Column:
        return array(
            detection.priority, detection.end - detection.start, -detection.rule
        )

    def flag_suppressed(detection: Column, candidates: Column) -> Column:
        is_suppressed = exists(
            candidates,
            lambda other: (other.end >= detection.end)
            & (get_precedence(other) > get_precedence(detection)),
        )
        return detection.withField("suppressed", is_suppressed)

    def resolve_position(detections: Column, position: Column) -> Column:
        window_start = greatest(position - reach, lit(0))
        return bind_once(
            flatten(F.slice(by_place, window_start + 1, position - window_start + 1)),
            lambda candidates: transform(
                detections, lambda detection: flag_suppressed(detection, candidates)
            ),
        )

    return flatten(transform(by_place, resolve_position))
