"""Test column expressions against Python's standard library on generated text."""

import re
import unicodedata
from datetime import UTC, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, struct

from pagetide.functions import html, http, text, timestamps
from pagetide.operators.alerts import rejected_alerts, parse_valid_alerts
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import ALERT_MESSAGES, STRING, TIMESTAMP, schema_of
from tests import brute_force
from tests.awkward import make_anchor_tags, at
from tests.helpers import truncate_to_hour, collect_rows

# Keep the example count low: each one is a full column of values and triggers a Spark job.
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def text_lists_strategy(*fragments: str):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=10).map("".join)
    return st.lists(text_strategy, min_size=150, max_size=150)


def evaluate_expression(spark, expression, values, data_type=STRING) -> list:
    df = create_local_df(
        spark, [(value,) for value in values], schema_of(value=data_type)
    )
    return [row[0] for row in collect_rows(df.select(expression(col("value"))))]


def test_link_extraction_preserves_order_and_duplicates(spark):
    pages = [make_anchor_tags(42, 100), "no anchors", make_anchor_tags(5, 5, 3), None]
    actual = evaluate_expression(
        spark,
        lambda body: html.extract_link_targets(body, html.STRICT_LINK_PATTERN),
        pages,
    )
    assert actual == [["42.html", "100.html"], [], ["5.html", "5.html", "3.html"], []]


def test_only_lenient_pattern_ignores_case_and_whitespace(spark):
    pages = ['<a href="1.html">', '<A\n\u2003HREF="2.HTML">', "<a HREF='3.html'>"]
    strict = evaluate_expression(
        spark,
        lambda body: html.extract_link_targets(body, html.STRICT_LINK_PATTERN),
        pages,
    )
    lenient = evaluate_expression(
        spark,
        lambda body: html.extract_link_targets(body, html.LENIENT_LINK_PATTERN),
        pages,
    )
    assert strict == [[], [], []]
    assert lenient == [["1.html"], ["2.HTML"], []]


@few_examples
@given(
    pages=text_lists_strategy(
        "<", ">", "<p>", "a", "Bc", " ", "\n", "é", "İ", "\u212a", "1", "$1", "🙂"
    )
)
def test_words_extracts_alphabetic_tokens_outside_tags(spark, pages):
    expected = [
        re.findall("[a-z]+", re.sub("<[^>]+>", " ", page).lower()) for page in pages
    ]
    assert evaluate_expression(spark, html.words, pages) == expected


def test_words_handles_unclosed_tags_in_linear_time(spark):
    assert evaluate_expression(
        spark, lambda body: size(html.words(body)), ["a<" * 500_000]
    ) == [500_000]


@few_examples
@given(
    targets=text_lists_strategy(
        *[
            "/",
            "?",
            "?file=",
            "&",
            "file",
            "%66ile",
            "=",
            "+",
            "%",
            "%2",
            "%2F",
            "%2B",
            "%3F",
        ],
        *["%C3", "%A9", "%ED", "%a0", "%F0%9F", "%E0", "%80", "é", "a", "\n"],
    )
)
def test_file_name_decoding_matches_urllib(spark, targets):
    expected = [brute_force.decode_file_name(target) for target in targets]
    assert evaluate_expression(spark, http.decoded_file_name, targets) == expected


@few_examples
@given(
    payloads=text_lists_strategy(
        *[
            "{",
            "}",
            "{}",
            "[",
            "]",
            ",",
            ":",
            '"',
            '{"country":',
            '"x"',
            "null",
            "1",
            " ",
            "\\",
        ]
    )
)
def test_alert_payload_validation_matches_json_module(spark, payloads):
    rows = [
        (message_id, at(0), payload.encode())
        for message_id, payload in enumerate(payloads)
    ]
    messages_df = create_local_df(spark, rows, ALERT_MESSAGES)
    outcomes = [
        (row[0], row[2:]) for row in collect_rows(parse_valid_alerts(messages_df))
    ]
    outcomes += [
        (row[0], row[-1]) for row in collect_rows(rejected_alerts(messages_df))
    ]
    assert sorted(outcomes) == [
        (row[0], brute_force.parse_alert(row[2])) for row in rows
    ]


@few_examples
@given(
    names=text_lists_strategy(
        "a", "A", "á", "Á", "a\u0301", "İ", "Ặ", "ß", "Й", "ά", " ", "\u00a0", "한"
    )
)
def test_fold_only_lowercases_and_strips_accents(spark, names):
    def reference_fold(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name.lower())
        base_chars = [
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ]
        return unicodedata.normalize("NFC", "".join(base_chars))

    assert evaluate_expression(spark, text.fold, names) == [
        reference_fold(name) for name in names
    ]


def test_fold_normalizes_variants_without_merging_distinct_words(spark):
    folded = evaluate_expression(
        spark, text.fold, ["Iran", "iran", "Irán", "미국", "몽골"]
    )
    assert folded == ["iran", "iran", "iran", "미국", "몽골"]


@few_examples
@given(values=text_lists_strategy("\\", "x", "0a", "5c", "\\x0d", "\n", "\r", "é"))
def test_escaped_text_is_single_line_and_round_trips(spark, values):
    lines = evaluate_expression(spark, text.escape_line_breaks, values)
    assert not re.search("[\n\r]", "".join(lines))
    assert evaluate_expression(spark, text.unescape_line_breaks, lines) == values


@few_examples
@given(
    instants=st.lists(
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        min_size=50,
    )
)
def test_timestamp_functions_use_utc(spark, instants):
    def build_timestamp_struct(instant):
        hour = timestamps.floor_timestamp(instant, timestamps.HOUR)
        return struct(
            timestamps.format_utc_timestamp(instant),
            timestamps.to_utc_date(instant),
            hour,
        )

    assert [
        tuple(row.values())
        for row in evaluate_expression(
            spark, build_timestamp_struct, instants, TIMESTAMP
        )
    ] == [
        (ts.isoformat(timespec="microseconds"), ts.date(), truncate_to_hour(ts))
        for ts in instants
    ]
