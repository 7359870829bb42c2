import random
import re

import pytest

from pagetide.llm import queries
from pagetide.llm.url_filter import RULE_SCHEMA, apply_url_rules, parse_rules
from pagetide.runtime.session import default_settings
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import add_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "HTTP://WWW.Example.COM/en/x?y=/z#w",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://É.example.net/es/\n",
    "http://a.net?x=://b.com/",
    "http://example.com./en/",
    "http://" + "a." * 5000 + "net/fr/" + "x" * 100_000,
]


def pages(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def judged(page_id, url, rules) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_nested_rules_across_range_partitions_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "a-b", "ab"], k=rng.randint(1, 3)))

    def generate_path(max_length: int) -> str:
        return ("/" + "".join(rng.choices("x/é\U0010ffff", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path(5))
        for _ in range(300)
    ]
    rules = [rule for rule in rules if len(rule[1] + rule[2]) > 2]
    urls = [f"http://{generate_host()}{generate_path(7)}" for _ in range(2000)] + [
        "http://a.b/x"
    ] * 1000
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rules_df = spark.createDataFrame(rules, RULE_SCHEMA)
        result = apply_url_rules(pages(spark, enumerate(urls)), rules_df)
    assert_rows_equal(result, [judged(*row, rules) for row in enumerate(urls)])


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    rules_df = parse_rules(spark, queries.URL_RULES)
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (5, EDGE_CASE_URLS[5]),
        (None, "http://example.com/en/"),
    ]
    expected = [judged(*row, collect_rows(rules_df)) for row in rows]
    assert_rows_equal(apply_url_rules(pages(spark, rows), rules_df), expected)


def test_handles_edge_case_rules(spark):
    rules = [("allow", "A.org", None), ("block", None, "/"), (None, "b.org", "/")]
    pages_df = pages(spark, [(1, "http://a.org"), (2, "http://b.org/")])
    result = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default="block"
    )
    assert_rows_equal(
        result.select("rule", "verdict"), [("a.org", "allow"), (None, "block")]
    )
    with pytest.raises(ValueError, match="must begin"):
        parse_rules(spark, ["deny a.org/"])


@pytest.mark.parametrize(
    "rows", [[], [(1, "http://a.org/")]], ids=["no pages", "a page"]
)
def test_empty_rule_set_allows_all_urls(spark, rows):
    result = apply_url_rules(pages(spark, rows), parse_rules(spark, []))
    assert_rows_equal(result, [judged(*row, []) for row in rows])


def test_page_verdicts_match_sql_without_python_udfs_or_nested_loop_joins(
    spark, sample_dir
):
    result = queries.page_verdicts(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries.PAGE_VERDICTS_SQL)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result))
