"""Check that the physical query plans scale to a large cluster."""

import re

import pytest

from pagetide.queries.registry import all_queries
from tests.helpers import get_physical_plan

QUERIES = all_queries()

# Covers only queries that execute as a single physical plan.
EXPECTED_SHUFFLE_COUNTS = {
    "links_lenient": 0,
    "link_pattern_differences": 0,
    "list_objects": 0,
    "ip_features": 0,
    "top_out_links": 0,
    "links_strict": 1,
    "link_target_counts": 1,
    "parse_requests": 1,
    "request_timings": 1,
    "oversize_request_values": 1,
    "daily_outcomes": 1,
    "top_linked_pages": 2,
    "page_degrees": 2,
    "top_countries": 2,
    "dataset_profile": 2,
    "reconcile_forbidden_requests": 2,
    "approx_distinct_clients": 2,
    "approx_hourly_latency": 2,
    "run_summary": 2,
    "country_audience": 3,
    "outage_episodes": 3,
    "return_visitors": 3,
    "zone_failover_gaps": 3,
}


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_query_runs_in_jvm_with_expected_shuffle_count(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|rangepartitioning", plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "links_strict",
        "links_lenient",
        "top_linked_pages",
        "page_degrees",
        "top_bigrams",
    ],
)
def test_page_filter_is_pushed_down_and_regex_runs_once(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == plan_text.count("regexp_extract_all") == 1
    assert "StringStartsWith(object_name,site/)" in plan_text
    assert "ReadSchema: struct<object_name:string,body:string>" in plan_text


def test_alerts_are_parsed_once(plan):
    assert plan("reconcile_forbidden_requests").count("from_json") == 1


def test_request_classification_prunes_body_column(plan):
    assert "body" not in plan("route_errors")


def test_reports_prune_unused_columns(plan):
    assert "EqualTo(is_banned,1)], ReadSchema: struct<is_banned:int>" in plan(
        "banned_count"
    )
    assert "ReadSchema: struct<country:string>" in plan("top_countries")


@pytest.mark.parametrize(
    "name", ["top_linked_pages", "host_top_bigrams", "top_failing_files"]
)
def test_top_n_applies_partial_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))
