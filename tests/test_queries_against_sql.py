"""Check query columns, types and rows against the DuckDB reference SQL, where one exists."""

import sys

import pytest

from pagetide.queries.registry import all_queries
from tests.helpers import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize(
    "name",
    [pytest.param(name, marks=pytest.mark.queries(name)) for name in SQL_STATEMENTS],
)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_matches_sql(results[name], data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "resolve_links",
        "broken_link_report",
        "upload_link_changes",
        "classify_balanced_requests",
        "denormalize_requests",
        "stage_latency_by_zone",
        "encode_features",
        "traffic_report",
    ],
)
def test_query_matches_reference_sql_with_large_data_strategies(
    spark, sample_dir, no_broadcast, monkeypatch, name
):
    monkeypatch.setattr("pagetide.operators.joins.SAMPLED_SHARE", 0.5)
    monkeypatch.setattr("pagetide.operators.ranking.TASK_ROWS", 5)
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, SQL_STATEMENTS[name]
    )
