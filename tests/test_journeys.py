"""Test visitor routes and page transitions, including client IPs that span multiple blocks."""

from datetime import UTC, datetime, timedelta

import pytest

from pagetide.operators import journeys, visits
from pagetide.queries import links, logs
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import BROWSE_LOG, STRING, STRINGS, schema_of
from tests import brute_force
from tests.awkward import at
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_records,
    collect_rows,
    run_sql,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (logs.visit_funnels, logs.VISIT_FUNNELS_SQL),
        (links.link_click_through, links.LINK_CLICK_THROUGH_SQL),
    ],
    ids=["routes", "moves"],
)
def test_visits_can_span_multiple_blocks(
    spark, awkward_dir, no_broadcast, monkeypatch, query, statement
):
    monkeypatch.setattr("pagetide.operators.timelines.BLOCK_ROWS", 9)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)


def test_session_gap_and_min_visits_are_configurable(spark):
    page_views = [(0, "/a"), (1, "/a"), (61, "/b"), (122, "/a")]
    log_df = create_local_df(
        spark, [(s, at(s), "10.0.0.1", 0, path) for s, path in page_views], BROWSE_LOG
    )
    routes_df = journeys.common_routes(log_df, gap=timedelta(minutes=1), min_visits=1)
    assert_rows_equal(
        routes_df.select("route", "first_id"), [("/a > /b", 0), ("/a", 122)]
    )

    graph_df = create_local_df(
        spark, [("a", []), ("b", ["a"])], schema_of(page=STRING, links=STRINGS)
    )
    transitions_df = journeys.click_through_stats(
        graph_df, log_df, pause=timedelta(minutes=1)
    )
    assert_rows_equal(transitions_df, [("a", "b", 0, 1, 1.0), ("b", "a", 1, 0, None)])


@pytest.mark.queries("pagerank_by_clicks")
def test_pagerank_by_clicks(results, data_dir):
    bodies = {
        row["object_name"]: row["body"]
        for row in read_records(data_dir, "site_objects")
    }
    graph = brute_force.build_site_graph(bodies)
    click_graph = {page: list(targets) for page, targets in graph.items()}
    inbound_clicks = dict.fromkeys(graph, 0)
    transitions = collect_rows(run_sql(data_dir, links.LINK_CLICK_THROUGH_SQL))
    for source, target, link_count, transition_count, _ in transitions:
        if link_count:
            click_graph[source] += [target] * transition_count
            inbound_clicks[target] += transition_count
    base_scores, weighted_scores = (
        brute_force.pagerank(g)[0] for g in (graph, click_graph)
    )
    expected = [
        (page, inbound_clicks[page], base_scores[page], weighted_scores[page])
        for page in graph
    ]
    assert_rows_equal(results["pagerank_by_clicks"], expected)


def test_rank_by_clicks_splits_hot_pages_and_ignores_reloads_and_unlinked_transitions(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr("pagetide.operators.pagerank.ROW_LINKS", 4)
    graph = {"a": ["a", "b", "b", "c", "gone"], "b": [], "c": ["a"]}
    page_views = [
        (s, at(s), "10.0.0.1", 0, f"/{page}") for s, page in enumerate("aab" * 20)
    ]
    graph_df = create_local_df(
        spark, list(graph.items()), schema_of(page=STRING, links=STRINGS)
    )
    ranked_df = journeys.rank_by_clicks(
        graph_df, create_local_df(spark, page_views, BROWSE_LOG), damping=0.5
    )

    click_graph = graph | {"a": graph["a"] + ["b"] * 20}
    base_scores, weighted_scores = (
        brute_force.pagerank(g, damping=0.5)[0] for g in (graph, click_graph)
    )
    assert_rows_equal(
        ranked_df,
        [
            (page, 20 * (page == "b"), base_scores[page], weighted_scores[page])
            for page in graph
        ],
    )


def test_cohort_is_utc_week_of_first_served_request(spark):
    monday = datetime(2025, 3, 3, tzinfo=UTC)
    week = timedelta(weeks=1)
    page_views = [
        (monday + week - timedelta(milliseconds=1), "10.0.0.1", 0),
        (monday + week, "10.0.0.1", 0),
        *[(monday + 3 * week, "10.0.0.2", 0)] * 2,
        (monday, "10.0.0.2", 0),
        (monday, "10.0.0.3", 1),
        (monday + week, "10.0.0.3", 0),
        (monday, "", 0),
    ]
    log_df = create_local_df(
        spark, [(n, *view, "/") for n, view in enumerate(page_views)], BROWSE_LOG
    )
    first_week = monday.date()
    second_week = (monday + week).date()
    expected = [
        (first_week, 0, 2, 2, 1.0),
        (first_week, 1, 1, 2, 0.5),
        (first_week, 3, 1, 2, 0.5),
    ]
    assert_rows_equal(
        visits.weekly_retention(log_df), [*expected, (second_week, 0, 1, 1, 1.0)]
    )
