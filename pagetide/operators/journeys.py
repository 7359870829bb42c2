"""Clickstream analysis: the routes visitors take through the site and the links they follow.

Requests are ordered globally by client IP, timestamp and ID, so traffic from a continuously active
client, such as a gateway, is distributed across tasks like any other range of rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    xxhash64,
)

from pagetide.functions.http import path_file_name
from pagetide.operators.joins import KeyCounts, skew_aware_join
from pagetide.operators.links import explode_edges, with_node_ids
from pagetide.operators.pagerank import DAMPING, THRESHOLD, compute_pagerank_from_edges
from pagetide.operators.ranking import numbered
from pagetide.operators.timelines import sessionize, with_previous_row
from pagetide.operators.visits import VISIT_GAP
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.session import (
    default_settings,
    partition_defaults,
    run_concurrently,
)

STEP_SEPARATOR = " > "
_ORDER_COLUMNS = ("client_ip", "created_at", "id")


def common_routes(
    requests: DataFrame, gap: timedelta = VISIT_GAP, min_visits: int = 2
) -> DataFrame:
    """Return each ``route`` with at least ``min_visits`` visits, ranked per entry and exit path.

    A visit is a session of requests from one client IP with no inactivity longer than ``gap``. Its
    route is its sequence of paths, with reloads collapsed. ``share`` is the route's fraction of all
    visits with the same ``entry_path`` and ``exit_path``, and ``place`` is its rank in that group.
    Ties go to the smaller ``first_id``, the lowest request ID that started one of its visits.

    Visits are compared by a 128-bit digest aggregated incrementally over their steps. Route strings
    are built only for the output rows, so a very long visit costs no more than short visits with
    the same total number of steps.
    """
    client_requests = requests.filter("client_ip != ''").select(
        *_ORDER_COLUMNS, "requested_file"
    )
    is_visit_start = ~_is_within_gap(gap)
    deduplicated = with_previous_row(client_requests, _ORDER_COLUMNS).filter(
        is_visit_start | (col("requested_file") != col("previous.requested_file"))
    )
    steps = sessionize(deduplicated, _ORDER_COLUMNS, is_visit_start, col("id")).select(
        "run", "step", "requested_file"
    )

    group_cols = ["entry_path", "exit_path"]
    digest_halves = (
        bit_xor(xxhash64(lit(seed), "step", "requested_file")) for seed in range(2)
    )
    visits = steps.groupBy("run").agg(
        min_by("requested_file", "step").alias("entry_path"),
        max_by("requested_file", "step").alias("exit_path"),
        count("*").alias("step_count"),
        array(*digest_halves).alias("digest"),
    )
    routes = Snapshot(
        visits.groupBy(*group_cols, "step_count", "digest").agg(
            count("*").alias("visit_count"), F.min("run").alias("run")
        )
    ).rows.drop("digest")
    totals = KeyCounts(
        routes.groupBy(group_cols).agg(F.sum("visit_count").alias("count"))
    )
    frequent_routes = routes.filter(col("visit_count") >= min_visits)
    route_stats = Snapshot(
        skew_aware_join(
            frequent_routes,
            totals,
            group_cols,
            "inner",
            hot=totals.hot_keys(*group_cols),
        )
    )

    paths = sort_array(collect_list(struct("step", "requested_file")))["requested_file"]
    route_steps = skew_aware_join(steps, route_stats.select("run"), "run", "left_semi")
    route_strings = route_steps.groupBy("run").agg(
        array_join(paths, STEP_SEPARATOR).alias("route")
    )
    ranked = numbered(route_stats, group_cols, [desc("visit_count"), "run"])
    return ranked.join(route_strings, "run").select(
        *group_cols,
        col("place").cast("long"),
        "route",
        "step_count",
        "visit_count",
        (col("visit_count") / col("count")).alias("share"),
        col("run").alias("first_id"),
    )


def click_through_stats(
    graph: DataFrame, requests: DataFrame, pause: timedelta = VISIT_GAP
) -> DataFrame:
    """Count links and transitions per ``source_page`` and ``target_page``, excluding self-loops.

    A transition is two consecutive served requests from one client IP, at most ``pause`` apart.
    An unclicked link has a ``move_count`` of 0, and a transition with no link a ``link_count`` of
    0. ``move_share`` is the pair's fraction of the transitions from its source, or null if there
    are none.
    """
    page_cols = ["source_page", "target_page"]
    graph = Snapshot(graph).rows
    transitions = _page_transitions(requests, pause).select("*", lit(False))
    links = explode_edges(graph).select("page", "target", lit(True))
    combined = links.union(transitions).toDF(*page_cols, "is_link")
    counts = (
        combined.filter("source_page != target_page")
        .groupBy(page_cols)
        .agg(
            count_if("is_link").alias("link_count"),
            count_if(~col("is_link")).alias("move_count"),
        )
    )
    for page_col in page_cols:
        pages = graph.select(col("page").alias(page_col))
        counts = skew_aware_join(Snapshot(counts).rows, pages, page_col, "left_semi")
    counts = Snapshot(counts).rows
    aggregations = count("*").alias("count"), F.sum("move_count").alias("moves")
    totals = KeyCounts(counts.groupBy("source_page").agg(*aggregations))
    with_totals = skew_aware_join(
        counts, totals, "source_page", hot=totals.hot_keys("source_page")
    )
    share = try_divide("move_count", "moves").alias("move_share")
    return with_totals.select(*page_cols, "link_count", "move_count", share)


def rank_by_clicks(
    graph: DataFrame,
    requests: DataFrame,
    pause: timedelta = VISIT_GAP,
    damping: float = DAMPING,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute standard (``link_score``) and click-weighted (``click_score``) PageRank per ``page``.

    For the latter, a link's weight is one plus its clicks, so a page's score is distributed
    according to its outgoing clicks, or evenly if it has none. A click is a transition to a
    different page along an existing link, which excludes reloads and direct navigation.
    ``click_count`` is the page's number of inbound clicks.
    """
    spark = graph.sparkSession
    pages = with_node_ids(graph)
    page_cols = ["source_page", "target_page"]
    node_cols = ["node", "other"]
    outlinks = pages.rows.selectExpr(
        "node", "page AS source_page", "explode(links) AS target_page"
    )
    targets = pages.rows.selectExpr("page AS target_page", "node AS other")
    with Snapshot(skew_aware_join(outlinks, targets, "target_page", "inner")) as links:
        with (
            Snapshot(
                _page_transitions(requests, pause).filter("source_page != target_page")
            ) as transitions,
            Snapshot(links.rows.distinct()) as distinct_links,
        ):
            clicks = Snapshot(
                skew_aware_join(
                    transitions.rows, distinct_links, page_cols, "inner"
                ).select(node_cols)
            ).rows
        with (
            Snapshot(links.rows.select(node_cols).union(clicks)) as weighted_links,
            default_settings(spark, partition_defaults(spark)),
        ):
            link_scores, click_scores = run_concurrently(
                spark,
                lambda: compute_pagerank_from_edges(
                    pages, links.rows, damping, threshold
                ),
                lambda: compute_pagerank_from_edges(
                    pages, weighted_links.rows, damping, threshold
                ),
            )
    click_counts = clicks.groupBy("other").count().toDF("node", "click_count")
    return (
        pages.rows.join(click_counts, "node", "left")
        .join(link_scores.withColumnRenamed("score", "link_score"), "node")
        .join(click_scores.withColumnRenamed("score", "click_score"), "node")
        .select("page", "click_count", "link_score", "click_score")
        .fillna({"click_count": 0})
    )


def _page_transitions(requests: DataFrame, pause: timedelta) -> DataFrame:
    """Return the file names of each pair of consecutive served requests from one client IP."""
    page = path_file_name(col("requested_file")).alias("page")
    views = requests.filter("is_banned = 0 AND client_ip != ''").select(
        *_ORDER_COLUMNS, page
    )
    transitions = with_previous_row(views, _ORDER_COLUMNS).filter(_is_within_gap(pause))
    return transitions.selectExpr("previous.page AS source_page", "page AS target_page")


def _is_within_gap(gap: timedelta) -> Column:
    """Check if the ``previous`` request came from the same client IP, at most ``gap`` earlier."""
    elapsed_micros = unix_micros("created_at") - unix_micros("previous.created_at")
    is_same_client = col("client_ip").eqNullSafe(col("previous.client_ip"))
    return is_same_client & (elapsed_micros <= gap // timedelta(microseconds=1))
