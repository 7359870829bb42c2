"""Shortest paths and connected components of the link graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    when,
)

from pagetide.operators.components import find_component_roots
from pagetide.operators.joins import HotKeys, KeyCounts, skew_aware_join
from pagetide.operators.links import node_edges, with_node_ids
from pagetide.runtime.scratch import Snapshot

HOME_PAGE = "0.html"

# The hop table is limited to the graph's edge count or this many rows, whichever is greater.
MIN_HOP_BUDGET = 1_000_000
# BFS passes to run before rebuilding the hop table. Most sites finish within this many.
PLAIN_PASSES = 12


def shortest_paths_to(graph: DataFrame, home: str = HOME_PAGE) -> DataFrame:
    """Return each page's shortest distance to ``home`` (``click_count``) and its ``next_page``.

    Both are null if ``home`` is unreachable. Ties for the next page are broken by ascending name.
    """
    pages = Snapshot(_simplify_graph(graph), links=F.sum(size("links")))
    links = pages.rows.select("page", explode("links").alias("target"))
    start = pages.rows.filter(col("page") == home).select(
        "page", lit(0).alias("clicks")
    )
    hops = links.filter(col("page") != home)
    hot_keys = HotKeys.sampled(hops, ["target"])
    distances = _bfs_distances(
        start, hops, hot_keys, max(pages.metrics["links"] or 0, MIN_HOP_BUDGET)
    )
    next_hops = (
        skew_aware_join(
            hops, _rename_page_to_target(distances), "target", "inner", hot=hot_keys
        )
        .groupBy("page")
        .agg(F.min(struct("clicks", "target")).alias("next"))
    )
    return pages.rows.join(next_hops, "page", "left").select(
        "page",
        when(col("page") == home, 0)
        .otherwise(col("next.clicks") + 1)
        .alias("click_count"),
        col("next.target").alias("next_page"),
    )


def connected_components(graph: DataFrame) -> DataFrame:
    """Return each page's weakly connected ``component`` and its ``component_size``.

    Link direction is ignored. Each component is labelled with its smallest page name.
    """
    pages = with_node_ids(_simplify_graph(graph)).rows
    with find_component_roots(node_edges(pages)) as roots:
        page_roots = pages.join(roots.rows, "node", "left")
        members = Snapshot(
            page_roots.select("page", coalesce("root", "node").alias("root"))
        ).rows
    aggregations = F.min("page").alias("component"), count("*").alias("count")
    components = KeyCounts(members.groupBy("root").agg(*aggregations))
    labelled = skew_aware_join(
        members, components, "root", "inner", hot=components.hot_keys("root")
    )
    return labelled.select("page", "component", col("count").alias("component_size"))


def _simplify_graph(graph: DataFrame) -> DataFrame:
    """Remove duplicate links and self-loops, which never shorten a path."""
    return graph.withColumn("links", array_except("links", array("page")))


def _bfs_distances(
    start: DataFrame, hops: DataFrame, hot_keys: HotKeys, max_rows: int
) -> DataFrame:
    """Run a reverse breadth-first search from ``start``, returning ``page`` and ``clicks``.

    ``hops`` holds walks of exactly ``stride`` links, so each pass resolves ``stride`` levels.
    Only long searches rebuild it, pruning hops from visited pages and doubling the stride if the
    result fits in ``max_rows``. Path doubling traverses a chain of n pages in O(log n) passes.
    """
    levels, frontier, stride = [start], start, 1
    hops_snapshot = None
    last_rebuild = len(levels)
    rebuild_interval = PLAIN_PASSES
    while True:
        neighbors = skew_aware_join(
            hops, _rename_page_to_target(frontier), "target", "inner", hot=hot_keys
        )
        distances = neighbors.groupBy("page").agg(
            (F.min("clicks") + stride).alias("clicks")
        )
        next_frontier = Snapshot(_exclude_visited(distances, levels[last_rebuild:]))
        if not next_frontier.count:
            return reduce(DataFrame.unionByName, levels)
        levels.append(next_frontier.rows)
        previous_frontier = frontier
        frontier = next_frontier.rows
        if len(levels) - last_rebuild < rebuild_interval:
            continue

        remaining_hops = _exclude_visited(hops, levels[last_rebuild:])
        rebuild_interval = PLAIN_PASSES
        if _estimate_join_rows(remaining_hops, hops) <= max_rows:
            remaining_hops = _join_hops(remaining_hops, hops)
            rebuild_interval = 1
            frontier = previous_frontier.unionByName(frontier)
            stride = 2 * stride
        previous_snapshot = hops_snapshot
        hops_snapshot = Snapshot(remaining_hops)
        if previous_snapshot:
            previous_snapshot.discard()
        hops = hops_snapshot.rows
        last_rebuild = len(levels)


def _rename_page_to_target(pages: DataFrame) -> DataFrame:
    return pages.withColumnRenamed("page", "target")


def _exclude_visited(rows: DataFrame, levels: list[DataFrame]) -> DataFrame:
    return (
        rows.join(reduce(DataFrame.union, levels), "page", "left_anti")
        if levels
        else rows
    )


def _estimate_join_rows(left: DataFrame, right: DataFrame) -> float:
    """Compute the join cardinality of :func:`_join_hops` from key counts, without running it."""
    in_degrees = left.groupBy(col("target").alias("via")).agg(
        count("*").alias("arriving")
    )
    out_degrees = right.groupBy(col("page").alias("via")).agg(
        count("*").alias("leaving")
    )
    row_count = F.sum(col("arriving").cast("double") * col("leaving"))
    return in_degrees.join(out_degrees, "via").agg(row_count).first()[0] or 0


def _join_hops(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the walks formed by a hop from ``left`` followed by a hop from ``right``."""
    incoming = left.withColumnRenamed("target", "via")
    outgoing = right.withColumnRenamed("page", "via")
    walks = skew_aware_join(incoming, outgoing, "via", "inner").select("page", "target")
    return walks.filter("page != target").distinct()
