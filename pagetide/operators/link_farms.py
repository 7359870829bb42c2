"""Detect link farms (hosts that mostly link to each other) and measure their effect on PageRank."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    when,
)

from pagetide.operators.circles import strongly_connected_components
from pagetide.operators.joins import KeyCounts, skew_aware_join
from pagetide.operators.pagerank import DAMPING, THRESHOLD, compute_pagerank_from_edges
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.session import (
    default_settings,
    partition_defaults,
    run_concurrently,
)

FAVOUR_RATIO_THRESHOLD = 0.5
INSIDE_SHARE_THRESHOLD = 0.5


def detect_link_farms(
    links: DataFrame,
    favour_ratio: float = FAVOUR_RATIO_THRESHOLD,
    inside_share: float = INSIDE_SHARE_THRESHOLD,
    damping: float = DAMPING,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each ``host`` in a link ``farm``, given rows of ``source_url`` and ``target_url``.

    Only links where both URLs have a host are counted, including duplicates. A host favours another
    if it links to it at least ``favour_ratio`` times as often as to its most linked external host.
    A strongly connected component of these favoured edges is a farm if more than ``inside_share``
    of its members' cross-host links stay within it. A farm is named after its alphabetically first
    host.

    ``score`` is the total PageRank of the host's pages, and ``plain_score`` is the same total with
    the links between members of each farm removed.
    """
    spark = links.sparkSession
    with default_settings(spark, partition_defaults(spark)):
        hosts, pages, edges = _assign_graph_ids(links)

        def compute_host_scores(page_edges: DataFrame, score_col: str) -> DataFrame:
            page_scores = compute_pagerank_from_edges(
                pages, page_edges, damping, threshold
            ).join(pages.rows, "node")
            return page_scores.groupBy("site").agg(F.sum("score").alias(score_col))

        def score_without_farm_links() -> DataFrame:
            members = _find_farm_members(hosts.rows, edges, favour_ratio, inside_share)
            is_farm_link = (col("site") != col("other_site")) & _is_intra_cluster()
            organic_edges = (
                _with_cluster_ids(edges, members)
                .filter(~is_farm_link)
                .select("node", "other")
            )
            return members.rows.join(
                compute_host_scores(Snapshot(organic_edges).rows, "plain_score"), "site"
            )

        host_scores, farms = run_concurrently(
            spark,
            partial(compute_host_scores, edges, "score"),
            score_without_farm_links,
        )
    return farms.join(host_scores, "site").select(
        "host", "farm", "inside_share", "score", "plain_score"
    )


def _extract_host(url_col: str) -> Column:
    """Extract the host from the first '://' to any port, path, query or fragment; null if empty."""
    return nullif(lower(regexp_extract(url_col, "://([^/:?#]*)", 1)), lit(""))


def _assign_graph_ids(links: DataFrame) -> tuple[Snapshot, Snapshot, DataFrame]:
    """Return hosts with a ``site`` ID, pages with a ``node`` ID, and edges between those IDs."""
    url_cols = ["source_url", "target_url"]
    valid_links = links.filter(
        _extract_host(url_cols[0]).isNotNull() & _extract_host(url_cols[1]).isNotNull()
    ).select(url_cols)
    unique_id = monotonically_increasing_id()
    url_counts = (
        valid_links.select(explode(array(*url_cols)).alias("url"))
        .groupBy("url")
        .count()
    )
    urls = KeyCounts(
        url_counts.withColumns({"node": unique_id, "host": _extract_host("url")})
    )
    hosts = KeyCounts(urls.rows.groupBy("host").count().withColumn("site", unique_id))
    site_ids = hosts.select("host", "site")
    urls_with_site = skew_aware_join(
        urls.rows, site_ids, "host", "inner", hot=hosts.hot_keys("host")
    )
    pages = Snapshot(urls_with_site.select("url", "node", "site"))
    for aliases in [
        (url_cols[0], "node", "site"),
        (url_cols[1], "other", "other_site"),
    ]:
        renamed_cols = (
            pages.rows[index].alias(name) for index, name in enumerate(aliases)
        )
        valid_links = skew_aware_join(
            valid_links,
            pages.select(*renamed_cols),
            aliases[0],
            hot=urls.hot_keys("url"),
        )
    return (
        site_ids,
        pages.select("node", "site"),
        Snapshot(valid_links.drop(*url_cols)).rows,
    )


def _find_farm_members(
    hosts: DataFrame, edges: DataFrame, favour_ratio: float, inside_share: float
) -> Snapshot:
    """Return each farm ``site`` with its ``host``, ``circle``, ``farm`` and ``inside_share``."""
    host_pairs = edges.filter("site != other_site").groupBy("site", "other_site")
    host_edges = Snapshot(host_pairs.agg(count("*").alias("links"))).rows
    aggregations = count("*").alias("count"), F.max("links").alias("most")
    with KeyCounts(host_edges.groupBy("site").agg(*aggregations)) as source_stats:
        with_stats = skew_aware_join(
            host_edges, source_stats, "site", hot=source_stats.hot_keys("site")
        )
        favoured_edges = with_stats.filter(col("links") >= favour_ratio * col("most"))
        components = strongly_connected_components(
            favoured_edges.selectExpr("site AS node", "other_site AS other")
        )
    members = Snapshot(components.withColumnRenamed("node", "site").join(hosts, "site"))

    share = F.sum(when(_is_intra_cluster(), col("links"))) / F.sum("links")
    cluster_shares = (
        _with_cluster_ids(host_edges, members)
        .groupBy("circle")
        .agg(share.alias("inside_share"))
    )
    cluster_names = members.rows.groupBy("circle").agg(
        F.min("host").alias("farm"), aggregations[0]
    )
    farms = KeyCounts(
        cluster_shares.filter(col("inside_share") > inside_share).join(
            cluster_names, "circle"
        )
    )
    return Snapshot(
        skew_aware_join(
            members.rows, farms, "circle", "inner", hot=farms.hot_keys("circle")
        )
    )


def _with_cluster_ids(links: DataFrame, members: Snapshot) -> DataFrame:
    """Add both endpoints' cluster IDs as ``circle`` and ``other_circle``; null for non-members."""
    for prefix in ("", "other_"):
        renamed_cols = (col(name).alias(prefix + name) for name in ("site", "circle"))
        links = skew_aware_join(links, members.select(*renamed_cols), f"{prefix}site")
    return links


def _is_intra_cluster() -> Column:
    return coalesce(col("circle") == col("other_circle"), lit(False))
