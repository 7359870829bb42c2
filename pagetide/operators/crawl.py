"""The link graph of a multi-host crawl, with pages keyed by URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    struct,
)

from pagetide.functions.html import ANY_LINK_PATTERN, extract_link_targets
from pagetide.functions.urls import extract_host, is_fetchable, normalized, resolve_urls
from pagetide.operators.links import explode_edges
from pagetide.operators.pagerank import DAMPING, THRESHOLD, compute_pagerank
from pagetide.operators.ranking import numbered


def build_crawl_graph(fetches: DataFrame) -> DataFrame:
    """Return each normalised URL as ``page``, with the resolved ``links`` of its latest fetch.

    Links are extracted before the fetches are deduplicated, to avoid shuffling HTML.
    """
    versions = fetches.select(
        explode(array_compact(array(normalized(col("url"))))).alias("page"),
        struct("fetched_at", "fetch_id").alias("age"),
        extract_link_targets(col("html"), ANY_LINK_PATTERN).alias("references"),
    )
    latest = versions.groupBy("page").agg(
        max_by("references", "age").alias("references")
    )
    links = array_compact(resolve_urls(col("references"), col("page")))
    return latest.select("page", links.alias("links"))


def rank_hosts(
    fetches: DataFrame, damping: float = DAMPING, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the page count, total PageRank and cross-host inbound link count per ``host``."""
    pagerank = compute_pagerank(build_crawl_graph(fetches), damping, threshold)
    host = extract_host(col("page"))
    cross_host_edges = explode_edges(pagerank.graph).filter(
        host != extract_host(col("target"))
    )
    inbound_counts = cross_host_edges.groupBy(col("target").alias("page")).count()
    return (
        pagerank.scores.join(inbound_counts, "page", "left")
        .groupBy(host.alias("host"))
        .agg(
            count("*").alias("page_count"),
            F.sum("score").alias("score"),
            coalesce(F.sum("count"), lit(0)).alias("inbound_links"),
            lit(len(pagerank.iterations)).alias("rounds"),
        )
    )


def build_crawl_frontier(
    fetches: DataFrame, damping: float = DAMPING, threshold: float = THRESHOLD
) -> DataFrame:
    """Return every fetchable ``target_url`` that is linked but not crawled, ranked by priority.

    ``priority`` is the total PageRank of the distinct ``source_pages`` that link to the URL.
    ``place`` starts at 1 for the highest priority, and no task numbers more than one block of rows.
    """
    pagerank = compute_pagerank(build_crawl_graph(fetches), damping, threshold)
    targets = explode(array_distinct("links")).alias("target_url")
    candidates = (
        pagerank.graph.join(pagerank.scores, "page")
        .select(targets, "score")
        .groupBy("target_url")
        .agg(count("*").alias("source_pages"), F.sum("score").alias("priority"))
    )
    crawled = pagerank.graph.select(col("page").alias("target_url"))
    frontier = candidates.join(crawled, "target_url", "left_anti").filter(
        is_fetchable(col("target_url"))
    )
    ranked = numbered(frontier, [], [desc("priority"), "target_url"])
    return ranked.withColumn("place", col("place").cast("long"))
