"""Detect broken links, orphan pages and unexpectedly popular pages from a site's links and logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from pagetide.functions.html import (
    LENIENT_LINK_PATTERN,
    STRICT_LINK_PATTERN,
    extract_link_targets,
)
from pagetide.functions.http import path_file_name
from pagetide.operators.joins import skew_aware_join
from pagetide.operators.links import degrees
from pagetide.operators.pages import SITE_PREFIX, filter_by_prefix
from pagetide.operators.ranking import top_k_per_group
from pagetide.runtime.scratch import Snapshot


def broken_links(graph: DataFrame, errors: DataFrame) -> DataFrame:
    """Count the links, referring pages and 404 errors for each missing link target."""
    pages = Snapshot(graph).rows
    links = pages.select("page", explode("links").alias("target"))
    broken = (
        skew_aware_join(
            links, pages.select(col("page").alias("target")), "target", "left_anti"
        )
        .groupBy("target", "page")
        .count()
        .groupBy("target")
        .agg(
            F.sum("count").alias("link_count"),
            count("*").alias("referring_pages"),
            F.min("page").alias("first_referrer"),
        )
    )
    not_found = _aggregate_by_file(
        errors.filter("error_code = 404"), "target", not_found_count=count("*")
    )
    return broken.join(not_found, "target", "left").fillna({"not_found_count": 0})


def pattern_differences(pages: DataFrame) -> DataFrame:
    """Return pages with links that match only the lenient pattern and are missed by PageRank."""
    targets = struct(
        extract_link_targets(col("body"), STRICT_LINK_PATTERN).alias("strict"),
        extract_link_targets(col("body"), LENIENT_LINK_PATTERN).alias("lenient"),
    )
    # The generator blocks predicate pushdown, so each pattern is evaluated once per page.
    extracted = pages.select("page", inline(array(targets)))
    return extracted.filter(size("lenient") > size("strict")).select(
        "page",
        size("strict").cast("long").alias("strict_links"),
        size("lenient").cast("long").alias("lenient_links"),
        size(array_except("lenient", "strict")).cast("long").alias("missed_targets"),
    )


def orphan_traffic(graph: DataFrame, requests: DataFrame) -> DataFrame:
    """Return pages that no other page links to, with their served count and last served time."""
    without_self_links = graph.withColumn("links", array_remove("links", col("page")))
    orphans = degrees(without_self_links).filter("in_links = 0").select("page")
    return orphans.join(_served_page_stats(requests), "page", "left").fillna(
        {"served_count": 0}
    )


def rank_versus_traffic(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each page's score, traffic and ``lift`` (traffic share divided by score share)."""
    served = _served_page_stats(requests).select("page", "served_count")
    pages = Snapshot(
        scores.join(served, "page", "left").fillna({"served_count": 0}),
        score=F.sum("score"),
        served=F.sum("served_count"),
    )
    traffic_share = try_divide(
        "served_count", lit(pages.metrics["served"]).cast("double")
    )
    score_share = col("score") / lit(pages.metrics["score"]).cast("double")
    return pages.rows.withColumn("lift", traffic_share / score_share)


def link_changes(
    objects: DataFrame, uploads: DataFrame, prefix: str = SITE_PREFIX
) -> DataFrame:
    """Return the links added or removed per uploaded page, and whether their targets will exist."""
    stored = filter_by_prefix(objects, prefix)
    staged = filter_by_prefix(uploads, prefix)
    replaced = skew_aware_join(
        stored, uploads.select("object_name"), "object_name", "left_semi"
    )

    def extract_links(files: DataFrame, is_new: bool) -> DataFrame:
        return files.select(
            col("file_name").alias("page"),
            explode(extract_link_targets(col("body"), STRICT_LINK_PATTERN)).alias(
                "target"
            ),
            lit(is_new).alias("is_new"),
        )

    changes = (
        extract_links(replaced, False)
        .unionByName(extract_links(staged, True))
        .groupBy("page", "target")
        .agg(
            count_if(~col("is_new")).alias("old_links"),
            count_if("is_new").alias("new_links"),
        )
        .filter("old_links != new_links")
    )
    names = stored.select("file_name").union(staged.select("file_name")).distinct()
    existing = names.select(
        col("file_name").alias("target"), lit(True).alias("target_exists")
    )
    joined = skew_aware_join(Snapshot(changes).rows, existing, "target")
    return joined.select(*changes.columns, "target_exists").fillna(
        {"target_exists": False}
    )


def top_failing_files(
    errors: DataFrame, objects: DataFrame, k: int = 5, prefix: str = SITE_PREFIX
) -> DataFrame:
    """Return the top ``k`` failing files per error code and whether each is currently stored."""
    file_name = path_file_name(col("requested_file")).alias("file_name")
    counts = errors.groupBy("error_code", file_name).agg(
        count("*").alias("error_count"), F.max("created_at").alias("last_failed_at")
    )
    top_files = top_k_per_group(
        counts, k, ["error_code"], [desc("error_count"), "file_name"]
    )
    return top_files.join(
        filter_by_prefix(objects, prefix), "file_name", "left"
    ).select(
        "error_code",
        "file_name",
        "place",
        "error_count",
        "last_failed_at",
        col("object_name").isNotNull().alias("is_stored"),
    )


def _served_page_stats(requests: DataFrame) -> DataFrame:
    return _aggregate_by_file(
        requests.filter("is_banned = 0"),
        "page",
        served_count=count("*"),
        last_served_at=F.max("created_at"),
    )


def _aggregate_by_file(
    log: DataFrame, key_name: str, **aggregates: Column
) -> DataFrame:
    """Pre-aggregate a log by file name so that the subsequent join has no hot keys."""
    grouped = log.groupBy(path_file_name(col("requested_file")).alias(key_name))
    return grouped.agg(*[column.alias(alias) for alias, column in aggregates.items()])
