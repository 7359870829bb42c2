"""Aggregate tables that are updated incrementally, regardless of arrival order or batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.html import LENIENT_LINK_PATTERN, extract_link_targets
from pagetide.operators.links import (
    explode_edges,
    build_lenient_graph,
    target_in_degrees,
)
from pagetide.operators.pages import SITE_PREFIX, is_numbered_page
from pagetide.operators.probes import minute_availability
from pagetide.operators.traffic import group_counts, merge_group_counts
from pagetide.runtime.folders import Folder
from pagetide.runtime.scratch import Snapshot
from pagetide.schemas import DOUBLE, LONG, STRING, STRINGS, TIMESTAMP, schema_of
from pagetide.sources.tables import UpsertTable
from pagetide.streaming.runner import STATE_TABLE_PARTS, Checkpoint, write_batches


def open_traffic_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table maintained by :func:`count_traffic`."""
    schema = schema_of(
        dimension=STRING,
        folded=STRING,
        label=STRING,
        request_count=LONG,
        banned_count=LONG,
        served_count=LONG,
    )
    return UpsertTable(Folder(spark, path), schema, ["dimension", "folded"])


def count_traffic(
    requests: DataFrame, counts_table: UpsertTable, checkpoint: Checkpoint
) -> StreamingQuery:
    """Merge incoming request log rows into the counts used by the standard reports."""

    def upsert_counts(batch_df: DataFrame, tag: str) -> None:
        batch_counts = group_counts(batch_df)
        existing_counts = counts_table.read().join(
            batch_counts, counts_table.key, "left_semi"
        )
        counts_table.upsert(
            merge_group_counts(batch_counts.unionByName(existing_counts)), tag
        )

    return write_batches(requests, upsert_counts, checkpoint, snapshot=False)


def open_availability_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table maintained by :func:`monitor_availability`."""
    schema = schema_of(
        run_id=LONG,
        minute_start=TIMESTAMP,
        attempts=LONG,
        successes=LONG,
        lost_probes=LONG,
        zones_seen=LONG,
        availability=DOUBLE,
    )
    return UpsertTable(Folder(spark, path), schema, ["run_id", "minute_start"])


def monitor_availability(
    probes: DataFrame, availability_table: UpsertTable, checkpoint: Checkpoint
) -> StreamingQuery:
    """Maintain per-minute availability for each run from deduplicated probes."""
    updates = minute_availability(probes, checkpoint.remember)
    return write_batches(updates, availability_table.upsert, checkpoint, "update")


class LinkCounts:
    """Inbound link counts per target. Each page's links are stored so they can be retracted."""

    def __init__(self, spark: SparkSession, path: str, parts: int = STATE_TABLE_PARTS):
        root = Folder(spark, path)
        graph_schema = schema_of(page=STRING, links=STRINGS)
        counts_schema = schema_of(target=STRING, link_count=LONG)
        self._graph = UpsertTable(root / "graph", graph_schema, ["page"], parts)
        self._counts = UpsertTable(root / "counts", counts_schema, ["target"], parts)

    def start_from(self, objects: DataFrame, prefix: str = SITE_PREFIX) -> "LinkCounts":
        """Initialize the link graph and counts from the stored site, unless already initialized."""
        self._graph.initialize(build_lenient_graph(objects, prefix))
        self._counts.initialize(target_in_degrees(self._graph.read()))
        return self

    def read(self) -> DataFrame:
        """Return ``target`` and ``link_count`` for each target that currently has inbound links."""
        return self._counts.read().filter("link_count > 0")

    def follow(self, uploads: DataFrame, checkpoint: Checkpoint) -> StreamingQuery:
        """Update the link counts as uploaded pages replace their previous versions."""
        pages = uploads.filter(is_numbered_page(col("file_path"))).select(
            col("file_path").alias("page"),
            "modified_at",
            extract_link_targets(col("body"), LENIENT_LINK_PATTERN).alias("links"),
        )
        return write_batches(pages, self._replace, checkpoint)

    def _replace(self, page_versions: DataFrame, tag: str) -> None:
        latest_links = F.max(struct("modified_at", "links"))["links"].alias("links")
        new_pages = page_versions.groupBy("page").agg(latest_links)
        old_pages = self._graph.read_keys(page_versions)
        added_edges = explode_edges(new_pages).withColumn("by", lit(1))
        removed_edges = explode_edges(old_pages).withColumn("by", lit(-1))
        deltas = (
            added_edges.union(removed_edges)
            .groupBy("target")
            .agg(F.sum("by").alias("by"))
        )
        changes = Snapshot(deltas.filter("by != 0")).rows
        updated_counts = changes.join(
            self._counts.read_keys(changes), "target", "left"
        ).withColumn("link_count", coalesce("link_count", lit(0)) + col("by"))
        # Upsert the counts first: until they are committed, a replay still needs the old links.
        self._counts.upsert(updated_counts, tag)
        self._graph.upsert(new_pages, tag)
