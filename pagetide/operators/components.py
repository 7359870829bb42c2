"""Connected components of an undirected graph of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from pagetide.operators.joins import KeyCounts, skew_aware_join
from pagetide.runtime.scratch import Snapshot


def find_component_roots(edges: DataFrame) -> Snapshot:
    """Return the component ``root`` of each ``node`` that has an edge to a different node.

    Edges connect ``node`` and ``other``. Each pass merges every node into whichever of itself and
    its neighbours has the smallest hash, which removes a constant fraction of the nodes even on
    long chains (randomised contraction; Boegeholz, Brand and Todor, ICDE 2020). Each hash seed is
    used for two passes, which is enough to contract a star graph.
    """
    remaining_edges = Snapshot(edges.select("node", "other").filter("node != other"))
    merges = []
    while remaining_edges.count:
        with remaining_edges as uncontracted:
            merges.append(
                KeyCounts(
                    _select_merge_targets(uncontracted.rows, seed=len(merges) // 2)
                )
            )
            remaining_edges = Snapshot(_contract_edges(uncontracted.rows, merges[-1]))
    merges = merges or [Snapshot(_select_merge_targets(remaining_edges.rows, seed=0))]
    remaining_edges.discard()
    if len(merges) == 1:
        return merges[0].select("node", "root")

    # Join the later passes first because they are smaller. Spark handles skew on the root key.
    roots = merges[-1].rows
    for merge in reversed(merges[:-1]):
        final_roots = roots.select(
            col("node").alias("root"), col("root").alias("onward")
        )
        joined = merge.rows.join(final_roots, "root", "left")
        roots = joined.select("node", coalesce("onward", "root").alias("root"))
    roots_snapshot = Snapshot(roots)
    for merge in merges:
        merge.discard()
    return roots_snapshot


def connected_components(edges: DataFrame) -> Snapshot:
    """Label each non-isolated ``node`` with the smallest node ID in its ``component``."""
    with find_component_roots(edges) as roots:
        aggregations = F.min("node").alias("component"), count("*").alias("count")
        with KeyCounts(roots.rows.groupBy("root").agg(*aggregations)) as labels:
            labelled = skew_aware_join(
                roots.rows, labels, "root", "inner", hot=labels.hot_keys("root")
            )
            return Snapshot(labelled.select("node", "component"))


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with the ``root`` it merges into and its degree as ``count``.

    The hash is one-to-one on 64-bit integers, so there are no ties.
    """
    ranks = [xxhash64(lit(seed), endpoint) for endpoint in ("node", "other")]
    candidates = edges.select(
        least(*ranks).alias("rank"),
        when(ranks[0] < ranks[1], col("node")).otherwise(col("other")).alias("root"),
        explode(array("node", "other")).alias("end"),
    )
    return candidates.groupBy(col("end").alias("node")).agg(
        min_by("root", "rank").alias("root"), count("*").alias("count")
    )


def _contract_edges(edges: DataFrame, merges: KeyCounts) -> DataFrame:
    """Map both endpoints to their roots, then drop self-loops and duplicate edges."""
    hot_nodes = merges.hot_keys("node")
    for endpoint in ("node", "other"):
        roots = merges.select(
            col("node").alias(endpoint), col("root").alias(f"{endpoint}_root")
        )
        edges = skew_aware_join(edges, roots, endpoint, "inner", hot=hot_nodes)
    root_cols = ("node_root", "other_root")
    canonical_edges = edges.select(
        least(*root_cols).alias("node"), greatest(*root_cols).alias("other")
    )
    return canonical_edges.filter("node != other").distinct()
