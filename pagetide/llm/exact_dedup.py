"""Skew-aware exact deduplication using only built-in DataFrame functions.

A Misra-Gries sketch identifies candidate heavy-hitter digests. These are counted exactly and their
surviving ids are broadcast, so their rows are resolved without a shuffle. The remaining digests
use a regular shuffle, since they have too few rows to cause skew.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    left,
    lit,
    sha2,
    struct,
)

from pagetide.llm.tables import text_or_empty
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.sizes import get_shuffle_partitions

SurvivorAggregator = Callable[[str], Column]

# Minimum fraction of rows that makes a digest a heavy hitter, capped at 1 / shuffle partitions.
HEAVY_HITTER_FRACTION = 0.001
# Spark's limit on the number of counters per sketch.
MAX_COUNTERS = 1_000_000


def mark_exact_duplicates(
    docs: DataFrame,
    survivor_agg: SurvivorAggregator = F.max,
    heavy_share: float = HEAVY_HITTER_FRACTION,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are duplicates if their full texts are identical; null is treated as empty.
    ``survivor_agg`` selects the id to keep, by default the largest. Repeated rows count as
    additional copies and get the same result. A null id is kept only if its group has no non-null
    id. Other columns are dropped, and empty input produces empty output.
    """
    digests = Snapshot(docs.select("doc_id", _text_digest()))
    heavy_hitters = find_heavy_hitters(digests, survivor_agg, heavy_share)
    joined = digests.rows.join(broadcast(heavy_hitters), "text_sha256", "left")
    window = Window.partitionBy("text_sha256")
    non_skewed = joined.filter(col("group_size").isNull()).withColumns(
        {
            "keep_id": survivor_agg("doc_id").over(window),
            "group_size": count("*").over(window),
        }
    )
    resolved = joined.filter(col("group_size").isNotNull()).unionByName(non_skewed)
    is_survivor = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return resolved.select(
        "doc_id", "keep_id", "group_size", is_survivor, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id.

    All columns are preserved, regardless of their names. Non-surviving heavy-hitter rows are
    filtered out before the shuffle. Only one copy of a repeated row is kept; nulls and empty input
    are handled as in :func:`mark_exact_duplicates`.
    """
    with Snapshot(docs.select("doc_id", _text_digest())) as digests:
        heavy_hitters = find_heavy_hitters(digests, F.max, heavy_share)
    hashed = docs.select("doc_id", _text_digest(), struct("*").alias("row"))
    candidates = hashed.join(broadcast(heavy_hitters), "text_sha256", "left").filter(
        col("group_size").isNull() | col("doc_id").eqNullSafe(col("keep_id"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("text_sha256").orderBy(desc("doc_id"))
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def find_heavy_hitters(
    digests: Snapshot, survivor_agg: SurvivorAggregator, heavy_share: float
) -> DataFrame:
    """Return each heavy-hitter ``text_sha256`` with its exact ``keep_id`` and ``group_size``.

    Regardless of corpus size, there are at most ``1 / min_fraction`` heavy hitters and 16 times as
    many candidates. Spark's ``approx_top_k`` is the mergeable Misra-Gries sketch of Anderson et al.
    (IMC 2017). With k counters, it reports every item that exceeds 6/k of its input. One sketch is
    built per leading hex digit, so each sees a sixteenth of the non-skewed rows and the sketches
    are merged in parallel.
    """
    min_fraction = min(
        heavy_share, 1 / get_shuffle_partitions(digests.rows.sparkSession)
    )
    num_counters = lit(min(math.ceil(1 / min_fraction), MAX_COUNTERS))
    top_k = call_function(
        "approx_top_k", col("text_sha256"), num_counters, num_counters
    )
    candidates = (
        digests.rows.groupBy(left("text_sha256", lit(1)))
        .agg(top_k.alias("frequent"))
        .select(explode("frequent.item").alias("text_sha256"))
    )
    verified = (
        digests.rows.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(survivor_agg("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") >= max(2, min_fraction * digests.count))
    )
    return Snapshot(verified).rows


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")
