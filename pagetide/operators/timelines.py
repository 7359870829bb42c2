"""Window operations over a global ordering that avoid sending a hot key to a single task.

Rows are range-partitioned into contiguous blocks. Windows run within each block, and state from
preceding blocks is joined in from a summary table with one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pagetide.operators.joins import NO_HOT_KEYS, skew_aware_join
from pagetide.runtime.scratch import Snapshot

BLOCK_ROWS = 1_000_000


def with_previous_row(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``_block`` and a ``previous`` struct holding the preceding row (null for the first row).

    The ``order_by`` columns must uniquely identify each row.
    """
    num_blocks = max(
        df.count() // BLOCK_ROWS, df.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = df.repartitionByRange(num_blocks, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    blocks = Snapshot(partitioned).rows
    row = struct(*order_by, *(name for name in df.columns if name not in order_by))
    block_ends = blocks.groupBy("_block").agg(F.max(row).alias("_end"))
    prev_ends = Snapshot(
        block_ends.withColumn("_end", lag("_end").over(Window.orderBy("_block")))
    )
    lagged = blocks.withColumn("previous", lag(row).over(_block_window(order_by)))
    joined = skew_aware_join(lagged, prev_ends, "_block", hot=NO_HOT_KEYS)
    return joined.withColumn("previous", coalesce("previous", "_end")).drop("_end")


def sessionize(
    df: DataFrame, order_by: Sequence[str], is_start: Column, session_id: Column
) -> DataFrame:
    """Add a session ID (``run``) and zero-based ``step`` to rows from :func:`with_previous_row`.

    A session extends from a row matching ``is_start`` up to, but excluding, the next such row.
    It takes the ``session_id`` of its first row.
    """
    running_window = _block_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marker = when(
        is_start, struct(col("_rank").alias("rank"), session_id.alias("name"))
    )
    ranked = df.withColumn("_rank", row_number().over(running_window).cast("long"))
    marked = ranked.withColumn(
        "_opening", F.last(marker, ignorenulls=True).over(running_window)
    )
    materialized = Snapshot(marked.drop("previous")).rows

    # A session start in an earlier block has a rank of 0 or less relative to the current block.
    prior_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    last, offset = col("last"), col("start")
    inherited = F.last(
        last.withField("rank", last.rank + offset), ignorenulls=True
    ).over(prior_blocks)
    carryover = (
        materialized.groupBy("_block")
        .agg(count("*").alias("count"), F.max("_opening").alias("last"))
        .withColumn("start", coalesce(F.sum("count").over(prior_blocks), lit(0)))
        .withColumn("last", inherited)
        .select(
            "_block", last.withField("rank", last.rank - offset).alias("_inherited")
        )
    )
    session_start = coalesce("_opening", "_inherited")
    return (
        skew_aware_join(materialized, Snapshot(carryover), "_block", hot=NO_HOT_KEYS)
        .withColumns(
            {"run": session_start["name"], "step": col("_rank") - session_start["rank"]}
        )
        .drop("_block", "_rank", "_opening", "_inherited")
    )


def _block_window(order_by: Sequence[str]):
    return Window.partitionBy("_block").orderBy(*order_by)
