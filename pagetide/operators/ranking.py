"""Top-k selection and row numbering without sorting a large table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
)

from pagetide.runtime.literals import nested_literal
from pagetide.runtime.scratch import Snapshot

SortOrder = Sequence[Column | str]

# Maximum rows per task when assigning row numbers.
TASK_ROWS = 100_000


def top(rows: DataFrame, k: int, order: SortOrder) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``place``. Only those are ranked in one task."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    rows: DataFrame, k: int, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``place``.

    Spark limits each partition to ``k`` rows per group before shuffling, so large groups are safe.
    """
    row_num = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_num).filter(col("place") <= k)


def numbered(
    rows: DataFrame | Snapshot, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based row number (``place``) within each group, for groups of any size.

    Inputs larger than ``TASK_ROWS`` are range-partitioned into blocks. Each block is numbered
    independently, then offset by the group's row count in the preceding blocks.
    """
    snapshot = rows if isinstance(rows, Snapshot) else Snapshot(rows)
    if snapshot.count <= TASK_ROWS:
        row_num = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return snapshot.rows.withColumn("place", row_num)

    partitioned = snapshot.rows.repartitionByRange(
        snapshot.count // TASK_ROWS + 1, *group_cols, *order
    )
    blocks = Snapshot(partitioned.withColumn("_block", spark_partition_id())).rows
    if snapshot is not rows:
        snapshot.discard()
    block_keys = [*group_cols, "_block"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    offsets = (
        blocks.groupBy(block_keys)
        .count()
        .select(*block_keys, (running_count - col("count")).alias("_start"))
    )
    row_num = col("_start") + row_number().over(
        Window.partitionBy(block_keys).orderBy(*order)
    )
    return blocks.join(offsets, block_keys).select(
        *partitioned.columns, row_num.alias("place")
    )


class KeyRangePartitioner:
    """Range-partition on an integer ``key`` to deduplicate and number rows in a single shuffle.

    Boundaries are quantiles of the key in ``source``; no other column is read. This avoids
    recomputing expensive derived rows just to sample them.
    """

    def __init__(self, source: DataFrame, key: str):
        parallelism = source.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(source.count() // TASK_ROWS + 1, parallelism)
        fractions = nested_literal(
            [i / num_blocks for i in range(1, num_blocks + 1)], "array<double>"
        )
        bounds = source.agg(
            percentile_approx(key, fractions, accuracy=10 * num_blocks)
        ).first()[0]
        self._key = key
        self._cuts = sorted(set(bounds or []))[:-1]

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Return distinct rows with ``_block`` and a per-block ``_place``, ready to materialize."""
        bounds = nested_literal(self._cuts, "array<long>")
        block = col("_block")
        rows = rows.withColumn("_block", lit(0))
        # Binary search over the range boundaries. Null keys stay in the first block.
        for bit in reversed(range(len(self._cuts).bit_length())):
            exceeds_bound = col(self._key) > get(bounds, block + (2**bit - 1))
            rows = rows.withColumn(
                "_block", when(exceeds_bound, block + 2**bit).otherwise(block)
            )
        row_num = row_number().over(Window.partitionBy(block).orderBy(self._key))
        partitioned = rows.repartitionById(len(self._cuts) + 1, block)
        return partitioned.distinct().withColumn("_place", row_num)

    def numbered(self, materialized: DataFrame) -> DataFrame:
        """Add a 1-based ``place`` to materialized :meth:`distinct` output without shuffling it."""
        sizes = dict(materialized.groupBy("_block").count().collect())
        offsets = accumulate(
            (sizes.get(block, 0) for block in range(len(self._cuts))), initial=0
        )
        row_num = get(nested_literal(list(offsets), "array<long>"), "_block") + col(
            "_place"
        )
        return materialized.withColumn("place", row_num).drop("_block", "_place")
