"""Exact, histogram-based order statistics for columns too large to sort or hold in one task.

Spark's exact ``percentile`` buffers all distinct values of a group in memory. This module first
builds a histogram to locate the target ranks, then examines only the buckets that contain them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    floor,
    log2,
    shiftright,
    signum,
    when,
)

from pagetide.operators.joins import skew_aware_join
from pagetide.runtime.scratch import Snapshot

# Histogram buckets per power of two, giving a relative bucket width of about 0.5%.
BUCKETS_PER_DOUBLING = 128
# Each pass of nth_smallest narrows the search by this many bits.
BITS_PER_PASS = 12
# Maximum number of candidate rows that nth_smallest sorts directly.
TASK_ROWS = 10_000


def summarize(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute a column's ``count``, ``mean``, ``min``, ``max`` and exact percentiles per group.

    ``percentiles`` maps output column names to fractions. Each percentile is the linearly
    interpolated value at position ``fraction * (count - 1)`` in sorted order. Group keys and values
    must be non-null. ``rows`` is scanned twice.
    """
    number = col(value).cast("double")
    bucket = floor(signum(number) * log2(1 + F.abs(number)) * BUCKETS_PER_DOUBLING)
    bucketed = rows.select(*group_cols, number.alias("value"), bucket.alias("bucket"))
    bucket_keys = [*group_cols, "bucket"]
    fractions = {"min": 0.0, "max": 1.0, **percentiles}
    positions = {
        name: (col("count") - 1) * fraction for name, fraction in fractions.items()
    }

    target_buckets = Snapshot(
        _find_percentile_buckets(bucketed, group_cols, list(positions.values()))
    ).rows
    value_counts = (
        skew_aware_join(
            bucketed, target_buckets.select(bucket_keys), bucket_keys, "left_semi"
        )
        .groupBy(*bucket_keys, "value")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "so_far",
            F.sum("copies").over(Window.partitionBy(bucket_keys).orderBy("value")),
        )
        .join(target_buckets, bucket_keys)
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.min(when(col("start") + col("so_far") > rank, col("value")))
            for rank in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * (position - floor(position))

    return value_counts.groupBy(*group_cols, "count", "mean").agg(
        *[interpolate(position).alias(name) for name, position in positions.items()]
    )


def nth_smallest(rows: DataFrame, value: Column, n: int, count: int) -> int:
    """Return the ``n``-th smallest (1-based) of the ``count`` values in a 64-bit integer column.

    Uses radix selection to resolve a few leading bits per pass, shuffling only bucket counts.
    """
    candidates = rows.select(value.alias("value"))
    shift = 64
    while count > TASK_ROWS:
        shift = max(shift - BITS_PER_PASS, 0)
        leading_bits = shiftright("value", shift)
        buckets = iter(sorted(candidates.groupBy(leading_bits).count().collect()))
        prefix, count = next(buckets)
        while n > count:
            n -= count
            prefix, count = next(buckets)
        if shift == 0:
            return prefix
        candidates = candidates.filter(leading_bits == prefix)
    return candidates.orderBy("value").limit(n).agg(F.max("value")).first()[0]


def _find_percentile_buckets(
    bucketed: DataFrame, group_cols: Sequence[str], positions: Sequence[Column]
) -> DataFrame:
    """Return the buckets containing each position's floor or ceiling, with their starting ranks."""
    window = Window.partitionBy(*group_cols)
    histogram = (
        bucketed.groupBy(*group_cols, "bucket")
        .agg(F.count("*").alias("size"), F.sum("value").alias("total"))
        .withColumns(
            {
                "count": F.sum("size").over(window),
                "mean": F.sum("total").over(window) / F.sum("size").over(window),
                "start": F.sum("size").over(window.orderBy("bucket")) - col("size"),
            }
        )
    )
    start, size = col("start"), col("size")
    is_target = exists(
        array(*positions), lambda pos: (pos > start - 1) & (pos < start + size)
    )
    return histogram.filter(is_target).select(
        *group_cols, "bucket", "start", "count", "mean"
    )
