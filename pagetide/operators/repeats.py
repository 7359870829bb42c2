"""Remove duplicates caused by at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, spark_partition_id

# State retention for the first streaming deduplication stage when the second has unbounded state.
# Also the maximum backward clock adjustment tolerated between micro-batches.
DEDUP_WATERMARK_DELAY = "6 hours"


def deduplicate(rows: DataFrame, key: str, state_ttl: str | None = None) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same ``key`` are equal.

    By default, streaming state is kept indefinitely because a duplicate can arrive at any time.
    Set ``state_ttl`` (e.g. '7 days') to bound it. The TTL uses processing time, so late rows are
    never dropped, but a duplicate that arrives after it expires may be treated as new.
    """
    if not rows.isStreaming:
        return rows.distinct()

    # Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled
    # to one task. Deduplicate by key and input partition first to avoid that skew.
    metadata_cols = {"_origin": spark_partition_id(), "_seen": current_timestamp()}
    watermarked = rows.withColumns(metadata_cols).withWatermark(
        "_seen", state_ttl or DEDUP_WATERMARK_DELAY
    )
    partially_deduplicated = watermarked.dropDuplicatesWithinWatermark([key, "_origin"])
    if state_ttl is None:
        return partially_deduplicated.drop(*metadata_cols).dropDuplicates([key])
    return partially_deduplicated.dropDuplicatesWithinWatermark([key]).drop(
        *metadata_cols
    )
