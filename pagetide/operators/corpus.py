"""A synthetic site of linked pages, for testing the link jobs at any scale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    lit,
    pmod,
    sequence,
    size,
    substring_index,
    transform,
    try_divide,
    xxhash64,
)

from pagetide.functions.html import STRICT_LINK_PATTERN, extract_link_targets

_HEADER = "<!DOCTYPE html>\n<html>\n<body>\n"
_FILLER = "<p>This page was generated to give the link jobs something to read.\n"
_FOOTER = "</body>\n</html>\n"

_LINKS_PER_TASK = 2_000_000


def generate_pages(
    spark: SparkSession, page_count: int, link_limit: int = 250, seed: int = 0
) -> DataFrame:
    """Generate ``page`` and ``body`` for the pages ``0.html`` to ``<page_count - 1>.html``.

    Each page has 1 to ``link_limit - 1`` blocks, each with filler text and a link to a uniformly
    sampled page. Random values are hashes of the seed, page ID and block index, so the corpus is
    deterministic regardless of partitioning or retries.
    """
    if link_limit < 2:
        raise ValueError("link_limit must be at least 2")

    def random_int(index: Column, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(seed), "id", index), lit(max(upper_bound, 1)))

    def build_block(index: Column) -> Column:
        target = random_int(index, page_count).cast("string")
        return concat(
            lit(f'{_FILLER}<a HREF="'), target, lit('.html">Read on</a></p>\n')
        )

    blocks = transform(
        sequence(lit(1), 1 + random_int(lit(0), link_limit - 1)), build_block
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        page_count * link_limit // _LINKS_PER_TASK,
    )
    return spark.range(page_count, numPartitions=num_partitions).select(
        concat(col("id").cast("string"), lit(".html")).alias("page"),
        concat(lit(_HEADER), array_join(blocks, ""), lit(_FOOTER)).alias("body"),
    )


def compute_link_statistics(pages: DataFrame) -> DataFrame:
    """Return the link count and mean target page ID for each generated page."""
    targets = extract_link_targets(col("body"), STRICT_LINK_PATTERN)
    target_ids = transform(
        targets, lambda name: substring_index(name, ".", 1).cast("double")
    )
    total = aggregate("numbers", lit(0.0), lambda acc, x: acc + x)
    return pages.select("page", target_ids.alias("numbers")).select(
        "page",
        size("numbers").cast("long").alias("link_count"),
        try_divide(total, size("numbers")).alias("mean_target"),
    )
