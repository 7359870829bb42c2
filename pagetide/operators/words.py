"""Tokenization and bigram statistics for HTML pages."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    size,
    spark_partition_id,
)

from pagetide.functions.html import adjacent_pairs, words
from pagetide.functions.http import extract_url_authority
from pagetide.operators.ranking import top, top_k_per_group

# The frequent-items sketch's error is at most this factor * total count / number of tracked items.
_SKETCH_ERROR = 3.5
# Per-task sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def tokens(crawl: DataFrame) -> DataFrame:
    """Return the word count and space-separated words of each crawled page."""
    tokenized = crawl.select("page_id", words(col("html")).alias("words"))
    return tokenized.select(
        "page_id",
        size("words").cast("long").alias("word_count"),
        array_join("words", " ").alias("words"),
    )


def bigrams(pages: DataFrame, *keep_cols: str, html: str = "body") -> DataFrame:
    """Return one row per adjacent word pair, with ``keep_cols``, ``pair_no`` and ``bigram``."""
    tokenized = pages.select(*keep_cols, words(col(html)).alias("words"))
    pairs = tokenized.select(
        *keep_cols, posexplode(adjacent_pairs(col("words"))).alias("at", "pair")
    )
    return pairs.select(
        *keep_cols,
        (col("at") + 1).alias("pair_no"),
        concat("pair.first", lit(" "), "pair.second").alias("bigram"),
    )


def bigram_counts(pages: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each bigram across all pages."""
    return bigrams(pages).groupBy("bigram").agg(count("*").alias("occurrences"))


def top_bigrams(pages: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent bigrams, breaking ties lexicographically."""
    ranked = top(bigram_counts(pages), k, [desc("occurrences"), "bigram"])
    return ranked.select("bigram", "place", "occurrences")


def top_bigrams_by_host(crawl: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent bigrams for each host in a crawl."""
    with_host = crawl.withColumn("host", extract_url_authority(col("url")))
    counts = (
        bigrams(with_host, "host", html="html")
        .groupBy("host", "bigram")
        .agg(count("*").alias("occurrences"))
    )
    ranked = top_k_per_group(counts, k, ["host"], [desc("occurrences"), "bigram"])
    return ranked.select("host", "bigram", "place", "occurrences")


def frequent_bigrams(
    pages: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find all bigrams with relative frequency at least ``share``, in one pass using sketches.

    With T total bigrams, each ``estimate`` is within ``error * T`` of the true count, and no
    bigram with a count below ``(share - 2 * error) * T`` is reported. Each task shuffles one
    fixed-size sketch instead of individual bigrams.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    max_tracked = math.ceil(_SKETCH_ERROR / error)
    max_results = min(math.ceil(1 / (share - 2 * error)), max_tracked)
    sketches = (
        bigrams(pages)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(bigram, {max_tracked})").alias("sketch"),
            count("*").alias("bigrams"),
        )
    )
    # Without a grouping key, Spark would also build an empty sketch, which it cannot serialize.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("bigrams").alias("total_bigrams"),
    )
    candidates = inline(expr(f"approx_top_k_estimate(sketch, {max_results})"))
    return merged.select(
        candidates.alias("bigram", "estimate"), "total_bigrams"
    ).filter(col("estimate") >= (share - error) * col("total_bigrams"))
