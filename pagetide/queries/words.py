"""Tokenization and bigram queries for site pages and crawled pages."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import words
from pagetide.operators.pages import numbered_pages
from pagetide.plans.site import Site, most_frequent_bigrams
from pagetide.queries.shared_sql import NUMBERED_PAGES_CTE, WORDS_EXPR
from pagetide.sources.inputs import read_table


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_objects", spread=True)


def _read_crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages", spread=True)


def page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each crawled page into a sequence of lowercase words."""
    return words.tokens(_read_crawled_pages(spark, data_dir))


PAGE_TOKENS_SQL = f"""
SELECT page_id, len(w) AS word_count, coalesce(array_to_string(w, ' '), '') AS words
FROM (SELECT page_id, html AS body, {WORDS_EXPR} AS w FROM pages)"""


def page_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bigram in the site with its page and position."""
    return words.bigrams(numbered_pages(_objects(spark, data_dir)), "page")


PAGE_BIGRAMS_SQL = f"""
WITH {NUMBERED_PAGES_CTE},
pairs AS (
    SELECT page, generate_subscripts(w, 1)::INT AS pair_no,
           unnest(w) || ' ' || unnest(w[2:]) AS bigram
    FROM (SELECT page, {WORDS_EXPR} AS w FROM numbered))
SELECT * FROM pairs WHERE bigram IS NOT NULL"""


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each bigram in the site."""
    return words.bigram_counts(numbered_pages(_objects(spark, data_dir)))


BIGRAM_COUNTS_SQL = f"""
SELECT bigram, count(*) AS occurrences FROM ({PAGE_BIGRAMS_SQL}) GROUP BY bigram"""


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's five most frequent bigrams."""
    return most_frequent_bigrams(spark, Site(table=_objects(spark, data_dir)))


TOP_BIGRAMS_SQL = f"""
SELECT bigram, row_number() OVER (ORDER BY occurrences DESC, bigram)::INT AS place, occurrences
FROM ({BIGRAM_COUNTS_SQL}) QUALIFY place <= 5"""


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which bigrams have at least 0.1% support in the site, without counting them all."""
    return words.frequent_bigrams(numbered_pages(_objects(spark, data_dir)))


def host_top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent bigrams for each crawled host."""
    return words.top_bigrams_by_host(_read_crawled_pages(spark, data_dir))


HOST_TOP_BIGRAMS_SQL = f"""
WITH pairs AS (
    SELECT lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           unnest(w) || ' ' || unnest(w[2:]) AS bigram
    FROM (SELECT url, html AS body, {WORDS_EXPR} AS w FROM pages))
SELECT host, bigram,
       row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, bigram)::INT AS place,
       count(*) AS occurrences
FROM pairs WHERE bigram IS NOT NULL GROUP BY host, bigram QUALIFY place <= 5"""
