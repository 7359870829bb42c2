"""Queries on the IP-to-country lookup table: migration, joins and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pagetide.operators import addresses
from pagetide.plans.migration import (
    merge_addresses,
    migrate,
    migrate_to_buckets,
    count_table_rows,
)
from pagetide.queries.shared_sql import BANNED_COUNTRIES_EXPR
from pagetide.runtime.scratch import create_scratch_folder
from pagetide.schemas import REQUEST_LOG
from pagetide.sources.bucketed import BucketedLog
from pagetide.sources.inputs import read_table
from pagetide.sources.stores import create_scratch_log_store


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_country")


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the log twice to exercise idempotency, then count requests per IP."""
    store = create_scratch_log_store(spark).start_from(
        requests=_requests(spark, data_dir)
    )
    migrate(store)
    migrate(store)
    counts = (
        store.requests.read()
        .groupBy("client_ip")
        .agg(count("*").alias("request_count"))
    )
    return store.ip_country.read().join(counts, "client_ip")


NORMALIZE_REQUESTS_SQL = """
SELECT client_ip, arg_min(country, id) AS country, count(*) AS request_count
FROM request_log GROUP BY client_ip"""


def migration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the log using the existing lookup and return both tables' row counts."""
    store = create_scratch_log_store(spark).start_from(
        requests=_requests(spark, data_dir), ip_country=_lookup(spark, data_dir)
    )
    migrate(store)
    return count_table_rows(store)


MIGRATION_COUNTS_SQL = """
SELECT 'requests' AS table_name, count(*) AS row_count FROM request_log
UNION ALL
SELECT 'ip_country', count(*)
FROM (SELECT client_ip FROM request_log UNION SELECT client_ip FROM ip_country)"""


def merge_ip_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log's client IPs into a copy of the lookup table and flag the inserted rows."""
    lookup = _lookup(spark, data_dir)
    store = create_scratch_log_store(spark).start_from(ip_country=lookup)
    merge_addresses(store, _requests(spark, data_dir))
    existing_ips = lookup.select("client_ip", lit(False).alias("is_new"))
    return (
        store.ip_country.read()
        .join(existing_ips, "client_ip", "left")
        .fillna({"is_new": True})
    )


MERGE_IP_COUNTRY_SQL = """
SELECT client_ip, country, false AS is_new FROM ip_country
UNION ALL
SELECT client_ip, arg_min(country, id), true
FROM request_log ANTI JOIN ip_country USING (client_ip) GROUP BY client_ip"""


def denormalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-migration view of the request log, with countries from the lookup table."""
    return addresses.denormalize(_requests(spark, data_dir), _lookup(spark, data_dir))


DENORMALIZE_REQUESTS_SQL = """
SELECT id, created_at, ip_country.country, client_ip, gender, age, income, is_banned, time_of_day,
       requested_file
FROM request_log JOIN ip_country USING (client_ip)"""


def normalize_into_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the log into tables bucketed by client IP and count requests per IP."""
    store = create_scratch_log_store(spark).start_from(
        requests=_requests(spark, data_dir)
    )
    return migrate_to_buckets(store).address_counts()


NORMALIZE_INTO_BUCKETS_SQL = NORMALIZE_REQUESTS_SQL


def denormalize_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log and lookup table bucketed by client IP, then join them without a shuffle."""
    requests = _requests(spark, data_dir)
    lookup = _lookup(spark, data_dir)
    bucketed_log = BucketedLog.publish(requests, lookup, create_scratch_folder(spark))
    return bucketed_log.denormalized().select(REQUEST_LOG.names)


DENORMALIZE_FROM_BUCKETS_SQL = DENORMALIZE_REQUESTS_SQL


def ip_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's distinct (IP, country) pairs to identify IPs with multiple countries."""
    return addresses.distinct_address_countries(_requests(spark, data_dir))


IP_COUNTRY_PAIRS_SQL = """
SELECT client_ip, min(country) AS country, count(*) AS request_count,
       count(*) OVER (PARTITION BY client_ip) AS countries_of_ip
FROM request_log GROUP BY client_ip, lower(strip_accents(request_log.country))"""


def migration_country_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request counts per country before and after migration, including reassignments."""
    return addresses.compute_country_drift(
        _requests(spark, data_dir), _lookup(spark, data_dir)
    )


MIGRATION_COUNTRY_DRIFT_SQL = f"""
WITH sides AS (
    SELECT unnest([r.country, m.country]) AS spelling, unnest([true, false]) AS is_old,
           lower(strip_accents(r.country)) <> lower(strip_accents(m.country)) AS moves
    FROM request_log r JOIN ({MERGE_IP_COUNTRY_SQL}) m USING (client_ip))
SELECT min(spelling) AS country,
       count(*) FILTER (is_old) AS requests_before, count(*) FILTER (NOT is_old) AS requests_after,
       count(*) FILTER (is_old AND moves) AS moved_out,
       count(*) FILTER (NOT is_old AND moves) AS moved_in
FROM sides GROUP BY lower(strip_accents(spelling))"""


def ban_bypass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report served requests that match a banned country by spelling variant or IP lookup."""
    return addresses.find_ban_bypasses(
        _requests(spark, data_dir), _lookup(spark, data_dir)
    )


BAN_BYPASS_REPORT_SQL = f"""
WITH banned AS (SELECT unnest({BANNED_COUNTRIES_EXPR}) AS name)
SELECT r.client_ip, coalesce(spelled.name, located.name) AS banned_country,
       if(spelled.name IS NULL, 'address', 'spelling') AS reason, count(*) AS request_count,
       min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
FROM request_log r
LEFT JOIN ip_country l ON l.client_ip = nullif(r.client_ip, '')
LEFT JOIN banned spelled ON lower(spelled.name) = lower(strip_accents(trim(r.country, ' ')))
LEFT JOIN banned located ON lower(located.name) = lower(strip_accents(trim(l.country, ' ')))
WHERE is_banned = 0 AND banned_country IS NOT NULL GROUP BY ALL"""
