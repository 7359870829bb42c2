"""Queries that parse, classify, route and ingest raw requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from pagetide import servers
from pagetide.functions.http import path_file_name
from pagetide.operators import latency, records, requests
from pagetide.operators.pages import SITE_PREFIX
from pagetide.operators.requests import CLIENT_HEADERS, deduplicate_requests
from pagetide.plans.ingest import Ingester, replay_decisions, count_stored_rows
from pagetide.queries.shared_sql import CLASSIFIED_CTE, PARSED_CTE, ROUTED_CTE
from pagetide.runtime.scratch import create_scratch_folder
from pagetide.schemas import ERROR_LOG, REQUEST_LOG
from pagetide.sources.catalog import Catalog
from pagetide.sources.inputs import read_table
from pagetide.sources.stores import create_scratch_log_store


def _read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_requests")


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_objects")


def _load_classified_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.classify(
        requests.parse(_read_raw_requests(spark, data_dir)), _objects(spark, data_dir)
    )


def _replay_server_decisions(
    spark: SparkSession, data_dir: str, server: servers.ServerConfig
) -> DataFrame:
    backends = read_table(spark, data_dir, "backends") if server.tags else None
    store = create_scratch_log_store(spark)
    return replay_decisions(
        _read_raw_requests(spark, data_dir),
        _objects(spark, data_dir),
        server,
        store,
        backends,
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into one typed row with its client fields, file name and banned flag."""
    return deduplicate_requests(
        requests.parse(_read_raw_requests(spark, data_dir)),
        *CLIENT_HEADERS,
        "file_name",
        "is_banned",
    )


PARSE_REQUESTS_SQL = f"""
WITH {PARSED_CTE}
SELECT request_id, country, client_ip, gender, age, income, time_of_day, file_name, is_banned
FROM parsed"""


def lookup_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested file's request count, whether it is stored, and its size."""
    return requests.requested_objects(
        _read_raw_requests(spark, data_dir), _objects(spark, data_dir)
    )


LOOKUP_OBJECTS_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, count(*) AS request_count, object_name IS NOT NULL AS is_stored, size_bytes
FROM parsed LEFT JOIN site_objects ON object_name = 'site/' || file_name
WHERE http_method = 'GET' AND file_name <> '' GROUP BY ALL"""


def lookup_indexed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same result as ``lookup_objects``, using a sorted catalog for file pruning."""
    raw_requests = _read_raw_requests(spark, data_dir)
    catalog_dir = create_scratch_folder(spark)
    object_name = concat(lit(f"{SITE_PREFIX}/"), path_file_name(col("url_path")))
    requested_names = raw_requests.select(object_name.alias("object_name"))
    objects = Catalog.of_table(data_dir, catalog_dir, scanned_bytes=0).covering(
        requested_names
    )
    return requests.requested_objects(raw_requests, objects)


LOOKUP_INDEXED_OBJECTS_SQL = LOOKUP_OBJECTS_SQL


def classify_standard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard file server's response to each request."""
    decisions = _replay_server_decisions(spark, data_dir, servers.STANDARD_SERVER)
    return decisions.select(
        "request_id", "file_name", "http_status", "reason", "served_bytes"
    )


CLASSIFY_STANDARD_REQUESTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT request_id, file_name, http_status, reason, served_bytes FROM classified"""


def classify_function_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serverless handler's response to each request.

    The handler decodes URLs and reads the ``?file=`` query parameter.
    """
    decisions = _replay_server_decisions(spark, data_dir, servers.FUNCTION_SERVER)
    return decisions.select("request_id", "file_name", "http_status", "reason")


def classify_balanced_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load-balanced servers' response and the serving zone for each request."""
    decisions = _replay_server_decisions(spark, data_dir, servers.BALANCED_SERVER)
    return decisions.selectExpr(
        "request_id", "http_status", "reason", "zone AS server_zone"
    )


CLASSIFY_BALANCED_REQUESTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT request_id, if(is_check, 200, http_status) AS http_status,
       if(is_check, 'health', reason) AS reason, server_zone
FROM (SELECT *, http_method = 'GET' AND url_path = '/health' AS is_check FROM classified)"""


def classify_cluster_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the container cluster's responses by pod, reason and HTTP status."""
    decisions = _replay_server_decisions(spark, data_dir, servers.CLUSTER_SERVER)
    by_pod = decisions.groupBy(col("pod").alias("pod_name"), "reason", "http_status")
    return by_pod.agg(count("*").alias("request_count"))


CLASSIFY_CLUSTER_REQUESTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT pod_name, if(is_check, 'health', reason) AS reason,
       if(is_check, 200, http_status) AS http_status, count(*) AS request_count
FROM (SELECT *, http_method = 'GET' AND url_path IN ('/health', '/healthz') AS is_check
      FROM classified)
GROUP BY ALL"""


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows routed to the request log, before column length validation."""
    return records.request_rows(_load_classified_requests(spark, data_dir)).distinct()


ROUTE_REQUESTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT request_id, created_at, country, client_ip, gender, age, income, is_banned, time_of_day,
       requested_file
FROM classified WHERE http_status IN (200, 403)"""


def route_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows routed to the error log, before column length validation."""
    return records.error_rows(_load_classified_requests(spark, data_dir)).distinct()


ROUTE_ERRORS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT request_id, created_at, requested_file, http_status AS error_code
FROM classified WHERE http_status IN (400, 403, 404, 500)"""


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw requests into an empty store and count the rows written to each output."""
    store = create_scratch_log_store(spark)
    Ingester(store, _objects(spark, data_dir)).ingest(
        _read_raw_requests(spark, data_dir)
    )
    return count_stored_rows(store)


INGEST_REQUESTS_SQL = f"""
WITH {ROUTED_CTE}
SELECT destination, http_status, count(*) AS row_count
FROM routed WHERE destination IS NOT NULL GROUP BY ALL"""


def append_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append served and banned requests to a copy of the request log and return the new rows."""
    store = create_scratch_log_store(spark).start_from(
        requests=read_table(spark, data_dir, "request_log")
    )
    ingester = Ingester(
        store, _objects(spark, data_dir), outputs=("requests", "quarantine")
    )
    ingester.ingest(_read_raw_requests(spark, data_dir))
    appended_df = store.requests.read().filter("request_id IS NOT NULL")
    return appended_df.select("request_id", *REQUEST_LOG.names)


def append_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append failed requests to a copy of the error log and return the new rows."""
    store = create_scratch_log_store(spark).start_from(
        errors=read_table(spark, data_dir, "error_log")
    )
    ingester = Ingester(
        store, _objects(spark, data_dir), outputs=("errors", "quarantine")
    )
    ingester.ingest(_read_raw_requests(spark, data_dir))
    appended_df = store.errors.read().filter("request_id IS NOT NULL")
    return appended_df.select("request_id", *ERROR_LOG.names)


def oversize_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request values that exceed the request log's column length limits."""
    parsed_df = requests.parse(_read_raw_requests(spark, data_dir))
    return records.oversize_values(records.with_log_columns(parsed_df)).distinct()


OVERSIZE_REQUEST_VALUES_SQL = f"""
WITH {PARSED_CTE},
sizes AS (
    SELECT request_id,
           unnest(['country', 'client_ip', 'gender', 'age', 'income', 'time_of_day',
                   'requested_file']) AS column_name,
           length(unnest([country, client_ip, gender, age, income, time_of_day,
                          requested_file]))::INT AS char_count,
           unnest([100, 45, 20, 50, 50, 20, 512]) AS max_chars
    FROM parsed)
SELECT * FROM sizes WHERE char_count > max_chars"""


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit log with zone and pod tags and return each event with its main detail."""
    enriched_df = requests.with_backend(
        _load_classified_requests(spark, data_dir),
        read_table(spark, data_dir, "backends"),
    )
    audit_log = create_scratch_log_store(spark).audit
    audit_log.append(
        records.audit_records(
            enriched_df, servers.ServerConfig(tags=("zone", "pod"))
        ).distinct()
    )
    return records.summarize_audit_records(audit_log.read())


AUDIT_EVENTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT request_id, event_name, severity,
       CASE http_status WHEN 501 THEN http_method WHEN 403 THEN country WHEN 500 THEN storage_error
            ELSE 'site/' || file_name END AS detail,
       server_zone, pod_name
FROM classified JOIN (
    VALUES (501, 'UNSUPPORTED_METHOD', 'WARNING'), (403, 'FORBIDDEN_COUNTRY', 'CRITICAL'),
           (500, 'INTERNAL_ERROR', 'ERROR'), (404, 'FILE_NOT_FOUND', 'WARNING')
) kinds(http_status, event_name, severity) USING (http_status)"""


def request_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four stage durations of each GET request, in milliseconds."""
    return records.timing_records(
        requests.parse(_read_raw_requests(spark, data_dir))
    ).distinct()


REQUEST_TIMINGS_SQL = f"""
WITH {PARSED_CTE}
SELECT request_id, coalesce(headers_ns, 0) / 1e6 AS headers_ms,
       if(file_name = '' OR is_banned = 1, 0, coalesce(read_ns, 0)) / 1e6 AS read_ms,
       coalesce(send_ns, 0) / 1e6 AS send_ms, coalesce(insert_ns, 0) / 1e6 AS insert_ms
FROM parsed WHERE http_method = 'GET'"""


def bytes_served_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily volume of content served to each country."""
    return requests.served_volume(_load_classified_requests(spark, data_dir))


BYTES_SERVED_BY_COUNTRY_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT log_date, country, count(*) AS served_count, count(DISTINCT file_name) AS distinct_files,
       sum(served_bytes)::BIGINT AS served_bytes
FROM classified WHERE http_status = 200 GROUP BY ALL"""


def stage_latency_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency statistics by zone and request stage."""
    return latency.latency_by_zone(
        _read_raw_requests(spark, data_dir), read_table(spark, data_dir, "backends")
    )


STAGE_LATENCY_BY_ZONE_SQL = f"""
WITH {PARSED_CTE},
durations AS (
    SELECT server_zone, unnest(['headers', 'read', 'send', 'insert']) AS stage,
           unnest([headers_ns, read_ns, send_ns, insert_ns]) / 1e6 AS ms
    FROM parsed WHERE http_method = 'GET')
SELECT server_zone, stage, count(*) AS sample_count, avg(ms) AS mean_ms,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms,
       quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM durations WHERE ms IS NOT NULL GROUP BY ALL"""


def approx_hourly_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency by hour and request stage."""
    return latency.approx_hourly_latency(_read_raw_requests(spark, data_dir))
