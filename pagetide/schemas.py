"""Explicit schemas for the standard input tables. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRINGS = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_columns(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType([*schema, *schema_of(**columns)])


def without_column(schema: StructType, name: str) -> StructType:
    """Return ``schema`` without the named column."""
    return StructType([field for field in schema if field.name != name])


SITE_OBJECTS = schema_of(
    object_name=STRING, size_bytes=LONG, updated_at=TIMESTAMP, body=STRING
)

STAGED_FILES = schema_of(file_path=STRING, modified_at=TIMESTAMP, body=STRING)

CRAWLED_PAGES = schema_of(page_id=LONG, url=STRING, html=STRING)

FETCHES = schema_of(fetch_id=LONG, fetched_at=TIMESTAMP, url=STRING, html=STRING)

RAW_REQUESTS = schema_of(
    request_id=LONG,
    received_at=TIMESTAMP,
    http_method=STRING,
    url_path=STRING,
    headers=ArrayType(schema_of(header_name=STRING, header_value=STRING)),
    peer_addr=STRING,
    backend_id=LONG,
    storage_error=STRING,
    headers_ns=LONG,
    read_ns=LONG,
    send_ns=LONG,
    insert_ns=LONG,
)

BACKENDS = schema_of(backend_id=LONG, zone_path=STRING, pod_name=STRING)

REQUEST_LOG = schema_of(
    id=LONG,
    created_at=TIMESTAMP,
    country=STRING,
    client_ip=STRING,
    gender=STRING,
    age=STRING,
    income=STRING,
    is_banned=INT,
    time_of_day=STRING,
    requested_file=STRING,
)

ERROR_LOG = schema_of(
    id=LONG, created_at=TIMESTAMP, requested_file=STRING, error_code=INT
)

# Maximum lengths, in characters, of the string columns in the request and error logs.
LOG_WIDTHS = {
    "country": 100,
    "client_ip": 45,
    "gender": 20,
    "age": 50,
    "income": 50,
    "time_of_day": 20,
    "requested_file": 512,
}

IP_COUNTRY = schema_of(client_ip=STRING, country=STRING)

ALERT_MESSAGES = schema_of(message_id=LONG, published_at=TIMESTAMP, payload=BINARY)

PROBE_RESULTS = schema_of(
    probe_id=LONG,
    run_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    url_path=STRING,
    http_status=INT,
    body_bytes=LONG,
    server_zone=STRING,
    error_text=STRING,
)

BROWSE_LOG = schema_of(
    id=LONG,
    created_at=TIMESTAMP,
    client_ip=STRING,
    is_banned=INT,
    requested_file=STRING,
)

CRAWL_LINKS = schema_of(
    link_id=LONG, source_url=STRING, target_url=STRING, found_at=TIMESTAMP
)

TABLES = {
    "site_objects": SITE_OBJECTS,
    "staged_files": STAGED_FILES,
    "pages": CRAWLED_PAGES,
    "crawled_pages": FETCHES,
    "raw_requests": RAW_REQUESTS,
    "backends": BACKENDS,
    "request_log": REQUEST_LOG,
    "error_log": ERROR_LOG,
    "ip_country": IP_COUNTRY,
    "alert_messages": ALERT_MESSAGES,
    "probe_results": PROBE_RESULTS,
    "browse_log": BROWSE_LOG,
    "crawl_links": CRAWL_LINKS,
}
