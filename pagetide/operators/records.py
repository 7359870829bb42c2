"""Build log rows, audit events and timing records from server requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
)

from pagetide.functions.http import extract_decoded_path
from pagetide.functions.timestamps import MILLISECOND, floor_timestamp
from pagetide.operators.pages import normalize_prefix
from pagetide.operators.requests import is_get
from pagetide.schemas import ERROR_LOG, LOG_WIDTHS, REQUEST_LOG
from pagetide.servers import ServerConfig

# Request handling stages. Each stage's duration is in the <stage>_ns column.
STAGES = ("headers", "read", "send", "insert")
NANOS_PER_MILLI = 1e6

# Maps each audited reason to its event name and severity.
AUDIT_EVENTS = {
    "method": ("UNSUPPORTED_METHOD", "WARNING"),
    "banned": ("FORBIDDEN_COUNTRY", "CRITICAL"),
    "storage": ("INTERNAL_ERROR", "ERROR"),
    "not_found": ("FILE_NOT_FOUND", "WARNING"),
}
SERVERLESS_AUDIT_EVENTS = {
    "method": ("UNSUPPORTED_METHOD", "ERROR"),
    "banned": ("FORBIDDEN_COUNTRY", "ERROR"),
    "storage": ("UNEXPECTED_ERROR", "ERROR"),
    "not_found": ("FILE_NOT_FOUND", "ERROR"),
}


def with_log_columns(requests: DataFrame) -> DataFrame:
    """Add the ``created_at`` (millisecond precision) and ``requested_file`` log columns."""
    created_at = floor_timestamp(col("received_at"), MILLISECOND)
    return requests.withColumns(
        {"created_at": created_at, "requested_file": col("url_path")}
    )


def request_rows(classified: DataFrame, *keep: str) -> DataFrame:
    """Build request log rows, without log IDs, for served and banned requests."""
    log_rows = with_log_columns(classified.filter(col("reason").isin("ok", "banned")))
    return log_rows.select("request_id", *keep, *REQUEST_LOG.names[1:])


def error_rows(classified: DataFrame, *keep: str) -> DataFrame:
    """Build error log rows, without log IDs, for failed GET requests, including banned ones."""
    failed = classified.filter(
        col("reason").isin("banned", "no_name", "storage", "not_found")
    )
    log_rows = with_log_columns(failed).withColumn("error_code", col("http_status"))
    return log_rows.select("request_id", *keep, *ERROR_LOG.names[1:])


def fits_log_widths(rows: DataFrame) -> Column:
    """Check that all of a row's string values are within the log column length limits."""
    within_limits = lit(True)
    for name, width in _get_column_widths(rows).items():
        within_limits &= length(name) <= width
    return within_limits


def oversize_values(rows: DataFrame) -> DataFrame:
    """Return one row per value that exceeds its log column width, with its length and the limit."""
    column_lengths = [
        struct(
            lit(name).alias("column_name"),
            length(name).alias("char_count"),
            lit(width).alias("max_chars"),
        )
        for name, width in _get_column_widths(rows).items()
    ]
    return rows.select("request_id", inline(array(*column_lengths))).filter(
        "char_count > max_chars"
    )


def quarantine_records(rows: DataFrame, table_name: str) -> DataFrame:
    """Return log rows that exceed a column width, with the reason and the full row as JSON."""
    error_messages = [
        when(
            length(name) > width,
            format_string(
                f"{name} has %d characters, at most {width} fit", length(name)
            ),
        )
        for name, width in _get_column_widths(rows).items()
    ]
    return rows.filter(~fits_log_widths(rows)).select(
        "request_id",
        lit(table_name).alias("table_name"),
        "created_at",
        "http_status",
        concat_ws("; ", *error_messages).alias("reason"),
        to_json(struct(*rows.columns), {"timeZone": "UTC"}).alias("record"),
    )


def audit_records(classified: DataFrame, server: ServerConfig) -> DataFrame:
    """Build an audit event for each rejected or failed request. Inapplicable fields are null."""
    events = SERVERLESS_AUDIT_EVENTS if server.serverless else AUDIT_EVENTS
    reason = col("reason")
    null_string = lit(None).cast("string")

    def when_reason(reasons: list[str], value: Column) -> Column:
        return when(reason.isin(reasons), value)

    if server.serverless:
        path = when_reason(["method"], extract_decoded_path(col("url_path")))
        file_requested = when_reason(["banned"], col("file_name"))
    else:
        path = when_reason(["method", "banned"], col("url_path"))
        file_requested = null_string
    event_names = [when_reason([code], lit(name)) for code, (name, _) in events.items()]
    severities = [
        when_reason([code], lit(severity)) for code, (_, severity) in events.items()
    ]
    object_name = concat(lit(normalize_prefix(server.prefix)), "file_name")
    error_message = coalesce("storage_error", lit("the object cannot be read as text"))
    return classified.filter(reason.isin(*events)).select(
        "request_id",
        "received_at",
        "http_status",
        coalesce(*event_names).alias("event"),
        coalesce(*severities).alias("severity"),
        when_reason(["method"], col("http_method")).alias("method"),
        path.alias("path"),
        when_reason(["banned"], col("country")).alias("country"),
        file_requested.alias("file_requested"),
        when_reason(["banned"], col(server.reported_address)).alias("remote_addr"),
        when_reason(["not_found"], object_name).alias("file_path"),
        when_reason(["storage"], error_message).alias("error"),
        *[
            (col(tag) if tag in server.tags else null_string).alias(tag)
            for tag in ("zone", "pod")
        ],
    )


def summarize_audit_records(audit_events: DataFrame) -> DataFrame:
    """Normalize audit records to a common schema with a single ``detail`` column."""
    return audit_events.select(
        "request_id",
        col("event").alias("event_name"),
        "severity",
        coalesce("method", "country", "error", "file_path").alias("detail"),
        col("zone").alias("server_zone"),
        col("pod").alias("pod_name"),
    )


def timing_records(parsed_requests: DataFrame, *keep: str) -> DataFrame:
    """Return each GET request's stage durations in milliseconds, or 0 if unmeasured or skipped."""
    nanos = {stage: coalesce(f"{stage}_ns", lit(0)) for stage in STAGES}
    skips_read = (col("file_name") == "") | (col("is_banned") == 1)
    nanos["read"] = when(skips_read, 0).otherwise(nanos["read"])
    millis = [
        (value / NANOS_PER_MILLI).alias(f"{stage}_ms") for stage, value in nanos.items()
    ]
    return parsed_requests.filter(is_get()).select("request_id", *keep, *millis)


def _get_column_widths(rows: DataFrame) -> dict[str, int]:
    return {name: width for name, width in LOG_WIDTHS.items() if name in rows.columns}
