"""Build, parse and format alert messages for requests from banned countries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    format_string,
    is_valid_utf8,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from pagetide.functions.strict_json import is_json, parse_object
from pagetide.functions.text import default_if_empty
from pagetide.functions.timestamps import HOUR, floor_timestamp, format_utc_timestamp
from pagetide.operators.repeats import deduplicate
from pagetide.operators.requests import is_get
from pagetide.servers import ServerConfig

# Alert fields and the defaults used when a field is missing or null.
ALERT_DEFAULTS = {
    "country": "unknown",
    "file_requested": "(none)",
    "remote_addr": "unknown",
}

# Alert line template, and the dashes used by the console and the persistent log.
ALERT_LINE_FORMAT = "[%s] FORBIDDEN REQUEST %s country=%s, file=%s, remote_addr=%s"
CONSOLE_DASH = "--"
LOG_DASH = "—"
# Console prefix for the rejection reason of an invalid message.
ERROR_NOTICE_PREFIX = "[ERROR] Failed to process message: "


def build_alert_messages(requests: DataFrame, server: ServerConfig) -> DataFrame:
    """Build a queue message, keyed by request ID, for each request blocked by the country ban."""
    is_health_check = col("url_path").isin(*server.health_paths)
    is_blocked = is_get() & (col("is_banned") == 1) & ~is_health_check
    if server.serverless:
        file_requested = default_if_empty(
            col("file_name"), ALERT_DEFAULTS["file_requested"]
        )
    else:
        file_requested = col("url_path")
    alert = struct(
        "country",
        file_requested.alias("file_requested"),
        col(server.reported_address).alias("remote_addr"),
    )
    return requests.filter(is_blocked).select(
        col("request_id").alias("message_id"),
        col("received_at").alias("published_at"),
        to_json(alert).cast("binary").alias("payload"),
    )


def parse_valid_alerts(messages: DataFrame) -> DataFrame:
    """Keep messages whose payload is a strict JSON object, replacing it with the alert fields."""
    # Drop invalid messages with explode, since a filter would make Spark parse them twice.
    decoded = messages.withColumn(
        "alert", explode(array_compact(array(_decode_payload())))
    )
    return decoded.withColumns(_alert_fields()).drop("alert", "payload")


def rejected_alerts(messages: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, plus a ``reason``: not_utf8, not_json or not_object."""
    return messages.filter(_decode_payload().isNull()).withColumn(
        "reason", _rejection_reason()
    )


def with_alert_line(
    alerts: DataFrame, dash: str, timestamp: Column | None = None
) -> DataFrame:
    """Add a formatted ``line`` column. ``timestamp`` defaults to the processing time."""
    formatted_time = format_utc_timestamp(
        current_timestamp() if timestamp is None else timestamp
    )
    line = format_string(ALERT_LINE_FORMAT, formatted_time, lit(dash), *ALERT_DEFAULTS)
    return alerts.withColumn("line", line)


def format_console_lines(
    messages: DataFrame, timestamp: Column | None = None
) -> DataFrame:
    """Format each delivered message for the console.

    Valid alerts get their ``line`` and an empty ``detail``. Invalid messages get the error prefix
    as ``line`` and the rejection reason as ``detail``.
    """
    decoded = messages.withColumn("alert", _decode_payload()).withColumns(
        _alert_fields()
    )
    is_valid = col("alert").isNotNull()
    return with_alert_line(decoded, CONSOLE_DASH, timestamp).select(
        "message_id",
        when(is_valid, col("line")).otherwise(ERROR_NOTICE_PREFIX).alias("line"),
        when(is_valid, "").otherwise(_rejection_reason()).alias("detail"),
    )


def count_hourly_alerts(
    messages: DataFrame, dedup_window: str | None = None
) -> DataFrame:
    """Count valid alerts per UTC hour and country, deduplicating redelivered messages."""
    alerts = parse_valid_alerts(messages).select(
        "message_id", "published_at", "country"
    )
    hour_start = floor_timestamp(col("published_at"), HOUR).alias("hour_start")
    return (
        deduplicate(alerts, "message_id", dedup_window)
        .groupBy(hour_start, "country")
        .agg(
            count("*").alias("alert_count"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def _decode_payload() -> Column:
    text = col("payload").cast("string")
    return when(is_valid_utf8(text), parse_object(text, list(ALERT_DEFAULTS)))


def _alert_fields() -> dict[str, Column]:
    return {
        key: coalesce(f"alert.{key}", lit(default))
        for key, default in ALERT_DEFAULTS.items()
    }


def _rejection_reason() -> Column:
    text = try_validate_utf8(col("payload").cast("string"))
    return (
        when(text.isNull(), "not_utf8")
        .when(is_json(text), "not_object")
        .otherwise("not_json")
    )
