"""Parse raw requests and classify them by server response.

The collector has at-least-once delivery, and duplicate requests are identical. These row-level
transformations preserve duplicates; :func:`deduplicate_requests` drops them after column pruning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from pagetide.functions import http
from pagetide.functions.timestamps import to_utc_date
from pagetide.operators.joins import skew_aware_join
from pagetide.operators.pages import SITE_PREFIX, filter_by_prefix
from pagetide.runtime.scratch import Snapshot
from pagetide.servers import STANDARD_SERVER, ServerConfig

# Maps each output column to the client-supplied header it is read from.
CLIENT_HEADERS = {
    "country": "X-country",
    "client_ip": "X-client-IP",
    "gender": "X-gender",
    "age": "X-age",
    "income": "X-income",
    "time_of_day": "X-time",
}


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and the given columns, then drop duplicate rows."""
    return requests.select("request_id", *columns).distinct()


def is_get() -> Column:
    """Return a predicate matching GET, the only method the servers support."""
    return col("http_method") == "GET"


def parse(raw: DataFrame, server: ServerConfig = STANDARD_SERVER) -> DataFrame:
    """Replace the headers with non-null client fields, ``file_name`` and ``is_banned``.

    ``client_ip`` falls back to the peer address only if its header is absent.
    """
    fallbacks = {"client_ip": col("peer_addr")}
    fields = {
        column: http.get_header(
            col("headers"), col("_names"), header, fallbacks.get(column)
        )
        for column, header in CLIENT_HEADERS.items()
    }
    extract_file_name = (
        http.decoded_file_name if server.serverless else http.path_file_name
    )
    return (
        raw.withColumn("_names", http.header_names(col("headers")))
        .withColumns({**fields, "file_name": extract_file_name(col("url_path"))})
        .withColumn(
            "is_banned", col("country").isin(*server.banned_countries).cast("int")
        )
        .drop("headers", "_names")
    )


def classify(
    parsed: DataFrame,
    objects: DataFrame,
    server: ServerConfig = STANDARD_SERVER,
    uploads: DataFrame | None = None,
) -> DataFrame:
    """Add response columns to parsed requests: ``http_status``, ``reason``, ``served_bytes``.

    Each row in ``uploads`` upserts an object, effective from ``updated_at``. Requests are matched
    against the store as of ``received_at``, and ``served_version`` records the version served.
    """
    # Only serverless handlers require text objects, so other servers avoid reading the bodies.
    is_servable = col("body").isNotNull() if server.serverless else lit(True)
    stored = filter_by_prefix(objects, server.prefix).select(
        "file_name", "size_bytes", is_servable.alias("is_servable")
    )
    if uploads is None:
        joined = skew_aware_join(parsed, stored, "file_name").withColumn(
            "version", lit("stored")
        )
    else:
        joined = _join_versions_as_of(
            parsed, stored, filter_by_prefix(uploads, server.prefix)
        )
    rules = [
        ("method", 501, ~is_get()),
        ("health", 200, col("url_path").isin(*server.health_paths)),
        ("banned", server.banned_status, col("is_banned") == 1),
        ("no_name", 400, col("file_name") == ""),
        ("storage", 500, col("storage_error").isNotNull() | ~col("is_servable")),
        ("not_found", 404, col("is_servable").isNull()),
        ("ok", 200, lit(True)),
    ]
    classified = joined.withColumns(
        {
            "http_status": coalesce(*[when(cond, status) for _, status, cond in rules]),
            "reason": coalesce(*[when(cond, reason) for reason, _, cond in rules]),
        }
    )
    is_served = col("reason") == "ok"
    served_columns = {
        "served_bytes": when(is_served, col("size_bytes")),
        "served_version": when(is_served, col("version")),
    }
    return classified.withColumns(served_columns).drop(
        "size_bytes", "is_servable", "version"
    )


def with_backend(requests: DataFrame, backends: DataFrame) -> DataFrame:
    """Add the ``zone`` and ``pod`` of each request's backend, defaulting to 'unknown'."""
    zone = http.last_path_segment(col("zone_path"))
    lookup = backends.select(
        "backend_id", zone.alias("zone"), col("pod_name").alias("pod")
    )
    return skew_aware_join(requests, lookup, "backend_id").fillna(
        "unknown", ["zone", "pod"]
    )


def requested_objects(
    raw: DataFrame, objects: DataFrame, prefix: str = SITE_PREFIX
) -> DataFrame:
    """Return the request count, storage status and size of each file requested with GET."""
    file_requests = deduplicate_requests(
        raw.filter(is_get()), http.path_file_name(col("url_path")).alias("file_name")
    )
    request_counts = (
        file_requests.filter("file_name != ''").groupBy("file_name").count()
    )
    return request_counts.join(
        filter_by_prefix(objects, prefix), "file_name", "left"
    ).select(
        "file_name",
        col("count").alias("request_count"),
        col("object_name").isNotNull().alias("is_stored"),
        "size_bytes",
    )


def served_volume(classified: DataFrame) -> DataFrame:
    """Aggregate served requests, distinct files and bytes by UTC day and unnormalized country."""
    log_date = to_utc_date(col("received_at")).alias("log_date")
    served = deduplicate_requests(
        classified.filter("reason = 'ok'"),
        log_date,
        "country",
        "file_name",
        "served_bytes",
    )
    return served.groupBy("log_date", "country").agg(
        count("*").alias("served_count"),
        count_distinct("file_name").alias("distinct_files"),
        F.sum("served_bytes").alias("served_bytes"),
    )


def _join_versions_as_of(
    parsed: DataFrame, stored: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Join each request to the latest version of its file as of ``received_at``.

    Version timestamps and sizes are collected into one small array per file to avoid join fan-out.
    """
    versions = collect_list(struct("updated_at", "size_bytes")).alias("versions")
    history = stored.join(
        uploads.groupBy("file_name").agg(versions), "file_name", "full"
    )
    latest = array_max(
        F.filter("versions", lambda v: v.updated_at <= col("received_at"))
    )
    is_uploaded = latest.isNotNull()
    as_of_columns = {
        "size_bytes": coalesce(latest.size_bytes, "size_bytes"),
        "is_servable": when(is_uploaded, True).otherwise(col("is_servable")),
        "version": when(is_uploaded, "uploaded").otherwise("stored"),
    }
    return (
        skew_aware_join(parsed, Snapshot(history), "file_name")
        .withColumns(as_of_columns)
        .drop("versions")
    )
