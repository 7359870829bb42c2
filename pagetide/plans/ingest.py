"""Ingest raw requests into a server's logs, alerts, audit events and timings."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from pagetide.functions.timestamps import to_utc_date
from pagetide.operators import records
from pagetide.operators.addresses import first_country_per_address
from pagetide.operators.alerts import build_alert_messages
from pagetide.operators.joins import NO_HOT_KEYS, skew_aware_join
from pagetide.operators.pages import normalize_prefix
from pagetide.operators.ranking import KeyRangePartitioner, numbered
from pagetide.operators.requests import (
    classify,
    deduplicate_requests,
    parse,
    with_backend,
)
from pagetide.runtime.scratch import Snapshot, scratch_scope
from pagetide.runtime.session import default_settings, run_concurrently
from pagetide.servers import LOGGING_SERVER, ServerConfig
from pagetide.sources.catalog import Catalog
from pagetide.sources.stores import LogStore
from pagetide.sources.tables import AppendTable

log = logging.getLogger(__name__)

OUTPUTS = ("requests", "errors", "quarantine", "alerts", "audit", "timings")

# Use a shuffled hash join to avoid sorting requests when all site partitions fit this threshold.
JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Returns the current contents of a table.
DataFrameProvider = Callable[[], DataFrame]


def replay_decisions(
    raw: DataFrame,
    objects: DataFrame,
    server: ServerConfig,
    store: LogStore,
    backends: DataFrame | None = None,
) -> DataFrame:
    """Replay a server's decisions over recorded traffic and return them, one row per request.

    Audit events and alerts are appended to the store unless already present. ``backends`` is
    required if the server tags its records with a zone or pod.
    """
    classified = classify(parse(raw, server), objects, server)
    if server.tags:
        if backends is None:
            raise ValueError(f"the backends table is needed for the tags {server.tags}")
        classified = with_backend(classified, backends)
    response_cols = ["file_name", "http_status", "reason", "served_bytes", *server.tags]
    request_cols = [
        "received_at",
        "http_method",
        "url_path",
        "country",
        "is_banned",
        "storage_error",
    ]
    decisions = Snapshot(
        deduplicate_requests(
            classified, *response_cols, *request_cols, server.reported_address
        )
    ).rows
    run_concurrently(
        store.spark,
        partial(store.audit.append_missing, records.audit_records(decisions, server)),
        partial(store.alerts.append_missing, build_alert_messages(decisions, server)),
    )
    return decisions


@dataclass
class Ingester:
    """Writes the logging server's request records to the store's ``outputs``.

    The site's ``objects`` may be a callable, invoked for every batch. ``uploads`` is also invoked
    per batch, and each upload applies only to requests received at or after its ``updated_at``.
    Pass a large site as a :class:`Catalog` so that each batch reads only the subset it needs.
    """

    store: LogStore
    objects: DataFrame | DataFrameProvider | Catalog
    server: ServerConfig = LOGGING_SERVER
    outputs: tuple[str, ...] = OUTPUTS
    uploads: DataFrameProvider | None = None

    def __post_init__(self):
        self._last_id = self.store.last_id()

    def ingest(self, raw: DataFrame) -> dict[str, int]:
        """Classify requests once, write all outputs, and return the number of rows added to each.

        Each output skips requests it already contains, so batches may overlap and an interrupted
        job can be rerun safely.
        """
        with scratch_scope():
            partitioner = KeyRangePartitioner(raw, "request_id")
            with default_settings(raw.sparkSession, JOIN_SETTINGS):
                batch = _snapshot_decisions(
                    partitioner.distinct(self._classify(parse(raw, self.server)))
                )
            date_range = batch.metrics["first_day"], batch.metrics["last_day"]
            ranked = partitioner.numbered(batch.rows)
            return self._write(
                batch, ranked, lambda table, df: table.append_missing(df, date_range)
            )

    def ingest_fresh(self, parsed: DataFrame, tag: str) -> dict[str, int]:
        """Ingest parsed requests that are known to be new, such as those from a stream.

        Existing rows are not checked for duplicates; outputs that already hold batch ``tag`` skip it.
        """
        with scratch_scope():
            batch = _snapshot_decisions(self._classify(parsed))
            ranked = numbered(batch, [], ["request_id"])
            return self._write(batch, ranked, lambda table, df: table.append(df, tag))

    def _classify(self, parsed: DataFrame) -> DataFrame:
        object_name = concat(
            lit(normalize_prefix(self.server.prefix)), "file_name"
        ).alias("object_name")
        if isinstance(self.objects, Catalog):
            objects = self.objects.covering(parsed.select(object_name))
        else:
            objects = (
                self.objects if isinstance(self.objects, DataFrame) else self.objects()
            )
        uploads = None
        if self.uploads:
            # Filter objects and uploads to the requested names before joining them to each other.
            requested_names = Snapshot(parsed.select(object_name).distinct())
            objects, uploads = (
                skew_aware_join(
                    df, requested_names, "object_name", "left_semi", hot=NO_HOT_KEYS
                )
                for df in (objects, self.uploads())
            )
        return classify(parsed, objects, self.server, uploads).drop("backend_id")

    def _write(
        self,
        batch: Snapshot,
        ranked: DataFrame,
        append: Callable[[AppendTable, DataFrame], int],
    ) -> dict[str, int]:
        if not batch.count:
            return dict.fromkeys(self.outputs, 0)
        outputs = self._records(batch.rows, self._with_ids(ranked, batch.count))
        if "requests" in outputs and self.store.is_migrated:
            # Update the lookup table first so that every logged row can resolve its country.
            self.store.ip_country.append_missing(
                first_country_per_address(outputs["requests"])
            )
        writes = [
            partial(append, getattr(self.store, name), outputs[name])
            for name in outputs
        ]
        rows_added = dict(
            zip(outputs, run_concurrently(self.store.spark, *writes), strict=True)
        )
        log.info("ingested %d requests; rows added: %s", batch.count, rows_added)
        return rows_added

    def _with_ids(self, ranked: DataFrame, row_count: int) -> DataFrame:
        """Assign each request a log ``id`` greater than all stored IDs, in ``request_id`` order."""
        log_id = col("place").cast("long") + self._last_id
        self._last_id += row_count
        return ranked.withColumn("id", log_id)

    def _records(
        self, decisions: DataFrame, with_ids: DataFrame
    ) -> dict[str, DataFrame]:
        row_builders = {"requests": records.request_rows, "errors": records.error_rows}
        logs = {
            name: build_rows(with_ids, "id")
            for name, build_rows in row_builders.items()
        }
        oversized = [
            records.quarantine_records(build_rows(decisions, "http_status"), name)
            for name, build_rows in row_builders.items()
        ]
        is_output_enabled = col("table_name").isin(*self.outputs)
        all_outputs = {
            **{
                name: df.filter(records.fits_log_widths(df))
                for name, df in logs.items()
            },
            "quarantine": reduce(DataFrame.union, oversized).filter(is_output_enabled),
            "alerts": build_alert_messages(decisions, self.server),
            "audit": records.audit_records(decisions, self.server),
            "timings": records.timing_records(decisions, "received_at", "http_status"),
            "responses": decisions,
        }
        return {name: all_outputs[name] for name in self.outputs}


def count_stored_rows(
    store: LogStore, *, by_day: bool = False, server: ServerConfig = LOGGING_SERVER
) -> DataFrame:
    """Count each output's rows by HTTP status, for reconciliation against the ingested input."""
    banned_status = lit(server.banned_status)
    status = col("http_status")

    def read_output(name: str, timestamp_col: str, http_status: Column) -> DataFrame:
        return (
            getattr(store, name)
            .read()
            .select(
                lit(name).alias("destination"),
                to_utc_date(col(timestamp_col)).alias("log_date"),
                http_status.alias("http_status"),
            )
        )

    outputs = [
        read_output(
            "requests",
            "created_at",
            when(col("is_banned") == 1, banned_status).otherwise(200),
        ),
        read_output("errors", "created_at", col("error_code")),
        read_output("quarantine", "created_at", status),
        read_output("alerts", "published_at", banned_status),
        read_output("audit", "received_at", status),
        read_output("timings", "received_at", status),
    ]
    group_cols = ["destination", *(["log_date"] if by_day else []), "http_status"]
    return (
        reduce(DataFrame.union, outputs)
        .groupBy(group_cols)
        .agg(count("*").alias("row_count"))
    )


def _snapshot_decisions(decisions: DataFrame) -> Snapshot:
    """Materialize the decisions once for all outputs and record their date range."""
    day = to_utc_date(col("received_at"))
    return Snapshot(decisions, first_day=F.min(day), last_day=F.max(day))
