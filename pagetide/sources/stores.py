"""Schemas and storage layout of the job outputs: site objects, logs and their auxiliary tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pagetide import schemas
from pagetide.functions.timestamps import MILLISECOND, floor_timestamp
from pagetide.runtime.folders import Folder
from pagetide.runtime.scratch import create_scratch_folder
from pagetide.runtime.session import run_concurrently
from pagetide.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, schema_of
from pagetide.sources.tables import TARGET_FILE_BYTES, AppendTable, UpsertTable

# ``request_id`` links a log row to its raw request. It is null for imported history.
STORED_REQUESTS = schemas.with_columns(schemas.REQUEST_LOG, request_id=LONG)
STORED_ERRORS = schemas.with_columns(schemas.ERROR_LOG, request_id=LONG)
NORMALIZED_REQUESTS = schemas.without_column(STORED_REQUESTS, "country")

QUARANTINE = schema_of(
    request_id=LONG,
    table_name=STRING,
    created_at=TIMESTAMP,
    http_status=INT,
    reason=STRING,
    record=STRING,
)

AUDIT = schema_of(
    request_id=LONG,
    received_at=TIMESTAMP,
    http_status=INT,
    event=STRING,
    severity=STRING,
    method=STRING,
    path=STRING,
    country=STRING,
    file_requested=STRING,
    remote_addr=STRING,
    file_path=STRING,
    error=STRING,
    zone=STRING,
    pod=STRING,
)

TIMINGS = schema_of(
    request_id=LONG,
    received_at=TIMESTAMP,
    http_status=INT,
    headers_ms=DOUBLE,
    read_ms=DOUBLE,
    send_ms=DOUBLE,
    insert_ms=DOUBLE,
)

RESPONSES = schema_of(
    request_id=LONG,
    received_at=TIMESTAMP,
    http_status=INT,
    served_version=STRING,
    served_bytes=LONG,
)


def open_object_store(spark: SparkSession, path: str) -> UpsertTable:
    """Open the site objects table at ``path``, which has one current row per object name."""
    return UpsertTable(Folder(spark, path), schemas.SITE_OBJECTS, ["object_name"])


class LogStore:
    """The request jobs' output tables under one folder. Supports a single writer at a time.

    Migration copies the request log to a table without ``country``. After that, ``requests`` refers
    to the new table, and the original is left for its owner to archive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        log_table = partial(
            self._table, key=["request_id"], dated_by="created_at", merges=True
        )
        self.original_requests = log_table("requests", STORED_REQUESTS)
        self.normalized_requests = log_table("requests_normalized", NORMALIZED_REQUESTS)
        self.errors = log_table("errors", STORED_ERRORS)
        self.audit = log_table(
            "audit", AUDIT, dated_by="received_at", file_format="json"
        )
        self.timings = log_table("timings", TIMINGS, dated_by="received_at")
        self.responses = log_table("responses", RESPONSES, dated_by="received_at")
        # Streaming jobs consume the alerts table as a queue, so it is never compacted.
        self.alerts = self._table(
            "alerts", schemas.ALERT_MESSAGES, ["message_id"], dated_by="published_at"
        )
        aux_table = partial(self._table, merges=True)
        self.quarantine = aux_table(
            "quarantine", QUARANTINE, ["request_id", "table_name"]
        )
        self.ip_country = aux_table("ip_country", schemas.IP_COUNTRY, ["client_ip"])

    @property
    def is_migrated(self) -> bool:
        return self.normalized_requests.load_count() > 0

    @property
    def requests(self) -> AppendTable:
        return self.normalized_requests if self.is_migrated else self.original_requests

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact the small files of all tables that allow it and return the superseded paths."""
        tables = [
            val
            for val in vars(self).values()
            if isinstance(val, AppendTable) and val.merges
        ]
        run_concurrently(
            self.spark, *(partial(table.compact, target_bytes) for table in tables)
        )
        return [path for table in tables for path in table.superseded()]

    def last_id(self) -> int:
        """Return the maximum id across the request and error logs, or 0 if both are empty."""
        if not (self.requests.load_count() or self.errors.load_count()):
            return 0
        ids_df = (
            self.requests.read().select("id").union(self.errors.read().select("id"))
        )
        return ids_df.agg(F.max("id")).first()[0] or 0

    def start_from(
        self,
        requests: DataFrame | None = None,
        errors: DataFrame | None = None,
        ip_country: DataFrame | None = None,
    ) -> "LogStore":
        """Seed the store from external tables, preserving ids. Tables already loaded are skipped.

        A request log without ``country`` is treated as migrated and needs the IP-to-country lookup.
        """
        if ip_country is not None:
            self.ip_country.initialize(ip_country)
        if errors is not None:
            self.errors.initialize(to_stored_log(errors))
        if requests is not None:
            if "country" in requests.columns:
                self.original_requests.initialize(to_stored_log(requests))
            elif self.ip_country.load_count():
                self.normalized_requests.initialize(to_stored_log(requests))
            else:
                raise ValueError(
                    "the log has been migrated, so its address lookup is needed too"
                )
        return self

    def _table(
        self, name: str, schema: StructType, key: list[str], **options
    ) -> AppendTable:
        return AppendTable(self.folder / name, schema, key, **options)


def create_scratch_log_store(spark: SparkSession) -> LogStore:
    """Create an empty temporary store for trial runs. It lasts until the application ends."""
    return LogStore(spark, create_scratch_folder(spark).path)


def to_stored_log(log_df: DataFrame) -> DataFrame:
    """Convert an external log to the stored format: millisecond timestamps, null ``request_id``."""
    created_at = floor_timestamp(col("created_at"), MILLISECOND)
    return log_df.withColumns(
        {"created_at": created_at, "request_id": lit(None).cast(LONG)}
    )
