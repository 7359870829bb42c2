"""Streaming jobs that process incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from pagetide.ml.features import model_rows
from pagetide.ml.models import COUNTRY_MODEL_SPEC, Model
from pagetide.operators.addresses import first_country_per_address
from pagetide.operators.records import fits_log_widths
from pagetide.operators.requests import parse
from pagetide.plans.ingest import Ingester
from pagetide.runtime.folders import Folder
from pagetide.runtime.scratch import Snapshot
from pagetide.schemas import IP_COUNTRY, LONG, STRING, schema_of, with_columns
from pagetide.sources.tables import AppendTable, UpsertTable
from pagetide.streaming.runner import STATE_TABLE_PARTS, Checkpoint, write_batches
from pagetide.streaming.seen import write_deduplicated_batches


def ingest_requests(
    raw_df: DataFrame, ingester: Ingester, checkpoint: Checkpoint
) -> StreamingQuery:
    """Stream deduplicated requests into the ingester's logs, alerts, audit events and timings.

    If the ingester's site is a catalog or a function, uploaded pages are visible from the next batch.
    Deduplication only applies within the stream, so don't pass input already ingested by a batch job.
    """
    parsed = parse(raw_df, ingester.server)
    return write_deduplicated_batches(
        parsed, "request_id", ingester.ingest_fresh, checkpoint
    )


def open_live_lookup_table(
    spark: SparkSession,
    path: str,
    seed_df: DataFrame | None = None,
    parts: int = STATE_TABLE_PARTS,
) -> UpsertTable:
    """Open the IP lookup maintained by :func:`update_lookup`, seeding it from ``seed_df`` if new.

    ``request_id`` identifies the request that supplied an entry's country; null for seeded entries.
    """
    schema = with_columns(IP_COUNTRY, request_id=LONG)
    table = UpsertTable(Folder(spark, path), schema, ["client_ip"], parts)
    if seed_df is not None:
        table.initialize(seed_df.withColumn("request_id", lit(None).cast(LONG)))
    return table


def update_lookup(
    raw_df: DataFrame, lookup: UpsertTable, checkpoint: Checkpoint
) -> StreamingQuery:
    """Map each new IP address to the country of its lowest request id, regardless of arrival order.

    Seeded entries are never updated. Values that exceed the lookup's column widths are skipped.
    """

    def upsert_countries(batch_df: DataFrame, tag: str) -> None:
        candidates = Snapshot(
            first_country_per_address(batch_df, "request_id").dropna()
        ).rows
        existing = lookup.read_keys(candidates).select(
            "client_ip",
            col("request_id").alias("stored_id"),
            lit(True).alias("is_stored"),
        )
        joined = candidates.join(existing, "client_ip", "left")
        lookup.upsert(joined.filter("is_stored IS NULL OR request_id < stored_id"), tag)

    parsed = parse(raw_df).select("request_id", "client_ip", "country")
    # Null the id of oversized rows so they never rank first. A filter would scan the headers twice.
    masked = parsed.withColumn(
        "request_id", when(fits_log_widths(parsed), col("request_id"))
    )
    return write_batches(masked, upsert_countries, checkpoint, snapshot=False)


def open_estimates_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table that :func:`estimate_countries` appends to."""
    schema = schema_of(request_id=LONG, client_ip=STRING, predicted=STRING)
    return AppendTable(Folder(spark, path), schema, ["request_id"])


def load_or_train_country_model(requests: DataFrame, path: str) -> Model:
    """Load the country model from ``path``, or train it on the full log if none is saved."""
    return Model.saved(
        COUNTRY_MODEL_SPEC, model_rows(requests), Folder(requests.sparkSession, path)
    )


def estimate_countries(
    raw_df: DataFrame,
    model: Model,
    estimates_table: AppendTable,
    checkpoint: Checkpoint,
) -> StreamingQuery:
    """Predict the country for each incoming request that has an IP address but no country."""
    missing_country_df = parse(raw_df).filter("country = '' AND client_ip != ''")
    return write_deduplicated_batches(
        missing_country_df.select("request_id", "client_ip"),
        "request_id",
        lambda batch_df, tag: estimates_table.append(model.predict(batch_df), tag),
        checkpoint,
    )
