"""Migrate the request log to third normal form, storing each IP address's country once."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from pagetide.operators.addresses import first_country_per_address
from pagetide.sources.bucketed import BucketedLog
from pagetide.sources.stores import LogStore

log = logging.getLogger(__name__)


def merge_addresses(store: LogStore, requests: DataFrame) -> int:
    """Insert new IPs with their first country into the lookup table and return the number added."""
    return store.ip_country.append_missing(first_country_per_address(requests))


def migrate(store: LogStore) -> bool:
    """Move ``country`` from the log to the lookup table. Return False if already migrated.

    The normalized log is published last and atomically, which marks the store as migrated. If the
    job is interrupted before that, a rerun reuses the populated lookup table and continues.
    """
    if store.is_migrated:
        log.info("the request log is already migrated")
        return False
    requests = store.original_requests.read()
    merge_addresses(store, requests)
    row_count = store.normalized_requests.append(requests, arranged=True)
    log.info(
        "migrated: %d requests, %d addresses",
        row_count,
        store.ip_country.read().count(),
    )
    return True


def migrate_to_buckets(store: LogStore, num_buckets: int | None = None) -> BucketedLog:
    """Migrate if needed, then publish a snapshot of both tables bucketed by IP address.

    This shuffles the log once and avoids a shuffle in every later join with a lookup table that is
    too large to broadcast. Call it again to include newly ingested requests.
    """
    migrate(store)
    requests = store.requests.read()
    lookup = store.ip_country.read()
    return BucketedLog.publish(requests, lookup, store.folder / "bucketed", num_buckets)


def count_table_rows(store: LogStore) -> DataFrame:
    """Return the row counts of the request log and the lookup table."""
    requests, lookup = (
        table.read().agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in [
            ("requests", store.requests),
            ("ip_country", store.ip_country),
        ]
    )
    return requests.union(lookup)
