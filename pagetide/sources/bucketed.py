"""The migrated request log and its IP lookup table, bucketed for shuffle-free joins.

Both are bucketed by client IP. That alone would put all requests from a gateway in one bucket, so
hot IPs are salted to avoid skew, and their lookup rows are replicated once per salt value.
"""

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from pagetide.operators.joins import KeyCounts
from pagetide.runtime.folders import Folder
from pagetide.runtime.journal import VersionedOutput
from pagetide.runtime.session import run_concurrently
from pagetide.runtime.sizes import get_shuffle_partitions
from pagetide.sources.database import quoted

_BUCKET_COLUMNS = ["client_ip", "_salt"]


class BucketedLog:
    """The current version of a bucketed log. Spark reads bucketing metadata only from its catalog,
    so opening the log registers both tables as external tables, without moving any files.
    """

    def __init__(self, folder: Folder):
        version_dir = VersionedOutput(folder).current()
        if version_dir is None:
            raise FileNotFoundError(
                f"no bucketed log has been published in {folder.path}"
            )
        layout = json.loads((version_dir / "layout.json").read_text())
        self._requests, self._lookup = (
            _read_bucketed_table(
                version_dir / name, StructType.fromJson(layout[name]), layout["buckets"]
            )
            for name in ("requests", "lookup")
        )

    @classmethod
    def publish(
        cls,
        requests_df: DataFrame,
        lookup_df: DataFrame,
        folder: Folder,
        buckets: int | None = None,
    ) -> "BucketedLog":
        """Publish the log (without ``country``) and the lookup, superseding any previous version.

        ``buckets`` defaults to the number of shuffle partitions.
        """
        spark = requests_df.sparkSession
        buckets = buckets or get_shuffle_partitions(spark)

        def write_version(version_dir: Folder) -> None:
            with KeyCounts(requests_df.groupBy("client_ip").count()) as ip_counts:
                hot_keys = ip_counts.hot_keys("client_ip")
                tables = {
                    "requests": hot_keys.salted(
                        requests_df.drop("country"), _BUCKET_COLUMNS[:1], xxhash64("id")
                    ),
                    "lookup": hot_keys.copied(
                        lookup_df.select("client_ip", "country"), _BUCKET_COLUMNS[:1]
                    ),
                }
                # Bucket assignment hashes the key, and the hash depends on the data type.
                salt = col("_salt").cast("int")
                tables = {
                    name: df.withColumn("_salt", salt) for name, df in tables.items()
                }
                write_jobs = (
                    partial(_write, tables[name], version_dir / name, buckets)
                    for name in tables
                )
                run_concurrently(spark, *write_jobs)
            layout = {name: df.schema.jsonValue() for name, df in tables.items()}
            (version_dir / "layout.json").write_text(
                json.dumps({"buckets": buckets, **layout})
            )

        VersionedOutput(folder).publish(write_version)
        return cls(folder)

    def denormalized(self) -> DataFrame:
        """Join the log to the lookup to add ``country``. Rows with an unmatched IP are dropped."""
        return self._requests.join(self._lookup, _BUCKET_COLUMNS).drop("_salt")

    def address_counts(self) -> DataFrame:
        """Return ``country`` and ``request_count`` for each IP in both the log and the lookup."""
        partial_counts_df = (
            self._requests.groupBy(_BUCKET_COLUMNS)
            .count()
            .join(self._lookup, _BUCKET_COLUMNS)
        )
        return partial_counts_df.groupBy("client_ip", "country").agg(
            F.sum("count").alias("request_count")
        )


def _write(rows: DataFrame, folder: Folder, buckets: int) -> None:
    """Write a bucketed table, repartitioning first so each bucket is a single sorted file."""
    writer = (
        rows.repartition(buckets, *_BUCKET_COLUMNS)
        .write.bucketBy(buckets, *_BUCKET_COLUMNS)
        .sortBy(*_BUCKET_COLUMNS)
    )
    writer.saveAsTable(_table_name_for(folder), "parquet", path=folder.qualified_path())


def _read_bucketed_table(folder: Folder, schema: StructType, buckets: int) -> DataFrame:
    bucket_key = ", ".join(_BUCKET_COLUMNS)
    folder.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_table_name_for(folder)} ({schema.toNullable().toDDL()}) "
        f"USING parquet CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets} BUCKETS "
        f"LOCATION {quoted(folder.qualified_path())}"
    )
    return folder.spark.table(_table_name_for(folder))


def _table_name_for(folder: Folder) -> str:
    return f"bucketed_{uuid.uuid5(uuid.NAMESPACE_URL, folder.qualified_path()).hex}"
