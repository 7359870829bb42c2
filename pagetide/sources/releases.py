"""Atomic site releases on an object store that does not support rename.

Tasks write objects directly to their final location as uniquely named Parquet *packs*. Only task
attempts that Spark accepts report their packs. A release is committed by writing a manifest that
lists them, so readers never open files orphaned by a failed job or a lost task.

A release is a base plus delta layers. It shares all but its last layer with the previous release.
"""

import sys
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from pagetide.operators.pages import apply_uploads, content_changes
from pagetide.operators.ranking import top_k_per_group
from pagetide.runtime.folders import Folder
from pagetide.runtime.journal import Journal
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.session import default_settings
from pagetide.runtime.sizes import get_broadcast_threshold
from pagetide.schemas import SITE_OBJECTS
from pagetide.sources.buckets import Bucket, open_bucket, call_with_retries

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target uncompressed sizes of a pack and of the row group that a task buffers in memory.
PACK_BYTES = 128 << 20
ROW_GROUP_BYTES = 4 << 20
# A release with this many layers is compacted into one base when the next release is drafted.
MAX_LAYERS = 32


class DraftRelease:
    """An uncommitted release that is not yet visible to readers."""

    def __init__(self, bucket: Bucket, layers: list[list[str]]):
        self._bucket = bucket
        self.layers = layers

    def put(self, objects: DataFrame) -> None:
        """Upsert objects by name. Names must be unique within a call."""
        write = partial(_write_packs, self._bucket, f"packs/{uuid.uuid4().hex}")
        # Limit the Arrow batch size; by default, Spark passes a task up to 64 MB at a time.
        arrow_conf = {
            "spark.sql.execution.arrow.maxBytesPerBatch": str(ROW_GROUP_BYTES)
        }
        with default_settings(objects.sparkSession, arrow_conf):
            packs = (
                objects.select(SITE_OBJECTS.names)
                .mapInArrow(write, "pack string")
                .collect()
            )
        self.layers.append(sorted(row.pack for row in packs))


class ReleaseStore:
    """The numbered releases at a location. Supports a single writer and concurrent readers."""

    def __init__(
        self, spark: SparkSession, location: str, bucket: Bucket | None = None
    ):
        self.folder = Folder(spark, location)
        self._bucket = bucket or open_bucket(self.folder.qualified_path())
        self._manifests = Journal(self.folder / "manifests")

    def current_number(self) -> int:
        """Return the current release number, or 0 if nothing has been published."""
        return self._manifest()["release"]

    def read(self, number: int | None = None) -> DataFrame:
        """Read the objects of the current or a given release, with a ``release_number`` column."""
        manifest = self._manifest(number)
        objects_df = self._laid_over(manifest["layers"])
        return objects_df.withColumn("release_number", lit(manifest["release"]))

    def differences(self, old: int, new: int | None = None) -> DataFrame:
        """Return the objects to invalidate in a cache of release ``old`` to serve release ``new``.

        ``new`` defaults to the current release. Either release may be the earlier one, and 0 is the
        empty site. Only objects named in a layer that the two don't share can differ. If those
        names are small enough to broadcast, no other objects are hashed.
        """
        sides = {
            "old": self._manifest(old)["layers"],
            "new": self._manifest(new)["layers"],
        }
        shared = [layer for layer in sides["old"] if layer in sides["new"]]
        unshared = [
            layer
            for layers in sides.values()
            for layer in layers
            if layer not in shared
        ]

        def read_indexed_layer(layer: list[str]) -> DataFrame:
            index_cols = {
                side: lit(layers.index(layer) if layer in layers else None).cast("int")
                for side, layers in sides.items()
            }
            return self._laid_over([layer] if layer else []).withColumns(index_cols)

        versions_df = reduce(DataFrame.union, map(read_indexed_layer, unshared or [[]]))
        if shared and unshared:
            shared_df = reduce(DataFrame.union, map(read_indexed_layer, shared))
            candidates = Snapshot(versions_df.select("object_name"))
            if candidates.bytes <= get_broadcast_threshold(self.folder.spark):
                shared_df = shared_df.join(
                    broadcast(candidates.rows), "object_name", "left_semi"
                )
            versions_df = versions_df.unionByName(shared_df)
        return content_changes(versions_df)

    def publish(self, number: int, changes_df: DataFrame) -> bool:
        """Publish release ``number`` by applying the changed objects to the previous release.

        Return True if it was created, or False if it already exists. Safe to retry after a failure.
        """
        if number <= self.current_number():
            return False
        with self.drafting(number) as draft:
            draft.put(changes_df)
        return True

    @contextmanager
    def drafting(
        self, number: int, based_on: int | None = None
    ) -> Iterator[DraftRelease]:
        """Yield a draft of the next release, and commit it if the block exits without an error.

        The draft starts as a copy of the current release by default. Set ``based_on`` to an earlier
        release to roll back to it, or to 0 to start empty.
        """
        entry_number = self._manifests.last_number() + 1
        if number != (expected := self.current_number() + 1):
            raise ValueError(
                f"the next release of {self.folder.path} is {expected}, not {number}"
            )
        layers = self._manifest(based_on)["layers"]
        draft = DraftRelease(self._bucket, layers if len(layers) < MAX_LAYERS else [])
        if len(layers) >= MAX_LAYERS:
            draft.put(self._laid_over(layers))
        yield draft
        self._manifests.write(
            entry_number, {"release": number, "layers": [*filter(None, draft.layers)]}
        )

    def _manifest(self, number: int | None = None) -> dict:
        manifest = number != 0 and self._manifests.latest(
            lambda m: number in (None, m["release"])
        )
        if number and not manifest:
            raise ValueError(f"{self.folder.path} has no release {number}")
        return manifest or {"release": 0, "layers": []}

    def _laid_over(self, layers: list[list[str]]) -> DataFrame:
        """Return the latest version of each object. Small deltas avoid a shuffle of the base."""
        spark = self.folder.spark
        if not layers:
            return create_local_df(spark, [], SITE_OBJECTS)
        base_df, *deltas = (
            spark.read.schema(SITE_OBJECTS).parquet(
                *(f"{self.folder.path}/{p}" for p in packs)
            )
            for packs in layers
        )
        if len(deltas) > 1:
            with_age = (
                layer.withColumn("age", lit(-i)) for i, layer in enumerate(deltas)
            )
            latest_df = top_k_per_group(
                reduce(DataFrame.union, with_age), 1, ["object_name"], ["age"]
            )
            deltas = [latest_df.select(SITE_OBJECTS.names)]
        return apply_uploads(base_df, deltas[0]) if deltas else base_df


def _write_packs(
    bucket: Bucket, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write batches as packs, staging each on local disk so that a failed upload can be retried."""
    row_groups = _iter_row_groups(batches)
    for row_group in row_groups:
        name = f"{folder}/{uuid.uuid4().hex}.parquet"
        pack_bytes = 0
        with tempfile.NamedTemporaryFile() as temp_file:
            with pq.ParquetWriter(
                temp_file.name, row_group.schema, compression="zstd"
            ) as writer:
                while row_group is not None:
                    writer.write_table(row_group)
                    pack_bytes += row_group.nbytes
                    row_group = (
                        next(row_groups, None) if pack_bytes < PACK_BYTES else None
                    )
            with pa.memory_map(temp_file.name) as content:
                call_with_retries(bucket.make_folder, folder)
                call_with_retries(bucket.write, name, content.read_buffer())
        yield pa.record_batch({"pack": [name]})


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
