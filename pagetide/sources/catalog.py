"""Catalog of a site's object names and sizes, for jobs that do repeated point lookups.

The store is modeled as a stack of immutable *layers*, such as the loads of a table. A large layer
is sorted and indexed on first use. The cost of an upload or a micro-batch of requests therefore
scales with its own size rather than the size of the site.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from pagetide.operators.joins import NO_HOT_KEYS, skew_aware_join
from pagetide.operators.ranking import top_k_per_group
from pagetide.runtime.folders import Folder
from pagetide.runtime.journal import VersionedOutput
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.sizes import get_broadcast_threshold, estimate_size_bytes
from pagetide.schemas import SITE_OBJECTS
from pagetide.sources.inputs import read_table
from pagetide.sources.lookups import SEGMENT_ROWS, SortedLookup
from pagetide.sources.tables import UpsertTable

# Maps each current layer's stable name to the function that reads it, oldest layer first.
LayerLoaders = Mapping[str, Callable[[], DataFrame]]


class Catalog:
    """Looks up objects by name. Indexes are persisted in a dedicated ``folder`` for later runs.

    Layers up to ``scanned_bytes`` (default: the broadcast threshold) are scanned without an index.
    """

    def __init__(
        self,
        layers: Callable[[], LayerLoaders],
        folder: Folder,
        segment_rows: int = SEGMENT_ROWS,
        scanned_bytes: int | None = None,
    ):
        self._layers = layers
        self._folder = folder
        self._segment_rows = segment_rows
        self._scanned = (
            get_broadcast_threshold(folder.spark)
            if scanned_bytes is None
            else scanned_bytes
        )
        self._opened: dict[str, SortedLookup | DataFrame] = {}

    @classmethod
    def of_store(cls, store: UpsertTable, folder: Folder, **options: int) -> "Catalog":
        """Create a catalog that tracks an object store table, with one layer per upload."""

        def get_layers() -> LayerLoaders:
            loads = groupby(store.parts(), lambda part: part.load)
            return {
                load: partial(store.read_parts, list(parts)) for load, parts in loads
            }

        return cls(get_layers, folder, **options)

    @classmethod
    def of_table(cls, data_dir: str, folder: Folder, **options: int) -> "Catalog":
        """Create a catalog that tracks the ``site_objects`` input table, reindexing on change."""
        table = Folder(folder.spark, f"{data_dir}/site_objects.parquet")
        loader = partial(read_table, folder.spark, data_dir, "site_objects")
        return cls(lambda: {table.version(): loader}, folder, **options)

    def covering(self, names_df: DataFrame) -> DataFrame:
        """Return a superset of the current objects whose ``object_name`` is in ``names_df``.

        ``body`` is an empty string for text objects and null otherwise.
        """
        loaders = self._layers()
        cached_layers = self._opened
        self._opened = {
            name: (
                cached_layers[name]
                if name in cached_layers
                else self._open(name, loader())
            )
            for name, loader in loaders.items()
        }
        layers = list(self._opened.values()) or [
            create_local_df(names_df.sparkSession, [], SITE_OBJECTS)
        ]
        if len(layers) == 1 and isinstance(layers[0], DataFrame):
            return layers[0]

        lookup_keys = Snapshot(names_df.select("object_name").distinct())
        candidate_dfs = (
            layer if isinstance(layer, DataFrame) else layer.near(lookup_keys.rows)
            for layer in layers
        )
        dfs_with_age = (
            df.withColumn("age", lit(-index)) for index, df in enumerate(candidate_dfs)
        )
        versions_df = reduce(DataFrame.union, dfs_with_age)
        matched_df = skew_aware_join(
            versions_df, lookup_keys, "object_name", "left_semi", hot=NO_HOT_KEYS
        )
        latest_df = (
            top_k_per_group(matched_df, 1, ["object_name"], ["age"])
            if layers[1:]
            else matched_df
        )
        return Snapshot(latest_df.select(SITE_OBJECTS.names)).rows

    def _open(self, name: str, objects_df: DataFrame) -> SortedLookup | DataFrame:
        metadata_df = objects_df.withColumn("body", when(col("body").isNotNull(), ""))
        if estimate_size_bytes(objects_df) <= self._scanned:
            return metadata_df
        write_index = partial(
            SortedLookup.write,
            metadata_df,
            "object_name",
            segment_rows=self._segment_rows,
        )
        index_dir = VersionedOutput(
            self._folder / name.removeprefix("load=")
        ).publish_once(write_index)
        return SortedLookup(index_dir, SITE_OBJECTS, "object_name")
