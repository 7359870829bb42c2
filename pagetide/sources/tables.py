"""Output tables written in atomic loads.

A table is a folder of ``load=<number>_<tag>`` partitions plus a journal of the committed loads.
Each load is atomic, and nothing is ever overwritten. A table supports a single writer. As long as
none of its parts is :meth:`~AppendTable.superseded`, it can also be read with plain ``spark.read``.
"""

import time
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from pagetide.functions.timestamps import to_utc_date
from pagetide.operators.joins import NO_HOT_KEYS, skew_aware_join
from pagetide.operators.ranking import top_k_per_group
from pagetide.runtime.folders import Folder, OwnFolder
from pagetide.runtime.literals import create_local_df, nested_literal
from pagetide.runtime.metrics import observe_metrics
from pagetide.schemas import INT, STRING, with_columns
from pagetide.sources.inputs import stream_folder
from pagetide.sources.loads import LoadLog, Part, files_needed, paths_of, worth_merging

TARGET_FILE_BYTES = 128 << 20
# How long files replaced by compaction are retained so that in-flight reads can finish.
READER_GRACE_PERIOD = timedelta(hours=6)
# Spark's placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class AppendTable:
    """An append-only table.

    ``key`` identifies a row for :meth:`append_missing`. If ``dated_by`` names a timestamp column,
    each load is also partitioned by that column's UTC date, as ``log_date``.

    ``merges`` enables auto-compaction: after an append, each full tier of small parts is compacted.
    Such a table cannot be read as a stream.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        *,
        dated_by: str | None = None,
        file_format: str = "parquet",
        merges: bool = False,
    ):
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.dated_by = dated_by
        self.file_format = file_format
        self.merges = merges
        self._log = LoadLog(folder)
        self._made: dict[str, OwnFolder] = {}
        self._replaced: dict[Part, float] = {}
        self._partitions: dict[str, Column] = {}
        self._stored_schema = with_columns(schema, load=STRING)
        if dated_by:
            self._partitions["log_date"] = to_utc_date(col(dated_by))
            self._stored_schema = with_columns(self._stored_schema, log_date=DateType())

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later loads are not visible in the returned DataFrame."""
        return self.read_parts(self.parts())

    def parts(self) -> list[Part]:
        """Return the table's active parts, oldest first."""
        return self._log.parts()

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read a subset of the table's :meth:`parts`."""
        return self._scan(parts).select(self.schema.names)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range from a date-partitioned table, pruning other partitions."""
        start, end = (f"log_date={day.isoformat()}" for day in (start_date, end_date))
        matching_parts = [
            part for part in self.parts() if start <= part.partition <= end
        ]
        df = self._scan(matching_parts).filter(
            col("log_date").between(start_date, end_date)
        )
        return df.select(self.schema.names)

    def read_stream(self) -> DataFrame:
        """Stream a Parquet table load by load. Never compact a table that is read as a stream."""
        if self.merges:
            raise ValueError(
                f"a stream of {self.folder.path} would see merged rows again"
            )
        stream_df = stream_folder(
            self.folder.spark, self.folder.path, self._stored_schema
        )
        return stream_df.select(self.schema.names)

    def load_count(self) -> int:
        """Return the latest load number, counting compaction loads, or 0 for a new table."""
        return self._log.last()["number"]

    def has_load(self, tag: str) -> bool:
        return self._log.has(tag)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial load, unless the table already has one."""
        if not self.load_count():
            self.append(df)

    def append(self, df: DataFrame, tag: str = "", *, arranged: bool = False) -> int:
        """Append the rows as one load and return the row count.

        ``tag`` (letters, digits and hyphens) is an idempotency key: the load is skipped if the tag
        was ever committed, which makes micro-batch replays safe.

        Set ``arranged`` if the rows come from a table with the same partitioning, to write them
        without a shuffle.
        """
        if tag and self.has_load(tag):
            return 0
        if arranged:
            df = df.select(self.schema.names).withColumns(self._partitions)
        else:
            df = self._arranged(df)
        row_count = self._write_load(df, tag)
        if self.merges and self._merge(TARGET_FILE_BYTES, by_tier=True):
            self.remove_replaced()
        return row_count

    def append_missing(
        self, df: DataFrame, days: tuple[date, date] | None = None
    ) -> int:
        """Append the rows whose key is not yet in the table and return the number appended.

        If all rows are known to fall in the range ``days``, only those date partitions are checked.
        """
        if self.load_count():
            existing_df = (
                self.read_days(*days) if days and self.dated_by else self.read()
            )
            df = skew_aware_join(
                df, existing_df.select(self.key), self.key, "left_anti"
            )
        return self.append(df)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each day's small files into as few files of about ``target_bytes`` as possible.

        Compaction is atomic: even if it is interrupted, readers see either the old or the new
        files. The old files remain in the folder until :meth:`remove_replaced` deletes them.
        """
        self._merge(target_bytes, by_tier=False)

    def remove_replaced(self, after: timedelta = READER_GRACE_PERIOD) -> None:
        """Delete the parts written by this instance that were replaced at least ``after`` ago.

        Files from earlier runs are never deleted; :meth:`superseded` lists them for manual cleanup.
        """
        cutoff = time.monotonic() - after.total_seconds()
        expired = [
            part
            for part, replaced_at in self._replaced.items()
            if replaced_at <= cutoff
        ]
        for part in expired:
            self._made[part.load].remove(part.partition)
            del self._replaced[part]
        referenced_loads = {part.load for part in (*self.parts(), *self._replaced)}
        for load in {part.load for part in expired} - referenced_loads:
            self._made.pop(load).remove()

    def superseded(self) -> list[str]:
        """List the data paths in the folder that the table no longer references."""
        last_load = self._log.last().get("load", "")
        active = {part.path for part in self.parts()}
        loads = [load for load in self.folder.names("load=[0-9]*") if load <= last_load]
        stored = (
            f"{load}/{name}"
            for load in loads
            for name in (self.folder / load).data_sizes()
        )
        return [
            (self.folder / path).path
            for path in stored
            if path.rstrip("/") not in active
        ]

    def _merge(self, target_bytes: int, *, by_tier: bool) -> bool:
        if parts := worth_merging(self.parts(), target_bytes, by_tier=by_tier):
            df = self._in_files(
                self.read_parts(parts), files_needed(parts, target_bytes)
            )
            self._write_load(df, "_merged", parts)
        return bool(parts)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add partition columns to new rows and rebalance so that each task writes few files."""
        df = df.select(self.schema.names)
        if not self._partitions:
            return df
        return df.withColumns(self._partitions).hint("rebalance", *self._partitions)

    def _in_files(self, df: DataFrame, file_counts: dict[str, int]) -> DataFrame:
        """Add partition columns to stored rows and repartition into one task per output file."""
        offsets = accumulate(file_counts.values(), initial=0)
        spans = {
            name.partition("=")[2]: [next(offsets), n]
            for name, n in file_counts.items()
        }
        values = (col(name).cast("string") for name in self._partitions)
        partition = coalesce(*values, lit(NULL_PARTITION if self._partitions else ""))
        span = nested_literal(spans, "map<string, array<int>>")[partition]
        df = df.withColumns(self._partitions)
        task_id = span[0] + pmod(F.hash(*self.schema.names), span[1])
        return (
            df.withColumn("_task", task_id)
            .repartitionById(next(offsets), "_task")
            .drop("_task")
        )

    def _write_load(
        self, df: DataFrame, tag: str, replaced: Sequence[Part] = ()
    ) -> int:
        df, observation = observe_metrics(df, {"rows": count("*")})
        writer = df.write.partitionBy(list(self._partitions))
        load, self._made[load] = self._log.add(
            tag,
            lambda staging_dir: writer.save(staging_dir.path, self.file_format),
            replaced,
        )
        self._replaced |= {
            part: time.monotonic() for part in replaced if part.load in self._made
        }
        self._written(load)
        return observation.get["rows"]

    def _written(self, load: str) -> None:
        """Post-commit hook, called with the folder name of each new load."""

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_local_df(self.folder.spark, [], self._stored_schema)
        paths = [f"{self.folder.path}/{path}" for path in paths_of(parts)]
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        return reader.load(paths, self.file_format, self._stored_schema)


class UpsertTable(AppendTable):
    """A merge-on-read table with one current row per key, taken from the latest load that has it.

    An upsert writes only the changed rows. :meth:`read` merges them with the base, which is the
    first load or the latest compaction. Superseded loads are never read.

    Each load is hash-partitioned by key into ``parts`` partitions, so that :meth:`read_keys` can
    prune most of the table. Choose the number for the table's eventual size; it cannot be changed.
    """

    # Compact into a new base once this many delta loads have accumulated.
    COMPACT_AFTER = 64

    def __init__(
        self, folder: Folder, schema: StructType, key: Sequence[str], parts: int = 1
    ):
        super().__init__(folder, schema, key)
        self._part = f"part_of_{parts}"
        if parts > 1:
            self._partitions[self._part] = pmod(xxhash64(*key), lit(parts)).cast("int")
            self._stored_schema = with_columns(self._stored_schema, **{self._part: INT})

    def read(self) -> DataFrame:
        return self._current(self.parts())

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``lookup_df``, listing only their partitions."""
        keys_df, parts = lookup_df.select(self.key), self.parts()
        if self._partitions:
            if not all(part.partition.startswith(f"{self._part}=") for part in parts):
                raise ValueError(
                    f"{self.folder.path} was written with another number of parts"
                )
            partition_ids = keys_df.agg(
                collect_set(self._partitions[self._part])
            ).first()[0]
            matching_partitions = {
                f"{self._part}={partition_id}" for partition_id in partition_ids
            }
            parts = [part for part in parts if part.partition in matching_partitions]
        return self._current(parts).join(keys_df.distinct(), self.key, "left_semi")

    def upsert(self, df: DataFrame, tag: str = "") -> int:
        """Insert or replace rows, which must be unique on the key, and return the row count."""
        row_count = self.append(df, tag)
        if len({part.load for part in self.parts()}) > self.COMPACT_AFTER:
            self.compact()
        return row_count

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite the current rows as a new base, superseding all earlier loads."""
        if parts := self.parts():
            df = self._in_files(self._current(parts), files_needed(parts, target_bytes))
            self._write_load(df, "base", parts)
            self.remove_replaced()

    def _current(self, parts: list[Part]) -> DataFrame:
        """Return the latest row for each key in the given parts."""
        current_df = self._scan([part for part in parts if part.load == parts[0].load])
        if delta_parts := [part for part in parts if part.load != parts[0].load]:
            delta_df = self._scan(delta_parts)
            # If the changed keys are small enough to broadcast, the base is not shuffled.
            keys_df = delta_df.select(self.key)
            unchanged_df = skew_aware_join(
                current_df, keys_df, self.key, "left_anti", hot=NO_HOT_KEYS
            )
            if delta_parts[0].load != delta_parts[-1].load:
                delta_df = top_k_per_group(delta_df, 1, self.key, [desc("load")]).drop(
                    "place"
                )
            current_df = unchanged_df.unionByName(delta_df)
        return current_df.select(self.schema.names)
