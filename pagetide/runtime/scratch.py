"""Intermediate results stored in the shared checkpoint directory, so they survive executor loss."""

import copy
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from pagetide.runtime.folders import Folder, TemporaryFolder
from pagetide.runtime.metrics import observe_metrics
from pagetide.runtime.session import is_local
from pagetide.runtime.sizes import total_bytes

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new empty folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else as long as the application.
    """
    folder = TemporaryFolder(Folder(spark, _get_scratch_root(spark)))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch folders created in the block. Required for long-running jobs.

    DataFrames returned by operators may read from scratch space, so write them before exiting.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


class Snapshot:
    """A DataFrame materialized to scratch space, which truncates its lineage.

    ``rows`` reads the data back. ``count``, ``bytes`` (in-memory size) and the aggregates in
    ``metrics`` are collected during the write, without an extra pass. Unlike
    ``DataFrame.checkpoint``, Parquet supports column pruning and gives the optimizer accurate size
    statistics. When used as a context manager, the snapshot is deleted on exit.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark)
        metrics |= {"count": count("*"), "bytes": total_bytes(rows.schema)}
        observed_df, observation = observe_metrics(rows, metrics)
        observed_df.write.mode("append").parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)
        self.metrics = observation.get
        self.count: int = self.metrics.pop("count")
        self.bytes: int = self.metrics.pop("bytes")

    def select(self, *columns: Column | str) -> "Snapshot":
        """Return a projection of the same stored data, for which ``bytes`` is an upper bound."""
        view = copy.copy(self)
        view.rows = self.rows.select(*columns)
        return view

    def discard(self) -> None:
        """Delete the stored data immediately. ``rows`` cannot be read afterwards."""
        self._folder.remove()

    def __enter__(self) -> "Snapshot":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetide-"))
    return sc.getCheckpointDir()
