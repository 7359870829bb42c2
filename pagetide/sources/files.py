"""Read and write a site's files in a directory tree or an object store.

Spark's file sources skip empty files and names that start with '_' or '.', and they hold the full
listing on the driver. Empty pages are valid, so this module lists, reads and writes files directly
in executor tasks. Each task issues concurrent requests to hide the store's per-request latency.

A root is either a Hadoop path or a :class:`Bucket`. On a cluster, a ``file:`` path must be mounted
on every node.
"""

import logging
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Accumulator, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    try_validate_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pagetide.operators.pages import (
    PAGE_SUFFIX,
    normalize_prefix,
    is_numbered_page,
    filter_by_prefix,
)
from pagetide.runtime.folders import Folder
from pagetide.sources.buckets import (
    Bucket,
    open_bucket,
    map_concurrently,
    call_with_retries,
)
from pagetide.sources.listing import list_files

log = logging.getLogger(__name__)

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_TASK = 5_000
# Number of concurrent storage requests per task.
THREADS = 16
_BATCH_BYTES = 16 << 20

_CONTENTS_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "updated_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
        "fault": pa.string(),
    }
)


def read_html_files(
    spark: SparkSession,
    root: str | Bucket,
    prefix: str = "",
    *,
    recursive: bool = False,
    with_times: bool = False,
    threads: int = THREADS,
) -> DataFrame:
    """Read the ``*.html`` files in ``<root>/<prefix>`` as site objects.

    A failed read or a missing root fails the job, but an empty prefix just returns no rows.
    ``updated_at`` costs one extra request per file, so it is null unless ``with_times`` is set.
    """
    bucket = _open_existing_bucket(spark, root)
    names_df, count = list_files(spark, bucket, normalize_prefix(prefix), recursive)
    pages_df = _repartition_names(
        names_df.where(col("object_name").endswith(PAGE_SUFFIX)), count
    )
    return _fetch_objects(pages_df, bucket, threads, None, with_times).drop("fault")


def read_numbered_files(
    spark: SparkSession,
    root: str | Bucket,
    prefix: str = "",
    num_files: int | None = None,
    skipped: Accumulator | None = None,
    *,
    listed: bool = True,
    threads: int = THREADS,
) -> DataFrame:
    """Read ``<root>/<prefix>/N.html`` for all N, or only for N below ``num_files``.

    With ``listed=False``, each number is fetched directly without listing the folder. Use that to
    read a subset of a large folder, or when listing is not permitted. Listing is cheaper if most
    numbers are missing.

    A file that cannot be read after retries, for any reason, is skipped and counted in ``skipped``
    when the DataFrame is evaluated. Only a missing root fails the job.
    """
    skipped = skipped or spark.sparkContext.accumulator(0)
    if listed:
        bucket = _open_existing_bucket(spark, root)
        listing_df, _ = list_files(spark, bucket, normalize_prefix(prefix))
        names_df = filter_by_prefix(listing_df, prefix).where(
            is_numbered_page(col("file_name"), num_files)
        )
        count = names_df.count()
        if num_files is not None and count < num_files:
            log.info(
                "%d of the %d numbered pages are absent", num_files - count, num_files
            )
        files_df = _fetch_objects(
            _repartition_names(names_df, count),
            bucket,
            threads,
            lambda fault: skipped.add(1),
        )
    elif num_files is None:
        raise ValueError("without a listing, num_files must say where the numbers end")
    else:
        files_df = fetch_by_number(spark, root, prefix, num_files, skipped, threads)
    return files_df.where(col("fault").isNull()).drop("fault")


def fetch_by_number(
    spark: SparkSession,
    root: str | Bucket,
    prefix: str,
    num_files: int,
    skipped: Accumulator | None = None,
    threads: int = THREADS,
) -> DataFrame:
    """Fetch one site object per ``N.html`` below ``num_files``, without a listing or a shuffle.

    ``fault`` is null, 'absent' or 'unreadable'. Unreadable files are also counted in ``skipped``.
    """

    def count_unreadable(fault: str) -> None:
        if skipped and fault == "unreadable":
            skipped.add(1)

    name = concat(
        lit(normalize_prefix(prefix)), col("id").cast("string"), lit(PAGE_SUFFIX)
    )
    numbers_df = spark.range(num_files, numPartitions=_task_count(spark, num_files))
    names_df = numbers_df.select(name.alias("object_name"))
    return _fetch_objects(
        names_df, _open_existing_bucket(spark, root), threads, count_unreadable
    )


def read_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the HTML files staged for upload in a folder, using the staged files table's schema."""
    files_df = read_html_files(spark, folder, with_times=True)
    encoding_error = raise_error(concat(lit("not UTF-8 text: "), "object_name"))
    return files_df.select(
        col("object_name").alias("file_path"),
        col("updated_at").alias("modified_at"),
        coalesce("body", encoding_error).alias("body"),
    )


def write_files(
    objects_df: DataFrame, root: str | Bucket, threads: int = THREADS
) -> int:
    """Write each ``body`` (text or bytes) to ``<root>/<object_name>`` and return the file count.

    A name ending in '/' creates a folder, and a null body creates an empty file. The job fails if a
    write exhausts its retries. Writes are idempotent, so task retries are safe.
    """
    if not isinstance(root, Bucket):
        root = open_bucket(Folder(objects_df.sparkSession, root).qualified_path())
    content = coalesce(col("body").cast("binary"), lit(b"")).alias("content")
    files_df = objects_df.select("object_name", content)
    counts_df = files_df.mapInArrow(
        partial(_write_batches, root, threads), "files long"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def _open_existing_bucket(spark: SparkSession, root: str | Bucket) -> Bucket:
    if isinstance(root, Bucket):
        return root
    root_folder = Folder(spark, root)
    if not root_folder.exists():
        raise FileNotFoundError(f"there is no folder {root_folder.qualified_path()}")
    return open_bucket(root_folder.qualified_path())


def _task_count(spark: SparkSession, num_files: int) -> int:
    return max(spark.sparkContext.defaultParallelism, num_files // FILES_PER_TASK)


def _repartition_names(names_df: DataFrame, num_files: int) -> DataFrame:
    num_tasks = _task_count(names_df.sparkSession, num_files)
    return names_df.select("object_name").repartition(num_tasks, "object_name")


def _fetch_objects(
    names_df: DataFrame,
    bucket: Bucket,
    threads: int,
    on_error: Callable[[str], None] | None,
    with_times: bool = False,
) -> DataFrame:
    """Fetch the named objects. A read error fails the job unless ``on_error`` is provided."""

    def fetch(name: str) -> dict:
        try:
            updated_at = (
                call_with_retries(bucket.written_at, name) if with_times else None
            )
            content = call_with_retries(bucket.read, name)
        except OSError as error:
            if on_error is None:
                raise
            is_absent = isinstance(error, FileNotFoundError | IsADirectoryError)
            return {
                "object_name": name,
                "fault": "absent" if is_absent else "unreadable",
            }
        return {"object_name": name, "updated_at": updated_at, "content": content}

    def fetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        object_names = (
            name for batch in batches for name in batch["object_name"].to_pylist()
        )
        rows, buffered_bytes = [], 0
        for row in map_concurrently(fetch, object_names, threads):
            if "fault" in row:
                on_error(row["fault"])
            rows.append(row)
            buffered_bytes += len(row.get("content", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _CONTENTS_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CONTENTS_SCHEMA)

    return names_df.mapInArrow(
        fetch_batches, from_arrow_schema(_CONTENTS_SCHEMA)
    ).select(
        "object_name",
        octet_length("content").cast("long").alias("size_bytes"),
        "updated_at",
        try_validate_utf8(col("content").cast("string")).alias("body"),
        "fault",
    )


def _write_batches(
    bucket: Bucket, threads: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_files() -> Iterator[tuple[str, pa.Buffer]]:
        created_folders = set()
        for batch in batches:
            for name, content in zip(batch[0].to_pylist(), batch[1], strict=True):
                if ".." in name.split("/"):
                    raise ValueError(
                        f"the name {name!r} could lead out of {bucket.root}"
                    )
                folder, _, file_name = name.rpartition("/")
                if folder not in created_folders:
                    call_with_retries(bucket.make_folder, folder)
                    created_folders.add(folder)
                if file_name:
                    yield name, content.as_buffer()

    results = map_concurrently(
        lambda file: call_with_retries(bucket.write, *file), iter_files(), threads
    )
    yield pa.record_batch({"files": [sum(1 for _ in results)]})
