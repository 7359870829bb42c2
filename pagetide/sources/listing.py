"""Distributed object listing that splits large folders into key ranges.

Each folder starts as one range. A task that finds more than one page of names in a range splits it
by key prefix, and the next job lists the subranges. Names are never collected to the driver.

If the store can seek, the first page is kept and the remainder is split recursively, so a folder of
n names takes about log n jobs. Other stores need a full scan for every range, so the folder is
split only once, into a few ranges. That distributes all of the work except the scan itself.
"""

import os
import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot
from pagetide.sources.buckets import Bucket

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_NAMES = 50_000
RANGES_PER_TASK = 64
# Number of ranges to split a large folder into when the store cannot seek.
SCANS_PER_FOLDER = 8

# A file entry sets only ``name``. A range entry names its folder and covers the keys in
# (``after``, ``last``], where a null ``last`` is unbounded. ``is_final`` prevents further splits.
_ENTRY = pa.schema(
    {
        "name": pa.string(),
        "after": pa.string(),
        "last": pa.string(),
        "is_final": pa.bool_(),
    }
)


def list_files(
    spark: SparkSession, bucket: Bucket, folder: str = "", recursive: bool = False
) -> tuple[DataFrame, int]:
    """Return each file's ``object_name`` and the file count, including hidden and empty files."""
    schema, snapshots = from_arrow_schema(_ENTRY), []
    ranges_df = create_local_df(spark, [(folder, "", None, False)], schema)
    while True:
        entries_df = ranges_df.mapInArrow(
            partial(_list_ranges, bucket, recursive), schema
        )
        snapshots.append(Snapshot(entries_df, ranges=F.count("after")))
        if not (count := snapshots[-1].metrics["ranges"]):
            break
        num_tasks = max(
            min(count, spark.sparkContext.defaultParallelism), count // RANGES_PER_TASK
        )
        ranges_df = snapshots[-1].rows.where("after IS NOT NULL").repartition(num_tasks)
    files_df = reduce(DataFrame.union, [snap.rows for snap in snapshots]).where(
        "after IS NULL"
    )
    count = sum(snap.count - snap.metrics["ranges"] for snap in snapshots)
    return files_df.select(col("name").alias("object_name")), count


def list_range(
    bucket: Bucket,
    recursive: bool,
    name: str,
    after: str,
    last: str | None,
    is_final: bool,
) -> Iterator[dict]:
    """List one key range, yielding file entries and any further ranges for the next job to list."""
    names = bucket.entries(name, after, last)
    boundaries = []
    if (
        not is_final
        and len(names := sorted(islice(names, PAGE_NAMES + 1))) > PAGE_NAMES
    ):
        if bucket.seeks:
            prefixes = _next_split_prefixes(name, names)
            boundaries = [
                names[-1],
                *(key for key in prefixes if last is None or key < last),
            ]
        else:
            # The listing is unordered, so the first page is a representative sample.
            step = -(-len(names) // SCANS_PER_FOLDER)
            names, boundaries = [], [after, *names[step::step]]
    for entry_name in names:
        if not entry_name.endswith("/"):
            yield {"name": entry_name}
        elif recursive:
            yield {"name": entry_name, "after": "", "last": None, "is_final": False}
    for start, end in pairwise([*boundaries, last]):
        yield {"name": name, "after": start, "last": end, "is_final": not bucket.seeks}


def _next_split_prefixes(folder: str, page: list[str]) -> list[str]:
    """Return split points for the keys after a page, spaced more widely the further out they are.

    Each prefix of the page's last name is extended with every greater character that varies within
    the page. Only prefixes shared by the whole page are used.
    """
    common_len = len(os.path.commonprefix([page[0], page[-1]]))
    last_name = page[-1]
    alphabet = {char for name in page for char in name[common_len : common_len + 2]}
    prefixes = (last_name[:length] for length in range(len(folder), common_len + 1))
    return sorted(
        prefix + ch for prefix in prefixes for ch in alphabet if prefix + ch > last_name
    )


def _list_ranges(
    bucket: Bucket, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ranges = (row for batch in batches for row in batch.to_pylist())
    entries = (
        entry for row in ranges for entry in list_range(bucket, recursive, **row)
    )
    while rows := list(islice(entries, PAGE_NAMES)):
        yield pa.RecordBatch.from_pylist(rows, _ENTRY)
