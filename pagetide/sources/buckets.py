"""Executor-side access to the objects under a root path: a mounted folder, HDFS or an object store.

Object names are paths relative to the root, and folder names end in '/'. Objects are never renamed.
A bucket is serialized with each task and opens its connection lazily on the executor.
"""

import errno
import os
import sys
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from importlib import import_module
from importlib.util import find_spec
from itertools import takewhile
from typing import Any, TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Backoff in seconds before each retry after a transient storage error.
RETRY_PAUSES = (0.2, 1, 5)
_LASTING_FAULTS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)

Item = TypeVar("Item")
Result = TypeVar("Result")


class Bucket:
    """Object storage backed by an Arrow file system. ``root`` is a fully qualified Hadoop path."""

    # Whether listings are sorted by name and can start from any key at no extra cost.
    seeks = False

    def __init__(self, root: str):
        self.root = root.rstrip("/") + "/"

    def entries(
        self, folder: str, after: str = "", last: str | None = None
    ) -> Iterator[str]:
        """List a folder's direct children with names in the range (``after``, ``last``]."""
        names = self._scan(folder)
        return (
            name for name in names if after < name and (last is None or name <= last)
        )

    def read(self, name: str) -> bytes:
        filesystem, base_path = self._opened
        with filesystem.open_input_file(base_path + name) as source:
            return source.read()

    def written_at(self, name: str) -> int:
        """Return the last modified time, in microseconds since the Unix epoch."""
        filesystem, base_path = self._opened
        return filesystem.get_file_info(base_path + name).mtime_ns // 1000

    def make_folder(self, folder: str) -> None:
        filesystem, base_path = self._opened
        filesystem.create_dir(base_path + folder)

    def write(self, name: str, content: bytes | pa.Buffer) -> None:
        filesystem, base_path = self._opened
        with filesystem.open_output_stream(
            base_path + name, compression=None
        ) as target:
            target.write(content)

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        filesystem, path = fs.FileSystem.from_uri(
            self.root.replace("s3a://", "s3://", 1)
        )
        return filesystem, path.rstrip("/") + "/"

    def _scan(self, folder: str) -> Iterator[str]:
        """List a folder. Arrow returns the full listing at once, without pagination."""
        filesystem, base_path = self._opened
        for entry in filesystem.get_file_info(
            fs.FileSelector(base_path + folder, allow_not_found=True)
        ):
            yield folder + entry.base_name + "/" * (entry.type == fs.FileType.Directory)


class MountedBucket(Bucket):
    """A folder mounted on every node. Listings are streamed and unordered."""

    def read(self, name: str) -> bytes:
        with open(self._opened[1] + name, "rb") as source:
            return source.read()

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        path = os.path.normpath(self.root.removeprefix("file:"))
        return fs.LocalFileSystem(), path.rstrip("/") + "/"

    def _scan(self, folder: str) -> Iterator[str]:
        if os.path.lexists(path := self._opened[1] + folder):
            with os.scandir(path) as entries:
                for entry in entries:
                    is_folder = (
                        os.path.isdir(entry.path)
                        if entry.is_symlink()
                        else entry.is_dir()
                    )
                    yield folder + entry.name + "/" * is_folder


class S3Bucket(Bucket):
    """An S3 store with paginated listing through a boto3-compatible client."""

    seeks = True

    def __init__(self, root: str, client_factory: Callable[[], Any] | None = None):
        super().__init__(root)
        self._connect = client_factory or (lambda: import_module("boto3").client("s3"))

    def entries(
        self, folder: str, after: str = "", last: str | None = None
    ) -> Iterator[str]:
        names = (
            name for name in self._pages(folder, after) if name > max(after, folder)
        )
        return takewhile(lambda name: last is None or name <= last, names)

    @cached_property
    def _client(self) -> Any:
        return self._connect()

    def _pages(self, folder: str, after: str) -> Iterator[str]:
        bucket, _, base_path = self.root.partition("://")[2].partition("/")
        request = {"Bucket": bucket, "Prefix": base_path + folder, "Delimiter": "/"}
        cursor = {"StartAfter": base_path + after}
        while cursor:
            page = self._client.list_objects_v2(**request, **cursor)
            keys = [entry["Key"] for entry in page.get("Contents", [])]
            keys += [entry["Prefix"] for entry in page.get("CommonPrefixes", [])]
            yield from sorted(key.removeprefix(base_path) for key in keys)
            cursor = page["IsTruncated"] and {
                "ContinuationToken": page["NextContinuationToken"]
            }


def open_bucket(root: str) -> Bucket:
    """Return the bucket implementation for a qualified path. S3 listing uses boto3 if installed."""
    if root.startswith("file:"):
        return MountedBucket(root)
    if root.startswith(("s3://", "s3a://")) and find_spec("boto3"):
        return S3Bucket(root)
    return Bucket(root)


def call_with_retries(func: Callable[..., Result], *args: Any) -> Result:
    """Call ``func``, retrying with backoff on transient errors."""
    for delay in RETRY_PAUSES:
        try:
            return func(*args)
        except OSError as error:
            if isinstance(error, _LASTING_FAULTS) or error.errno == errno.ELOOP:
                raise
            time.sleep(delay)
    return func(*args)


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item], threads: int
) -> Iterator[Result]:
    """Yield results in input order, using ``threads`` workers and at most twice as many futures."""
    with ThreadPoolExecutor(threads) as pool:
        pending = deque()
        for item in items:
            pending.append(pool.submit(func, item))
            if len(pending) >= 2 * threads:
                yield pending.popleft().result()
        while pending:
            yield pending.popleft().result()
