"""Commit log that commits by writing a single small file, so no rename is required."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable

from py4j.protocol import Py4JJavaError

from pagetide.runtime.folders import Folder


class Journal:
    """Single-writer commit log of immutable JSON files, numbered from 1.

    Writes to an object store are atomic. On other file systems a crash can truncate a file, which
    is then invalid JSON and treated as uncommitted. The folder is never listed, so commit cost
    does not grow with the number of commits.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known = 0

    def last_number(self) -> int:
        """Return the last commit file number, using exponential search from the last one seen."""
        lower, step = self._known, 1
        while self._file(lower + step).exists():
            lower, step = lower + step, 2 * step
        candidates = range(lower + 1, lower + step)
        self._known = lower + bisect_left(
            candidates, True, key=lambda n: not self._file(n).exists()
        )
        return self._known

    def read(self, number: int) -> dict | None:
        """Return a commit record with its ``number``, or None if the file is truncated."""
        try:
            return json.loads(self._file(number).read_text()) | {"number": number}
        except ValueError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                return None
            raise

    def latest(self, predicate: Callable[[dict], bool] = bool) -> dict | None:
        """Return the latest valid record that matches ``predicate``, if any."""
        records = map(self.read, range(self.last_number(), 0, -1))
        return next(
            (record for record in records if record and predicate(record)), None
        )

    def write(self, number: int, record: dict) -> None:
        """Commit a record as ``number`` (the base commit plus one), failing if it already exists."""
        if self._file(number).exists():
            raise OSError(f"another job has written to {self._folder.path} meanwhile")
        self._file(number).write_text(json.dumps(record))

    def _file(self, number: int) -> Folder:
        return self._folder / f"{number:010d}.commit"


class VersionedOutput:
    """A multi-file output that is published and replaced atomically.

    Each attempt writes to its own folder, and a journal points to the current version. Readers see
    either the old version or the new one, even where renames are slow copies or unsupported.
    Nothing is deleted, so in-progress reads of an old version can finish.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._journal = Journal(folder / "_editions")

    def current(self) -> Folder | None:
        """Return the folder of the latest committed version, or None if there is none yet."""
        record = self._journal.latest()
        return record and self.folder / record["folder"]

    def publish(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Call ``write_fn`` on a new folder and, on success, commit it as the current version."""
        number = self._journal.last_number() + 1
        version_id = uuid.uuid4().hex
        write_fn(self.folder / version_id)
        self._journal.write(number, {"folder": version_id})
        return self.folder / version_id

    def publish_once(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Return the current version, publishing one first if none exists."""
        return self.current() or self.publish(write_fn)
