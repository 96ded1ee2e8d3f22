"""An append-only commit log for small state, such as a manifest or a journal.

Overwriting a file is not atomic: stores either delete it first or move its checksum separately
from its data. Commits are therefore immutable, numbered files. Each state is written to a hidden
temporary file and renamed to the next commit number, and readers use the latest complete commit.
A reader always sees either the old state or the new one, even during a write or after a crash.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from marketstar.sources.files import hadoop_path

# Commits are grouped into subdirectories (pages), so finding the latest needs only a small listing.
COMMITS_PER_PAGE = 1000

_CORRUPTION_ERRORS = ("ChecksumException", "EOFException")
_log = logging.getLogger(__name__)


class CommitConflict(RuntimeError):
    """Another writer has committed since this writer last read or wrote the log."""


class CommitLog:
    """A log of JSON states in `folder`, supporting a single writer and multiple readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.file_system, _ = hadoop_path(spark, folder)
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._next_number: int | None = None

    def latest(self) -> Any:
        """Return the latest committed state, or None if there is none."""
        return next(self.history(), None)

    def history(self) -> Iterator[Any]:
        """Yield states from newest to oldest, skipping commits corrupted by a power failure."""
        self._next_number = self._count()
        for number in reversed(range(self._next_number)):
            try:
                yield self._read(number)
            except ValueError:
                _log.warning("Commit %d in %s is incomplete", number, self.folder)

    def append(self, state: Any) -> None:
        """Commit `state` as the next version after the one this instance last read or wrote."""
        number = self._count() if self._next_number is None else self._next_number
        commit_path = self._file(number)
        temp_path = self._path(f"{self.folder}/.draft-{uuid.uuid4().hex}")
        with closing(self.file_system.create(temp_path, False)) as stream:
            stream.write(json.dumps(state).encode())
            # Sync to disk before the rename, if the file system supports it.
            if stream.hasCapability("hsync"):
                stream.hsync()
        self.file_system.mkdirs(commit_path.getParent())
        if self.file_system.exists(commit_path) or not self.file_system.rename(
            temp_path, commit_path
        ):
            raise CommitConflict(f"Commit {number} in {self.folder} is taken")
        self._next_number = number + 1

    def _count(self) -> int:
        """Return the number of commits.

        Relies on Hadoop sorting glob results. The last page may be empty after a crash.
        """
        for page in self._from_last(f"{self.folder}/[0-9]*"):
            for file_name in self._from_last(f"{self.folder}/{page}/[0-9]*.json"):
                return int(file_name.removesuffix(".json")) + 1
        return 0

    def _from_last(self, pattern: str) -> Iterator[str]:
        statuses = self.file_system.globStatus(self._path(pattern)) or []
        return (status.getPath().getName() for status in reversed(statuses))

    def _file(self, number: int):
        return self._path(
            f"{self.folder}/{number // COMMITS_PER_PAGE:09d}/{number:012d}.json"
        )

    def _read(self, number: int) -> Any:
        try:
            with closing(self.file_system.open(self._file(number))) as stream:
                return json.loads(stream.readAllBytes())
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _CORRUPTION_ERRORS:
                raise ValueError("The file doesn't match its checksum") from error
            raise
