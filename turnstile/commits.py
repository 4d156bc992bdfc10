"""Switching readers from one set of files to the next in a single step.

A publication writes its files to fresh folders, which no reader knows yet.
Then it commits: one small file with the next number, which says where those
folders are. The file is written under a temporary name and renamed, which
happens as a whole or not at all and fails if another publication took the
number. Readers go by the commit with the highest number, so they see all of a
publication or nothing of it, and a stopped one leaves no trace but unused
folders. Earlier commits and their files are kept for readers that still use
them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

_DIGITS = 12


class CommitLog:
    """The numbered commits in a folder, which may be on any Hadoop file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self._spark = spark
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, name: str = ""):
        return self._hadoop.Path(f"{self.folder}/{name}" if name else self.folder)

    def numbers(self) -> list[int]:
        """All commits, oldest first."""
        files = self._path().getFileSystem(self._conf)
        found = files.globStatus(self._path("[0-9]" * _DIGITS)) or []
        return sorted(int(status.getPath().getName()) for status in found)

    def read(self, number: int | None = None) -> dict | None:
        """What was committed as ``number``, or last; None if nothing was."""
        if number is None:
            numbers = self.numbers()
            if not numbers:
                return None
            number = numbers[-1]
        path = self._path(f"{number:0{_DIGITS}d}")
        stream = path.getFileSystem(self._conf).open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def commit(self, content: dict, after: int | None = None) -> int:
        """Make ``content`` current and return its number.

        With ``after``, the number of the commit that ``content`` builds upon (0
        for none), a commit made since then raises ``FileExistsError``.
        """
        waiting = self._path(f"_{uuid.uuid4().hex}")
        stream = waiting.getFileSystem(self._conf).create(waiting)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        number = (self.numbers() or [0])[-1] + 1 if after is None else after + 1
        while not self._renamed(waiting, number):
            if after is not None:
                waiting.getFileSystem(self._conf).delete(waiting, False)
                raise FileExistsError(f"{self.folder} has commits after {after}")
            number += 1
        return number

    def _renamed(self, waiting, number: int) -> bool:
        """Whether the number was free for the waiting file."""
        target = self._path(f"{number:0{_DIGITS}d}")
        if target.getFileSystem(self._conf).exists(target):
            return False
        options = self._spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            self._hadoop.FileContext.getFileContext(target.toUri(), self._conf).rename(waiting, target, options)
        except Exception:
            # Another publication took the number in between; anything else is an error.
            if target.getFileSystem(self._conf).exists(target) and waiting.getFileSystem(self._conf).exists(waiting):
                return False
            raise
        return True
