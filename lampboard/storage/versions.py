"""Versioned outputs that are replaced atomically, so readers never see a partial write."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lampboard.storage import files
from lampboard.storage.scratch import write_table

_DONE_SUFFIX = ".done"
_VERSION_PATTERN = re.compile("[0-9]{6,}")


class VersionedFolder:
    """A folder of numbered versions, where the latest committed version is the current one.

    ``000007`` is committed once the empty marker file ``000007.done`` exists next to it. No rename
    is needed, so this also works on object stores, and readers of older versions are unaffected.
    Concurrent writers are not supported. The folder's owner is responsible for expiring versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def complete(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        commit_markers = (
            name for _, name in self._entries() if name.endswith(_DONE_SUFFIX)
        )
        return [
            files.join(self.folder, name.removesuffix(_DONE_SUFFIX))
            for name in commit_markers
        ]

    def current(self) -> str | None:
        """Return the path of the current version, or None if there is none."""
        return next(reversed(self.complete()), None)

    def require_current(self) -> str:
        """Return the path of the current version, or raise ``FileNotFoundError``."""
        path = self.current()
        if path is None:
            raise FileNotFoundError(f"{self.folder} holds no complete version")
        return path

    @contextmanager
    def new(self, suffix: str = "") -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        next_version = max((version for version, _ in self._entries()), default=0) + 1
        path = files.join(self.folder, f"{next_version:06d}{suffix}")
        yield path
        files.write_text(self.spark, path + _DONE_SUFFIX)

    def _entries(self) -> list[tuple[int, str]]:
        names = files.list_child_names(self.spark, self.folder)
        return sorted(
            (int(match[0]), name)
            for name in names
            if (match := _VERSION_PATTERN.match(name))
        )


class VersionedTable(VersionedFolder):
    """A Parquet table that is replaced in full on each write."""

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.spark.read.parquet(files.literal(self.require_current()))

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and read it back. It may derive from the current version."""
        with self.new() as path:
            return write_table(df, path)
