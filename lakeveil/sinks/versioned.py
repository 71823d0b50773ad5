"""Versioned Parquet tables with atomic updates: readers see either the old or the new snapshot."""

import posixpath
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeveil.sinks.layout import FolderLayout
from lakeveil.storage import Storage


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a table snapshot, with writer-supplied metadata in ``notes``.

    ``folders`` maps each active data directory, oldest first, to its ``files`` and ``bytes``
    counts. ``dropped`` lists the logically deleted files within those directories. Active files
    are never listed individually.
    """

    number: int = 0
    folders: dict[str, dict[str, int]] = field(default_factory=dict)
    dropped: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class CleanupReport(NamedTuple):
    """Superseded files that remain in storage and therefore still contain the replaced rows."""

    pending_files: list[str]

    @property
    def status(self) -> str:
        """``incomplete`` until the pending files are deleted by their owner, then ``complete``."""
        return "incomplete" if self.pending_files else "complete"


class VersionedTable:
    """A table with one directory per write in ``data/`` and numbered manifests in ``_versions/``.

    A commit writes its data files first and its manifest last, so a failure at any point leaves
    the table unchanged. Concurrency is optimistic: if two writers start from the same version, the
    second to commit fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._data = f"{self.path}/data"
        self._storage = Storage(spark, path)
        self._layout = FolderLayout(self._storage, self.path)

    def current(self) -> TableVersion:
        """Return the latest version, or an empty version 0 if nothing has been written."""
        # Version numbers are contiguous, so exponential search avoids listing every manifest.
        latest, step = 0, 1
        while step:
            if self._storage.exists(self._version_path(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        if not latest:
            return TableVersion()
        return TableVersion(**self._storage.read_json(self._version_path(latest)))

    def schema(self) -> StructType:
        """Return the table schema."""
        return self._layout.schema()

    def read(self, relative_paths: Collection[str] | None = None) -> DataFrame:
        """Read the current version, or all rows in the given directories or files."""
        if relative_paths is None:
            return self.read_with_file(self.current()).drop("file_name")
        if not relative_paths:
            return self.spark.createDataFrame([], self.schema())
        paths = [f"{self._data}/{relative_path}" for relative_path in relative_paths]
        return self.spark.read.schema(self.schema()).parquet(*paths)

    def read_with_file(self, version: TableVersion) -> DataFrame:
        """Read a version, adding a ``file_name`` column in the format :meth:`replace` expects."""
        if not version.folders:
            return self.read([]).withColumn("file_name", F.lit(""))
        file_name = F.substring_index("_metadata.file_path", "/", -2)
        # The filter references only the file path, so Spark prunes files before opening them.
        df = self.read(version.folders).filter(~file_name.isin(version.dropped))
        return df.withColumn("file_name", file_name)

    @staticmethod
    def files_of(rows: DataFrame) -> list[str]:
        """Return the distinct files containing ``rows``, as read by :meth:`read_with_file`."""
        return sorted(name for (name,) in rows.select("file_name").distinct().collect())

    def declare(self, rows: DataFrame) -> None:
        """Set the table schema from ``rows``, or raise if the existing schema differs."""
        self._layout.declare(rows.schema)

    def append(self, rows: DataFrame) -> TableVersion:
        """Append ``rows`` to the table and return the new version."""
        return self.replace(self.current(), [], rows)

    def replace(
        self,
        base_version: TableVersion,
        relative_paths: Sequence[str],
        rows: DataFrame,
        metadata: dict[str, Any] | None = None,
    ) -> TableVersion:
        """Commit the next version, replacing the given directories or files with ``rows``."""
        self.declare(rows)
        path = self._storage.new_folder(self._data, "files")
        rows.write.parquet(path)
        removed_paths = {*base_version.dropped, *relative_paths}
        removed_counts = Counter(map(posixpath.dirname, removed_paths))
        active_dirs = {
            name: stats
            for name, stats in base_version.folders.items()
            if name not in removed_paths and removed_counts[name] < stats["files"]
        }
        dropped_files = sorted(
            file for file in removed_paths if posixpath.dirname(file) in active_dirs
        )
        active_dirs[posixpath.basename(path)] = self._storage.measure(path)
        version = TableVersion(
            base_version.number + 1,
            active_dirs,
            dropped_files,
            base_version.notes | (metadata or {}),
        )
        self._storage.write_json(self._version_path(version.number), vars(version))
        return version

    def vacuum(self) -> CleanupReport:
        """Delete files written by this run that the current version no longer references.

        Files written by other runs are never deleted. They are returned and recorded under
        ``_pending/`` for the storage owner to remove.
        """
        version = self.current()
        for path in self._superseded(version):
            self._storage.discard(path)
        report = self.cleanup()
        report_path = f"{self.path}/_pending/{version.number:012}.json"
        if report.pending_files and not self._storage.exists(report_path):
            self._storage.write_json(report_path, report.pending_files)
        return report

    def cleanup(self) -> CleanupReport:
        """Report the stored files that the current version does not reference. Deletes nothing."""
        paths = self._superseded(self.current())
        files = (file for path in paths for file in self._storage.files(path))
        return CleanupReport(sorted(files))

    def _superseded(self, version: TableVersion) -> list[str]:
        unreferenced_dirs = [
            name
            for name in self._storage.names(self._data)
            if name not in version.folders
        ]
        return [
            f"{self._data}/{relative_path}"
            for relative_path in [*unreferenced_dirs, *version.dropped]
        ]

    def _version_path(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012}.json"
