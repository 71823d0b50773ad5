"""Utilities for Hadoop-compatible file systems and the shared scratch directory.

This is the only module that deletes data, and deletion is restricted to directories allocated by
:meth:`Storage.new_folder` in the same run.
"""

import codecs
import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from lakeveil.errors import ConcurrentWriteError, SettingsError, SourceError

_OWN_FOLDERS: set[str] = set()
_CODEC_STREAMS_CLASS = "org.apache.spark.sql.execution.datasources.CodecStreams"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory for intermediate tables, which must be accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeveil-"))
    return sc.getCheckpointDir()


class Storage:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the sorted entry names in a directory, excluding those Spark treats as hidden."""
        return sorted(name for name, _ in self._visible(directory))

    def files(self, path: str) -> list[str]:
        """List a directory's data files non-recursively, or return ``[path]`` if it is a file."""
        if self._fs.isFile(self._path(path)):
            return [path]
        return sorted(
            f"{path}/{name}" for name, status in self._visible(path) if status.isFile()
        )

    def names_starting(self, directory: str, prefix: str) -> list[str]:
        """List the entry names starting with ``prefix`` (no wildcards), filtering in the JVM."""
        return sorted(
            status.getPath().getName() for status in self._starting(directory, prefix)
        )

    def count_files(self, directory: str, prefix: str = "part-") -> int:
        """Count the entries starting with ``prefix``, which by default matches Spark part files."""
        return len(self._starting(directory, prefix))

    def measure(self, directory: str) -> dict[str, int]:
        """Return a directory's part file count (``files``) and total size (``bytes``)."""
        total_bytes = self._fs.getContentSummary(self._path(directory)).getLength()
        return {"files": self.count_files(directory), "bytes": total_bytes}

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def first_line(
        self, url: str, line_sep: str | None, max_bytes: int
    ) -> bytes | None:
        """Read a file's first line as Spark would, with little read-ahead. Return None if empty."""
        sep_pattern = re.compile(
            re.escape(line_sep.encode()) if line_sep else rb"[\r\n]"
        )
        to_uri, open_stream = self._line_readers
        buffer = b""
        with closing(open_stream(self._settings, self._path(to_uri(url)))) as stream:
            while not sep_pattern.search(buffer) and (
                chunk := stream.readNBytes(len(buffer) + 512)
            ):
                if len(buffer) > max_bytes:
                    raise SourceError(
                        f"The first line of {url} has over {max_bytes} bytes."
                    )
                buffer += chunk
        buffer = buffer.removeprefix(codecs.BOM_UTF8)
        return sep_pattern.split(buffer, maxsplit=1)[0] if buffer else None

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def read_json(self, path: str) -> Any:
        """Read a small JSON metadata file."""
        return json.loads(self.read_bytes(path))

    def write_json(self, path: str, content: Any) -> None:
        """Atomically create a small JSON metadata file."""
        self.write_bytes(path, json.dumps(content).encode())

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. Raise if the destination already exists."""
        dest_path = self._path(destination)
        self._fs.mkdirs(dest_path.getParent())
        if self._fs.exists(dest_path) or not self._fs.rename(
            self._path(source), dest_path
        ):
            raise ConcurrentWriteError(
                f"Can't move {source} to {destination}, which may be taken."
            )

    def new_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique directory path under ``parent`` that this run owns and may delete."""
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        _OWN_FOLDERS.add(directory)
        return directory

    def discard(self, path: str) -> bool:
        """Delete a directory owned by this run, or a file in one. Other paths are ignored."""
        if path not in _OWN_FOLDERS and posixpath.dirname(path) not in _OWN_FOLDERS:
            return False
        self._fs.delete(self._path(path), True)
        self._fs.cancelDeleteOnExit(self._path(path))
        _OWN_FOLDERS.discard(path)
        return True

    def discard_on_exit(self, directory: str) -> None:
        """Mark a directory owned by this run for deletion when the application exits."""
        if directory in _OWN_FOLDERS:
            self._fs.mkdirs(self._path(directory))
            self._fs.deleteOnExit(self._path(directory))

    @cached_property
    def _line_readers(self) -> tuple[Any, Any]:
        codec_streams = getattr(self._jvm, _CODEC_STREAMS_CLASS)
        return getattr(self._jvm, "java.net.URI"), codec_streams.createInputStream

    def _starting(self, directory: str, prefix: str) -> Sequence[Any]:
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{prefix}*"
        )
        return (
            self._fs.listStatus(self._path(directory), glob_filter)
            if self.exists(directory)
            else []
        )

    def _visible(self, directory: str) -> list[tuple[str, Any]]:
        if not self.exists(directory):
            return []
        entries = (
            (status.getPath().getName(), status)
            for status in self._fs.listStatus(self._path(directory))
        )
        return [
            (name, status)
            for name, status in entries
            if not name.startswith(("_", "."))
        ]
