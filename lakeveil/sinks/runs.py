"""The commit log of a target's runs, stored in the sibling folder ``<target>.runs``.

An append is committed when its record is written to ``open/``. The record references the staged
files of all its outputs, so any process can finish the run, which moves the record to ``done/``.
A full refresh is logged under ``generations/`` once its files are complete, takes effect when the
catalog table points at them, and is then also recorded under ``done/``.

Appended files include their run's tag in their names, so a run can be read in isolation or
withdrawn (rolled back) without its record listing individual files. A rollback moves the record to
``closing/`` and then to ``withdrawn/``.
"""

import hashlib
import posixpath
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from enum import Enum
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from lakeveil.errors import LayoutError, SettingsError
from lakeveil.storage import Storage

_MAX_CONCURRENT_MOVES = 16
_TAG_DIGITS = 24
PREFIX_LENGTH = len("part-") + _TAG_DIGITS


class RunState(Enum):
    """Run lifecycle states, each stored as a folder. Records only move forward, in this order."""

    OPEN = "open"
    DONE = "done"
    CLOSING = "closing"
    WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class Generation:
    """A complete set of a table's files, and the Parquet folders of its ``quarantines`` by name.

    Generation 0 is the target's original folder, before any full refresh. A refresh records its
    file count in ``files`` so that later appends can be detected.
    """

    folder: str
    number: int = 0
    run_id: str = ""
    table: list[str] = field(default_factory=list)
    quarantines: dict[str, str] = field(default_factory=dict)
    report: dict[str, Any] = field(default_factory=dict)
    files: int | None = None


class RunLog:
    """The commit log for the target at ``target_path``."""

    def __init__(self, spark: SparkSession, target_path: str):
        self._spark = spark
        self.storage = Storage(spark, target_path)
        self.root = f"{self.storage.qualified(target_path)}.runs"

    def new_folder(self, prefix: str) -> str:
        """Return a new staging folder for a run's files, which isn't visible to readers."""
        return self.storage.new_folder(self.root, prefix)

    def report(self, run_id: str) -> dict[str, Any] | None:
        """Return the report of a finished run, or None if the run isn't finished."""
        path = self._record(RunState.DONE, run_id)
        return (
            self.storage.read_json(path)["report"]
            if self.storage.exists(path)
            else None
        )

    def runs(self, *states: RunState) -> list[str]:
        """Return the ids of the runs in the given states."""
        names = (
            name
            for state in states
            for name in self.storage.names(f"{self.root}/{state.value}")
        )
        return [
            unquote(name.removeprefix("run-").removesuffix(".json")) for name in names
        ]

    def state(self, run_id: str) -> RunState | None:
        """Return the current state of a run, or None if it was never committed."""
        matches = (
            state
            for state in RunState
            if self.storage.exists(self._record(state, run_id))
        )
        return next(matches, None)

    def refuse_appending_id(self, run_id: str) -> None:
        """Raise if the id belongs to an append, so that a refresh isn't mistaken for its retry."""
        if (state := self.state(run_id)) and "moves" in self._read(state, run_id):
            raise SettingsError(
                f"Run {run_id} was an append. Give the refresh another id."
            )

    def refuse_replacing_id(self, run_id: str) -> None:
        """Raise if the id belongs to a refresh, which an append record would mark as published."""
        if any(generation.run_id == run_id for generation in self.generations()):
            raise SettingsError(
                f"Run {run_id} is a refresh. Give the append another id."
            )

    def tag(self, run_id: str) -> str:
        """Return a hex digest that uniquely identifies a run across all targets."""
        return hashlib.sha256(f"{self.root}\0{run_id}".encode()).hexdigest()[
            :_TAG_DIGITS
        ]

    def file_prefix(self, run_id: str) -> str:
        """Return the name prefix of the files appended by a run."""
        return f"part-{self.tag(run_id)}"

    def commit(
        self,
        run_id: str,
        moves: dict[str, str],
        tables: list[str],
        report: dict[str, Any],
    ) -> None:
        """Atomically write the commit record that maps each staging folder to its destination."""
        file_counts = dict.fromkeys(moves.values(), 0)
        for staging_folder, destination in moves.items():
            file_counts[destination] += Storage(
                self._spark, staging_folder
            ).count_files(staging_folder)
        record = {
            "moves": moves,
            "files": file_counts,
            "tables": tables,
            "report": report,
        }
        self.storage.write_json(self._record(RunState.OPEN, run_id), record)

    def finish(self, run_id: str) -> None:
        """Move a committed run's remaining staged files into place, in the recorded order."""
        record = self._read(RunState.OPEN, run_id)
        prefix = self.file_prefix(run_id)
        for staging_folder, destination in record["moves"].items():
            storage = Storage(self._spark, staging_folder)
            files = storage.files(staging_folder)
            names = (
                prefix + posixpath.basename(file).removeprefix("part") for file in files
            )
            _move_all(
                storage,
                {file: f"{destination}/{name}" for file, name in zip(files, names)},
            )
        self._refresh_tables(record)
        self._advance(run_id, RunState.OPEN, RunState.DONE)

    def require_files(self, run_id: str, current_folder: str) -> None:
        """Raise unless all files appended by a finished run are still visible to readers."""
        expected_counts = self._read(RunState.DONE, run_id).get("files")
        prefix = self.file_prefix(run_id)
        if expected_counts is None:
            raise SettingsError(f"Run {run_id} didn't append files that carry its tag.")
        actual_counts = {
            path: Storage(self._spark, path).count_files(path, prefix)
            for path in expected_counts
        }
        if current_folder not in expected_counts or actual_counts != expected_counts:
            raise LayoutError(
                f"The rows of run {run_id} have been rewritten or replaced."
            )

    def withdraw(self, run_id: str) -> None:
        """Atomically mark a finished run for rollback, then move its files to hidden folders."""
        self._advance(run_id, RunState.DONE, RunState.CLOSING)
        self._close(run_id)

    def withdrawn_folders(self, run_id: str) -> list[str]:
        """Return the hidden folders that hold the files of a withdrawn run."""
        file_counts = self._read(RunState.WITHDRAWN, run_id)["files"]
        return [
            self._out_of_sight(folder, run_id)
            for folder, count in file_counts.items()
            if count
        ]

    def settle(self) -> None:
        """Recover from a failure by completing committed appends and pending rollbacks."""
        for run_id in self.runs(RunState.OPEN):
            self.finish(run_id)
        for run_id in self.runs(RunState.CLOSING):
            self._close(run_id)

    def generations(self) -> Iterator[Generation]:
        """Yield the logged generations, newest first. Some may never have been published."""
        for name in reversed(self.storage.names(f"{self.root}/generations")):
            yield Generation(
                **self.storage.read_json(f"{self.root}/generations/{name}")
            )

    def next_number(self) -> int:
        """Return the next generation number. If two writers claim it, the second one fails."""
        return next(self.generations(), Generation("")).number + 1

    def add(self, generation: Generation) -> None:
        """Log a generation whose files have been fully written."""
        path = f"{self.root}/generations/{generation.number:012}.json"
        self.storage.write_json(path, vars(generation))

    def confirm(self, generation: Generation) -> None:
        """Mark a generation as published, so its status can be determined without the catalog."""
        if generation.number and self.report(generation.run_id) is None:
            record = {"report": generation.report}
            self.storage.write_json(
                self._record(RunState.DONE, generation.run_id), record
            )

    def _close(self, run_id: str) -> None:
        record = self._read(RunState.CLOSING, run_id)
        for folder in reversed(record["files"]):
            storage, hidden_folder = Storage(self._spark, folder), self._out_of_sight(
                folder, run_id
            )
            names = storage.names_starting(folder, self.file_prefix(run_id))
            _move_all(
                storage,
                {f"{folder}/{name}": f"{hidden_folder}/{name}" for name in names},
            )
        self._refresh_tables(record)
        self._advance(run_id, RunState.CLOSING, RunState.WITHDRAWN)

    def _out_of_sight(self, folder: str, run_id: str) -> str:
        return f"{folder}/_withdrawn-{self.tag(run_id)}"

    def _refresh_tables(self, record: dict[str, Any]) -> None:
        for table in filter(self._spark.catalog.tableExists, record["tables"]):
            self._spark.catalog.refreshTable(table)

    def _advance(self, run_id: str, state: RunState, next_state: RunState) -> None:
        self.storage.move(self._record(state, run_id), self._record(next_state, run_id))

    def _read(self, state: RunState, run_id: str) -> dict[str, Any]:
        return self.storage.read_json(self._record(state, run_id))

    def _record(self, state: RunState, run_id: str) -> str:
        return f"{self.root}/{state.value}/run-{quote(run_id, safe='')}.json"


def _move_all(storage: Storage, moves: dict[str, str]) -> None:
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as executor:
        list(executor.map(storage.move, moves, moves.values()))
