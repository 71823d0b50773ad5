"""Single-pass writes to a target and its quarantines, committed atomically and exactly once."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeveil.errors import SettingsError
from lakeveil.functions.names import column, quote_name
from lakeveil.functions.text import to_text, from_text
from lakeveil.operators.divided import DividedRows
from lakeveil.sinks.formats import FileFormat, Parquet
from lakeveil.sinks.runs import Generation, RunLog, RunState
from lakeveil.sinks.target import Target
from lakeveil.storage import Storage

_SIDE, _NOTE = "lakeveil_side", "__note"


class _StagedOutput(NamedTuple):
    folder: str
    quarantined: dict[str, DataFrame]
    report: dict[str, Any]


def append_atomically(
    split_rows: DividedRows,
    target: Target,
    quarantines: Mapping[str, Target],
    run_id: str | None = None,
) -> dict[str, Any]:
    """Append protected rows to a target, and rejected rows to the matching named quarantines.

    All outputs are staged, then committed by a single run record. A failure before the commit
    publishes no rows. After the commit, a retry with the same ``run_id`` only moves the remaining
    files, quarantines first, and retrying a finished run writes nothing. A different id appends
    again. A run without an id is treated as new, and is rejected while another run is unfinished
    because it might be a retry of that run. Ids of withdrawn runs and of full refreshes are also
    rejected.
    """
    spark = split_rows.rows.sparkSession
    run_log = RunLog(spark, target.path)
    outputs = [
        (quarantines[name], side_output.finish(split_rows.notes(name)), None)
        for name, side_output in split_rows.asides.items()
    ]
    outputs.append((target, split_rows.kept(), split_rows.protected))
    for output, df, protected_cols in outputs:
        output.check(df, protected_cols)
    if run_id is None and (open_runs := run_log.runs(RunState.OPEN)):
        raise SettingsError(
            f"Run {open_runs[0]} is unfinished. Give its id, or a new one."
        )
    if run_id:
        run_log.refuse_replacing_id(run_id)
    run_id = run_id or uuid.uuid4().hex
    target.settle(spark)
    if run_log.state(run_id) is RunState.WITHDRAWN:
        raise SettingsError(
            f"Run {run_id} was withdrawn. Give a new id to copy its rows again."
        )

    def register_outputs() -> list[str]:
        return [
            output.declare(df, protected_cols) for output, df, protected_cols in outputs
        ]

    if (report := run_log.report(run_id)) is not None:
        register_outputs()
        return report
    with _cleanup_on_failure(spark, [run_log.new_folder("staging")]) as folders:
        staged = _stage_outputs(split_rows, target.file_format, folders[0])
        for name, df in staged.quarantined.items():
            quarantine = quarantines[name]
            storage = Storage(spark, quarantine.path)
            folders.append(storage.new_folder(quarantine.folder(spark), "_staging"))
            Target(folders[-1], None, quarantine.file_format).append(df)
        moves = dict(zip([*folders[1:], staged.folder], register_outputs()))
    tables = [str(output.table) for output, _, _ in outputs if output.table]
    run_log.commit(run_id, moves, tables, staged.report)
    run_log.finish(run_id)
    _delete_folders(spark, folders)
    return staged.report


def stage_generation(
    split_rows: DividedRows, target: Target, run_id: str
) -> Generation:
    """Write protected and quarantined rows as a new generation, not yet visible to readers.

    Nothing is written if the latest generation already belongs to this run.
    """
    spark = split_rows.rows.sparkSession
    run_log = RunLog(spark, target.path)
    table = target.check_replaceable(spark)
    run_log.refuse_appending_id(run_id)
    target.settle(spark)
    if (latest := next(run_log.generations(), None)) and latest.run_id == run_id:
        return latest
    number = run_log.next_number()
    with _cleanup_on_failure(spark, [run_log.new_folder("files")]) as (folder,):
        staged = _stage_outputs(split_rows, target.file_format, folder)
        quarantines = {
            name: f"{folder}/quarantine/{name}" for name in staged.quarantined
        }
        for output_index, (name, df) in enumerate(staged.quarantined.items(), start=1):
            Target(quarantines[name], None, Parquet()).append(df)
            run_log.storage.discard(f"{folder}/{_SIDE}={output_index}")
    file_count = run_log.storage.count_files(staged.folder)
    generation = Generation(
        staged.folder, number, run_id, table, quarantines, staged.report, file_count
    )
    run_log.add(generation)
    return generation


def _stage_outputs(
    split_rows: DividedRows, file_format: FileFormat, folder: str
) -> _StagedOutput:
    """Write valid rows to partition 0 of a folder, and each quarantine to a partition of its own.

    All partitions of a write share one schema, so a quarantine record is serialized as hex-encoded
    JSON in one string column, which every format supports, with the other columns set to null.
    """
    spark = split_rows.rows.sparkSession
    payload_col = split_rows.protected[0]
    schemas = {name: split_rows.notes(name).schema for name in split_rows.asides}
    payloads = [
        F.hex(to_text(side_output.note, schemas[name]))
        for name, side_output in split_rows.asides.items()
    ]
    routes = F.posexplode(F.array(F.when(split_rows.is_kept, ""), *payloads)).alias(
        _SIDE, _NOTE
    )
    routed_df = split_rows.rows.select(
        *map(quote_name, split_rows.columns), routes
    ).dropna(subset=_NOTE)
    is_valid = F.col(_SIDE) == 0

    def build_output_column(name: str) -> Column:
        value = F.when(is_valid, column(name))
        return (value.otherwise(F.col(_NOTE)) if name == payload_col else value).alias(
            name
        )

    metrics = Observation()
    row_max = F.array_max(F.array(*map(column, split_rows.protected)))
    observed_df = routed_df.observe(
        metrics,
        F.count(F.when(is_valid, 1)).alias("rows_written"),
        F.max(F.when(is_valid, row_max)).alias("max_value"),
    )
    output_df = file_format.storable(
        observed_df.select(*map(build_output_column, split_rows.columns), _SIDE)
    )
    file_format.append(output_df, folder, by=[_SIDE])

    staged_target = Target(f"{folder}/{_SIDE}=0", None, file_format)
    storage = Storage(spark, folder)
    staged_target.declare(output_df.drop(_SIDE), split_rows.protected)
    quarantined = {}
    for output_index, (name, side_output) in enumerate(
        split_rows.asides.items(), start=1
    ):
        paths = list(filter(storage.exists, [f"{folder}/{_SIDE}={output_index}"]))
        record = from_text(
            F.unhex(column(payload_col)).cast("string"), schemas[name]
        ).alias("note")
        decoded_df = file_format.read(
            spark, paths, output_df.drop(_SIDE).schema
        ).select(record)
        quarantined[name] = side_output.finish(decoded_df.select("note.*"))
    return _StagedOutput(
        staged_target.path,
        quarantined,
        {"rows_written": 0, "max_value": None} | metrics.get,
    )


@contextmanager
def _cleanup_on_failure(spark: SparkSession, folders: list[str]) -> Iterator[list[str]]:
    try:
        yield folders
    except Exception:
        _delete_folders(spark, folders)
        raise


def _delete_folders(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        Storage(spark, folder).discard(folder)
