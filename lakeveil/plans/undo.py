"""Roll back a run that completed but was incorrect, such as one that loaded the wrong extract.

No rows are re-read, re-protected or rewritten, and nothing is deleted. Both jobs are idempotent and
can be retried after an interruption at any step.
"""

from dataclasses import replace

from pyspark.sql import SparkSession

from lakeveil.errors import LayoutError, SettingsError
from lakeveil.functions.names import fold_name
from lakeveil.sinks.layout import FolderLayout
from lakeveil.sinks.runs import Generation, RunLog, RunState
from lakeveil.sinks.target import Target


def withdraw_run(spark: SparkSession, target: Target, run_id: str) -> list[str]:
    """Roll back a run's appends to the target and its quarantines, leaving other runs intact.

    Returns the hidden directories its files were moved to, for their owner to delete. The run ID
    cannot be reused, so a late retry does not restore the rows. Fails if the run's rows have since
    been compacted, repaired or replaced.
    """
    run_log = RunLog(spark, target.path)
    current = target.settle(spark)
    state = run_log.state(run_id)
    if state is None:
        raise SettingsError(f"{target.path} has no finished run {run_id}.")
    if state is RunState.DONE:
        run_log.require_files(run_id, current.folder)
        run_log.withdraw(run_id)
    return run_log.withdrawn_folders(run_id)


def undo_refresh(
    spark: SparkSession,
    target: Target,
    run_id: str,
    discard_appended_rows: bool = False,
) -> None:
    """Restore a table and its quarantine to their pre-refresh generation in one catalog operation.

    Refreshes must be rolled back newest first. Fails if the previous generation has been retired,
    if it holds plaintext in a column that is now protected, or if rows appended since would be lost
    and ``discard_appended_rows`` is false. Retrying the refresh afterwards is still a no-op.
    """
    table = target.check_replaceable(spark)
    run_log = RunLog(spark, target.path)
    current = target.settle(spark)
    committed = (
        gen
        for gen in run_log.generations()
        if run_log.state(gen.run_id) is RunState.DONE
    )
    refresh = next((gen for gen in committed if gen.run_id == run_id), None)
    if refresh is None:
        raise SettingsError(f"{target.table} has no finished refresh {run_id}.")
    undo_id = f"undo-{run_log.tag(run_id)}"
    if run_log.state(undo_id):
        return
    if current.folder != refresh.folder:
        raise LayoutError(f"A later run has replaced the rows of run {run_id}.")
    if (
        not discard_appended_rows
        and run_log.storage.count_files(refresh.folder) != refresh.files
    ):
        raise LayoutError(
            f"Rows were appended after run {run_id}; withdraw their runs first."
        )
    previous = next(committed, Generation(run_log.storage.qualified(target.path)))
    _require_no_plaintext(
        FolderLayout(run_log.storage, previous.folder), target.protected_columns(spark)
    )

    restored = replace(
        previous, number=run_log.next_number(), run_id=undo_id, table=table
    )
    run_log.add(restored)
    target.switch_to(spark, restored)


def _require_no_plaintext(layout: FolderLayout, protected_columns: list[str]) -> None:
    if not layout.exists():
        raise LayoutError(
            "The refresh replaced nothing, or what it replaced has been retired."
        )
    plaintext_columns = set(map(fold_name, layout.schema().names)) - set(
        layout.protected_columns() or ()
    )
    if exposed_columns := sorted(plaintext_columns.intersection(protected_columns)):
        raise LayoutError(f"The earlier rows hold {exposed_columns} in the clear.")
