"""Consistent reads of a target and its quarantines during concurrent appends and rollbacks.

A run's files are moved one at a time, so a plain read may see a partial run. These readers filter
on the run tag in each file name. Spark prunes files at planning time, so no other file is opened.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from lakeveil.errors import SettingsError
from lakeveil.sinks.runs import PREFIX_LENGTH, RunLog, RunState
from lakeveil.sinks.target import Target


def read_whole_runs(
    spark: SparkSession, target: Target, *quarantines: Target
) -> list[DataFrame]:
    """Read a snapshot of the target and each quarantine, with every run in all of them or in none.

    A run is excluded unless it was finished both before and after the files were listed. This is
    read-only, so it needs no write access and is safe during a write or after a writer has failed.
    """
    run_log = RunLog(spark, target.path)
    finished_before = set(run_log.runs(RunState.DONE))
    dfs = [output.read(spark) for output in (target, *quarantines)]
    # Records only move forward, so listing the states in lifecycle order can't miss a run.
    runs_by_state = {state: set(run_log.runs(state)) for state in RunState}
    excluded_runs = set().union(*runs_by_state.values()) - (
        finished_before & runs_by_state[RunState.DONE]
    )
    excluded_prefixes = sorted(map(run_log.file_prefix, excluded_runs))
    return [df.filter(~_file_prefix(df).isin(excluded_prefixes)) for df in dfs]


def read_run(
    spark: SparkSession, run_id: str, target: Target, *quarantines: Target
) -> list[DataFrame]:
    """Read the rows a finished run appended to the target and each quarantine, e.g. for an audit.

    Raises if the target has since been rewritten, as the run's rows can no longer be identified.
    """
    run_log = RunLog(spark, target.path)
    if run_log.state(run_id) is not RunState.DONE:
        raise SettingsError(f"{target.path} has no finished run {run_id}.")
    run_log.require_files(run_id, target.folder(spark))
    dfs = [output.read(spark) for output in (target, *quarantines)]
    return [df.filter(_file_prefix(df) == run_log.file_prefix(run_id)) for df in dfs]


def _file_prefix(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_name"].substr(1, PREFIX_LENGTH)
