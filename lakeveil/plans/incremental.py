"""Incrementally copy the rows added to a source since the last run."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeveil.errors import SettingsError
from lakeveil.functions.names import column
from lakeveil.functions.text import to_text, from_text
from lakeveil.operators.columns import ColumnList, resolve_columns
from lakeveil.operators.protect import Protector, protect_rows
from lakeveil.sinks.batches import BatchFolder


def copy_new_rows(
    df: DataFrame,
    watermark_col: str,
    sensitive_cols: ColumnList,
    protector: Protector,
    target: BatchFolder,
    run_no: int,
) -> int:
    """Append the rows above the high watermark as batch ``run_no`` and return the row count.

    The watermark is the maximum ``watermark_col`` value copied so far. It is stored with the batch
    that reached it, so it commits atomically with the rows. The source must expose each load
    atomically, and later loads must have greater values. Repeating a run number is a no-op.
    """
    if watermark_col in resolve_columns(df.columns, sensitive_cols):
        raise SettingsError("The column that marks progress can't be a sensitive one.")
    committed_runs = target.numbers()
    if run_no in committed_runs:
        return 0
    if committed_runs and run_no < committed_runs[-1]:
        raise SettingsError(f"Run {run_no} can't follow run {committed_runs[-1]}.")

    watermark_type = df.schema[watermark_col].dataType
    if committed_runs:
        watermark = from_text(
            F.lit(target.note(committed_runs[-1])["mark"]), watermark_type
        )
        df = df.filter(column(watermark_col) > watermark)
    protected_df = protect_rows(df, sensitive_cols, protector)
    if df.isEmpty():
        target.declare(protected_df)
        return 0

    observation = Observation()
    new_watermark = to_text(F.max(column(watermark_col)), watermark_type).alias("mark")
    staged_batch = target.stage(
        protected_df.observe(observation, new_watermark, F.count("*").alias("rows"))
    )
    target.commit(run_no, staged_batch, observation.get)
    return observation.get["rows"]
