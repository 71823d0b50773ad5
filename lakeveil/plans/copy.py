"""Copy a table to the data lake with its sensitive columns protected.

Every copy is a single pass: scan, protect in place, write, register. Some variants route rejected
rows to a quarantine, which never contains plaintext, and commit both outputs together.

To make retries idempotent, pass a ``run_id``, such as the scheduler's, and reuse it: each row is
then written exactly once, wherever the copy failed. A different id, or none, appends duplicates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lakeveil.errors import SettingsError
from lakeveil.functions.names import column, quote_name
from lakeveil.operators.columns import (
    ColumnList,
    parse_column_list,
    resolve_columns,
    columns_as_strings,
)
from lakeveil.operators.divided import DividedRows
from lakeveil.operators.halves import outer_join_on_id
from lakeveil.operators.protect import Protector, protect_rows
from lakeveil.operators.sizing import ensure_parallelism
from lakeveil.service.order import reporting_reordered_replies
from lakeveil.service.protector import ServiceProtector
from lakeveil.sinks.commit import append_atomically
from lakeveil.sinks.formats import PlainDelimited
from lakeveil.sinks.target import Target
from lakeveil.sources import Source
from lakeveil.sources.database import keeping_private
from lakeveil.sources.exports import ExportSource
from lakeveil.sources.lines import ExportFiles, plain_fields
from lakeveil.storage import Storage

_REJECTED_COL = "__held"


@dataclass(frozen=True)
class CopyReport:
    """Write metrics for a copy. The maximum protected value is a quick check that runs agree."""

    rows_written: int
    max_value: str | None


def validate_copy(
    df: DataFrame, sensitive_cols: ColumnList, protector: Protector, target: Target
) -> None:
    """Raise if :func:`copy_rows` would reject the column list or the target. Nothing is written."""
    resolved_cols = resolve_columns(df.columns, sensitive_cols)
    target.check(protect_rows(df, resolved_cols, protector), resolved_cols)


def copy_rows(
    df: DataFrame,
    sensitive_cols: ColumnList,
    protector: Protector,
    target: Target,
    run_id: str | None = None,
) -> CopyReport:
    """Append rows to the target, with passthrough columns in order followed by protected columns.

    The column list and the target schema are validated before anything is read or written.
    """
    return write_with_quarantines(
        DividedRows.whole(df).protect(sensitive_cols, protector), target, {}, run_id
    )


def write_with_quarantines(
    split_rows: DividedRows,
    target: Target,
    quarantines: Mapping[str, Target],
    run_id: str | None = None,
) -> CopyReport:
    """Append protected rows to the target and each side output to its named quarantine."""
    for quarantine in quarantines.values():
        require_outside_target(
            split_rows.rows.sparkSession, target.path, quarantine.path
        )
    with reporting_reordered_replies():
        if split_rows.asides or run_id:
            return CopyReport(
                **append_atomically(split_rows, target, quarantines, run_id)
            )
        observation = Observation()
        max_value = F.max(
            F.array_max(F.array(*map(column, split_rows.protected)))
        ).alias("greatest")
        observed_df = split_rows.kept().observe(
            observation, F.count("*").alias("rows"), max_value
        )
        target.append(observed_df, split_rows.protected)
    return CopyReport(observation.get.get("rows", 0), observation.get.get("greatest"))


def copy_table(
    spark: SparkSession,
    source: Source,
    sensitive_cols: ColumnList,
    protector: Protector,
    target: Target,
    run_id: str | None = None,
) -> CopyReport:
    """Copy a whole database table, catalog table or set of CSV files."""
    df = keeping_private(source, sensitive_cols).read(spark)
    return copy_rows(ensure_parallelism(df), sensitive_cols, protector, target, run_id)


def copy_export_files(
    spark: SparkSession,
    files: ExportFiles,
    passthrough_cols: Sequence[str],
    sensitive_cols: ColumnList,
    protector: Protector,
    target: Target,
    quarantine: Target,
    run_id: str | None = None,
) -> CopyReport:
    """Copy only the listed columns from export files, parsing each file by its own header.

    The quarantine records the file, line number and reason for every malformed line.
    """
    selected_cols = parse_column_list(
        [*passthrough_cols, *parse_column_list(sensitive_cols)]
    )
    split_rows = ExportSource(files, tuple(selected_cols)).divide(spark)
    return write_with_quarantines(
        split_rows.protect(sensitive_cols, protector),
        target,
        {"lines": quarantine},
        run_id,
    )


def copy_joined_sources(
    passthrough_df: DataFrame,
    lines_with_header_df: DataFrame,
    key_col: str,
    sensitive_cols: ColumnList,
    protector: Protector,
    target: Target,
) -> CopyReport:
    """Copy a table whose sensitive columns come from plain delimited lines, joined on ``key_col``.

    Unmatched rows from either side are kept, with nulls in the other side's columns.
    """
    fields_df = plain_fields(
        lines_with_header_df, [key_col, *parse_column_list(sensitive_cols)]
    )
    joined_df = outer_join_on_id(
        passthrough_df, fields_df.drop("file_id", "line_no"), key_col, keep_key=True
    )
    return copy_rows(joined_df, sensitive_cols, protector, target)


def copy_to_plain_delimited(
    df: DataFrame,
    sensitive_cols: ColumnList,
    protector: Protector,
    target: Target,
    quarantine: Target,
    run_id: str | None = None,
) -> CopyReport:
    """Copy to an unquoted delimited format, quarantining the rows that it would corrupt.

    Quarantined rows are protected too, and get a ``quarantine_reason`` like ``notes: line_break``.
    """
    split_rows = _quarantine_unsafe_rows(
        DividedRows.whole(df).protect(sensitive_cols, protector)
    )
    return write_with_quarantines(split_rows, target, {"rows": quarantine}, run_id)


def protect_and_split(
    target: Target,
    rows: DataFrame | DividedRows,
    sensitive_cols: ColumnList,
    protector: Protector,
) -> DividedRows:
    """Protect rows, routing those the target format can't represent to the ``rows`` side output."""
    split_rows = rows if isinstance(rows, DividedRows) else DividedRows.whole(rows)
    return quarantine_unsupported_rows(
        target, split_rows.protect(sensitive_cols, protector)
    )


def quarantine_unsupported_rows(target: Target, split_rows: DividedRows) -> DividedRows:
    """Route rows to the ``rows`` side output if the format can't represent a passthrough value."""
    is_plain_delimited = isinstance(target.file_format, PlainDelimited)
    return _quarantine_unsafe_rows(split_rows) if is_plain_delimited else split_rows


def _quarantine_unsafe_rows(split_rows: DividedRows) -> DividedRows:
    passthrough_cols = [
        name for name in split_rows.columns if name not in split_rows.protected
    ]
    string_exprs = dict(
        zip(passthrough_cols, columns_as_strings(split_rows.rows, passthrough_cols))
    )
    schema = split_rows.rows.schema
    violations = [
        F.concat(F.lit(f"{name}: "), PlainDelimited.defect(string_exprs[name]))
        for name in passthrough_cols
    ]
    reason = F.coalesce(*violations, F.lit(None).cast("string"))
    passthrough_exprs = [
        (
            column(name)
            if isinstance(schema[name].dataType, AtomicType)
            else string_expr.alias(name)
        )
        for name, string_expr in string_exprs.items()
    ]
    quarantine_exprs = [
        *passthrough_exprs,
        reason.alias("quarantine_reason"),
        *map(column, split_rows.protected),
    ]
    return split_rows.set_aside("rows", reason.isNotNull(), *quarantine_exprs)


def copy_quarantining_rejected(
    df: DataFrame,
    key_col: str,
    sensitive_cols: ColumnList,
    protector: ServiceProtector,
    target: Target,
    quarantine: Target,
    run_id: str | None = None,
) -> CopyReport:
    """Copy every row that the service accepts, and quarantine the keys of those it rejects.

    A row is quarantined only if it is rejected in a single-row request. The same task writes both
    outputs, so each row ends up in exactly one of them regardless of retries.
    """
    resolved_cols = resolve_columns(df.columns, sensitive_cols)
    if key_col in resolved_cols:
        raise SettingsError(
            "The key that identifies held rows can't be a sensitive column."
        )
    output_cols = protect_rows(df, resolved_cols, protector).columns
    flagged_df = protector.protect_or_hold(df, resolved_cols, _REJECTED_COL)
    split_rows = DividedRows(
        flagged_df, output_cols, F.lit(True), protected=resolved_cols
    ).set_aside(
        "refused",
        F.col(_REJECTED_COL),
        column(key_col),
        F.lit("refused").alias("reason"),
    )
    return write_with_quarantines(split_rows, target, {"refused": quarantine}, run_id)


def read_written_and_quarantined(
    spark: SparkSession, key_col: str, target: Target, quarantine: Target
) -> DataFrame:
    """Union both outputs of :func:`copy_quarantining_rejected`, adding a ``status`` column.

    Quarantined rows have only their key and status populated.
    """
    target_df = target.read(spark)
    key_type = target_df.schema[key_col].dataType
    non_key_cols = [quote_name(name) for name in target_df.columns if name != key_col]
    quarantined_df = quarantine.read(spark).select(
        column(key_col).cast(key_type), F.lit("held").alias("status")
    )
    written_df = target_df.select(
        column(key_col), F.lit("written").alias("status"), *non_key_cols
    )
    return written_df.unionByName(quarantined_df, allowMissingColumns=True)


def require_outside_target(
    spark: SparkSession, target_path: str, other_path: str
) -> None:
    """Raise if a side output path is inside the target, where readers would pick it up."""
    target_prefix, other_prefix = (
        Storage(spark, path).qualified(path) + "/" for path in (target_path, other_path)
    )
    if other_prefix.startswith(target_prefix):
        raise SettingsError(
            f"{other_path} must lie outside the target folder {target_path}."
        )
