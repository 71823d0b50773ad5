"""Repair an existing target without a full reload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from lakeveil.audits.reconcile import reconcile_rows
from lakeveil.errors import LayoutError
from lakeveil.functions.names import column, fold_name, quote_name
from lakeveil.functions.text import from_text
from lakeveil.operators.checkpoints import ScratchTable, materialize
from lakeveil.operators.columns import (
    ColumnList,
    parse_column_list,
    replace_columns,
    resolve_columns,
    columns_as_strings,
    unpivot_columns,
)
from lakeveil.operators.protect import Protector
from lakeveil.operators.skew import skew_join
from lakeveil.plans.copy import require_outside_target
from lakeveil.sinks.target import Target

_KEY = "__key"
_CELL = "__cell"
_STORED = "__stored"
_LEAKED = "__leaked"


def find_rows_to_recopy(
    source_df: DataFrame,
    target_df: DataFrame,
    key_col: str,
    passthrough_cols: Sequence[str],
    loaded_at_col: str,
) -> DataFrame:
    """Return source rows that are missing from an all-string target or differ in a passthrough column."""
    reconciled_df = reconcile_rows(
        source_df, target_df, key_col, passthrough_cols, loaded_at_col
    )
    mismatched_df = reconciled_df.filter(F.col("status").isin("missing", "differs"))
    keyed_df = source_df.withColumn(_KEY, *columns_as_strings(source_df, [key_col]))
    recopy_df = keyed_df.join(
        mismatched_df.select(column(key_col).alias(_KEY)), _KEY, "left_semi"
    )
    return recopy_df.select(*map(quote_name, source_df.columns))


def recopy_differences(
    source_df: DataFrame,
    key_col: str,
    sensitive_cols: ColumnList,
    protector: Protector,
    target: Target,
    loaded_at_col: str,
    load_time: Column,
) -> None:
    """Append the rows that are missing or stale in the target as a new load at ``load_time``.

    ``load_time`` must be later than every previous load. Reconciliation then finds nothing missing
    or stale, and compaction drops the stale rows. Rows that already match aren't sent to the
    service.
    """
    resolved_cols = resolve_columns(source_df.columns, sensitive_cols)
    target.settle(source_df.sparkSession)
    target_df = target.read(source_df.sparkSession)
    passthrough_cols = [
        name
        for name in target_df.columns
        if name not in (key_col, loaded_at_col, *resolved_cols)
    ]
    parsed_df = target_df.withColumn(
        loaded_at_col,
        from_text(*columns_as_strings(target_df, [loaded_at_col]), TimestampNTZType()),
    )
    recopy_df = find_rows_to_recopy(
        source_df, parsed_df, key_col, passthrough_cols, loaded_at_col
    )
    protected_df = protector.protect(recopy_df, resolved_cols).withColumn(
        loaded_at_col, load_time
    )
    target.append(protected_df.select(*map(quote_name, target_df.columns)))


def protect_leaked_cells(
    source_df: DataFrame,
    sensitive_cols: ColumnList,
    protector: Protector,
    target: Target,
    run_col: str,
    retired_path: str,
) -> DataFrame:
    """Protect target cells that match a plaintext value of the same column in any source row.

    Only those cells are sent to the protector, within their own rows; all others are unchanged.
    Returns the ``protected_cells`` count per ``run_col`` and column. The old directory is moved
    under ``retired_path`` immediately, even if it is being read, and contains the plaintext until
    its owner removes it.
    """
    spark = source_df.sparkSession
    require_outside_target(spark, target.path, retired_path)
    target.settle(spark)
    target_df = target.read(spark)
    resolved_cols = resolve_columns(target_df.columns, sensitive_cols)
    # Compare digests instead of values, so that no plaintext is written to scratch space.
    digest = F.struct("column_name", F.sha2("value", 256).alias("digest")).alias(_CELL)
    source_digests_df = (
        unpivot_columns(source_df, resolved_cols)
        .filter(F.col("value") != "")
        .select(digest)
        .distinct()
    )
    target_digests_df = (
        unpivot_columns(target_df, resolved_cols, [run_col])
        .groupBy(column(run_col), digest)
        .count()
    )
    leaks = ScratchTable(target_digests_df.join(source_digests_df, _CELL, "left_semi"))

    leaked_values_df = target_df.select(
        "*", F.struct(*map(column, resolved_cols)).alias(_STORED)
    )
    for name in resolved_cols:
        leaked_digests_df = leaks.rows.filter(F.col(_CELL).column_name == name).select(
            F.col(_CELL).digest
        )
        leaked_digests_df = (
            leaked_digests_df.toDF(_KEY).distinct().withColumn(_LEAKED, F.lit(True))
        )
        flagged_df = skew_join(
            leaked_values_df.withColumn(_KEY, F.sha2(column(name), 256)),
            leaked_digests_df,
            _KEY,
            "left",
            like=target_df.select(F.sha2(column(name), 256).alias(_KEY)),
        )
        leaked_exprs = {name: F.when(F.col(_LEAKED), column(name))}
        leaked_values_df = replace_columns(flagged_df, leaked_exprs).drop(_KEY, _LEAKED)
    repaired_exprs = {
        name: F.coalesce(column(name), F.col(_STORED)[name]) for name in resolved_cols
    }
    repaired_df = replace_columns(
        protector.protect(leaked_values_df, resolved_cols), repaired_exprs
    )
    target.rewrite(
        repaired_df.select(*map(quote_name, target_df.columns)), retired_path
    )
    target.retire(spark, retired_path)

    grouped_leaks = leaks.rows.groupBy(
        column(run_col), F.col(_CELL).column_name.alias("column_name")
    )
    report_df = materialize(grouped_leaks.agg(F.sum("count").alias("protected_cells")))
    leaks.discard()
    return report_df


def evolve_target_schema(
    spark: SparkSession,
    target: Target,
    columns: Sequence[str],
    sensitive_cols: ColumnList,
    protector: Protector,
    retired_path: str,
) -> bool:
    """Migrate an all-string target to the schema that a copy of ``columns`` would write.

    The target records which of its columns are already protected. New columns are filled with
    nulls, and only existing columns that became sensitive are sent to the protector. Returns False
    without writing if the schema already matches. See :meth:`Target.rewrite` for ``retired_path``.
    """
    require_outside_target(spark, target.path, retired_path)
    resolved_cols = resolve_columns(columns, parse_column_list(sensitive_cols))
    output_cols = [
        *(name for name in columns if name not in resolved_cols),
        *resolved_cols,
    ]
    target.settle(spark)
    target_df = target.read(spark)
    protected_cols = target.protected_columns(spark)
    existing_cols = set(map(fold_name, target_df.columns))
    desired_protected_cols = set(map(fold_name, resolved_cols))
    if dropped_cols := existing_cols - set(map(fold_name, output_cols)):
        raise LayoutError(
            f"The new layout lacks the stored columns {sorted(dropped_cols)}."
        )
    if protected_cols is None:
        raise LayoutError(
            f"{target.path} doesn't say which of its columns are protected."
        )
    if exposed_cols := set(protected_cols) - desired_protected_cols:
        raise LayoutError(
            f"The protected columns {sorted(exposed_cols)} can't become clear."
        )
    if (
        target_df.columns == output_cols
        and set(protected_cols) == desired_protected_cols
    ):
        return False

    null_string = F.lit(None).cast("string")
    evolved_df = target_df.select(
        *(
            (column(name) if fold_name(name) in existing_cols else null_string).alias(
                name
            )
            for name in output_cols
        )
    )
    if newly_sensitive_cols := [
        name
        for name in resolved_cols
        if fold_name(name) in existing_cols - set(protected_cols)
    ]:
        evolved_df = protector.protect(evolved_df, newly_sensitive_cols)
    target.rewrite(
        evolved_df.select(*map(quote_name, output_cols)), retired_path, resolved_cols
    )
    return True
