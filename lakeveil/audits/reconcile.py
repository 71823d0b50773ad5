"""Reconcile an all-string target with its source, and compare its runs with each other."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.functions.times import epoch_micros
from lakeveil.operators.columns import (
    select_key_and_string_values,
    unpivot_columns,
    value_counts,
)

_CHECKSUM_MODULUS = 1 << 32


def reconcile_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key_col: str,
    columns: Sequence[str],
    load_time_col: str,
) -> DataFrame:
    """Return the status of each key on either side: equal, differs, missing or unexpected.

    ``landed_rows`` counts all target rows for the key, and ``<column>_differs`` is true if any of
    the most recently loaded ones differs from the source. They all match the source exactly when
    their min and max values do, so the target is aggregated to one row per key before the join.
    """
    load_time = epoch_micros(column(load_time_col))
    latest_min_values = [
        F.min(F.struct(-load_time, column(name).alias("cell")))["cell"]
        for name in columns
    ]
    latest_max_values = [
        F.max(F.struct(load_time, column(name).alias("cell")))["cell"]
        for name in columns
    ]
    actual_df = (
        target_df.filter(column(key_col).isNotNull())
        .groupBy(column(key_col))
        .agg(
            F.count("*").alias("landed_rows"),
            F.array(*latest_min_values).alias("least"),
            F.array(*latest_max_values).alias("greatest"),
        )
    )
    expected_df = select_key_and_string_values(source_df, key_col, columns, "expected")

    in_source = F.col("expected").isNotNull()
    in_target = F.col("landed_rows").isNotNull()
    diff_flags = {}
    for index, name in enumerate(columns):
        expected_value = F.col("expected")[index]
        is_match = expected_value.eqNullSafe(
            F.col("least")[index]
        ) & expected_value.eqNullSafe(F.col("greatest")[index])
        diff_flags[f"{name}_differs"] = in_source & in_target & ~is_match
    status = (
        F.when(~in_target, "missing")
        .when(~in_source, "unexpected")
        .when(F.array_contains(F.array(*diff_flags.values()), True), "differs")
        .otherwise("equal")
    )
    return expected_df.join(actual_df, key_col, "full").select(
        column(key_col),
        status.alias("status"),
        F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
        *(flag.alias(name) for name, flag in diff_flags.items()),
    )


def compute_column_checksums(
    dfs_by_side: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute counts and an order-independent checksum per side and column; exact copies match.

    The checksum sums the first four bytes of each non-null cell's SHA-256, modulo 2^32. Each
    distinct value is hashed once, and the sum is a decimal to avoid overflow at any row count.
    """
    value_count_dfs = [
        value_counts(df, columns).withColumn("side", F.lit(side))
        for side, df in dfs_by_side.items()
    ]
    digest = F.conv(F.substring(F.sha2("value", 256), 1, 8), 16, 10).cast(
        "decimal(10,0)"
    )
    digest_sum = F.coalesce(F.sum(digest * F.col("cells")), F.lit(0))
    return (
        reduce(DataFrame.unionByName, value_count_dfs)
        .groupBy("side", "column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("cells"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            (digest_sum % _CHECKSUM_MODULUS).cast("long").alias("checksum"),
        )
    )


def detect_misaligned_cells(
    target_df: DataFrame, key_col: str, protected_cols: Sequence[str], run_col: str
) -> DataFrame:
    """Check, per run and protected column, that values belong to the same keys as in earlier runs.

    A deterministic service always returns the same ciphertext for a value, so no decryption is
    needed. Of the ``compared_keys`` that were loaded before, ``agreeing_keys`` have the same value
    again, and ``moved_keys`` have a value that only other keys had in earlier runs.

    The ``verdict`` is ``misplaced`` if over 25% moved, else ``changed`` if over 25% otherwise
    differ (e.g. a new encryption key or plaintext), else ``consistent``; or ``first`` if there is
    nothing to compare. If a run has several rows for a key, their minimum value is used.
    """
    run_values_df = (
        unpivot_columns(
            target_df.filter(column(key_col).isNotNull()),
            protected_cols,
            [key_col, run_col],
        )
        .filter(F.col("value").isNotNull())
        .groupBy(column(key_col), "column_name", column(run_col))
        .agg(F.min("value").alias("value"))
    )
    # Each window partition has one row per run, no matter how many times the key was loaded.
    key_window = Window.partitionBy(column(key_col), "column_name").orderBy(
        column(run_col)
    )
    previous_values = F.collect_set("value").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    per_value_df = (
        run_values_df.withColumns(
            {
                "agrees": F.col("value") == F.lag("value").over(key_window),
                "is_own": F.array_contains(previous_values, F.col("value")),
            }
        )
        .groupBy("column_name", "value", column(run_col))
        .agg(
            F.count("agrees").alias("compared"),
            F.count_if("agrees").alias("agreeing"),
            F.count_if(F.col("agrees").isNotNull() & ~F.col("is_own")).alias("foreign"),
        )
    )
    value_window = Window.partitionBy("column_name", "value").orderBy(column(run_col))
    counts_df = (
        per_value_df.withColumn("was_seen", F.row_number().over(value_window) > 1)
        .groupBy(column(run_col), "column_name")
        .agg(
            F.sum("compared").alias("compared_keys"),
            F.sum("agreeing").alias("agreeing_keys"),
            F.sum(F.when(F.col("was_seen"), F.col("foreign")).otherwise(0)).alias(
                "moved_keys"
            ),
        )
    )
    compared_count = F.col("compared_keys")
    moved_count = F.col("moved_keys")
    verdict = (
        F.when(compared_count == 0, "first")
        .when(4 * moved_count > compared_count, "misplaced")
        .when(
            4 * (compared_count - F.col("agreeing_keys") - moved_count)
            > compared_count,
            "changed",
        )
        .otherwise("consistent")
    )
    return counts_df.withColumn("verdict", verdict)
