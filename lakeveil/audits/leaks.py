"""Detect sensitive values that were written to the lake as plaintext."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.functions.text import ascii_lower
from lakeveil.operators.columns import (
    select_key_and_string_values,
    select_columns,
    columns_as_strings,
    unpivot_columns,
)
from lakeveil.operators.redaction import MIN_VALUE_LENGTH
from lakeveil.operators.skew import skew_join

_SOURCE_VALUE_COL = "__original"


def count_plaintext_leaks(
    target_df: DataFrame,
    source_df: DataFrame,
    key_col: str,
    sensitive_cols: Sequence[str],
    run_col: str,
) -> DataFrame:
    """Count the plaintext cells in an all-string target, per run and sensitive column.

    ``leaked_cells`` match that column's value in any source row, and ``own_row_cells`` match it in
    the row with the same key. ``cell_count`` counts the cells that are neither null nor empty.
    """
    any_row_df = _count_leaks_in_any_row(target_df, source_df, sensitive_cols, run_col)
    same_row_df = _count_leaks_in_same_row(
        target_df, source_df, key_col, sensitive_cols, run_col
    )
    count_cols = ["cell_count", "leaked_cells", "own_row_cells"]
    return (
        any_row_df.unionByName(same_row_df, allowMissingColumns=True)
        .groupBy(column(run_col), "column_name")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
    )


def _count_leaks_in_any_row(
    target_df: DataFrame,
    source_df: DataFrame,
    sensitive_cols: Sequence[str],
    run_col: str,
) -> DataFrame:
    """Count cells matching any source row, deduplicating so each value is joined once per run."""
    is_non_empty = F.col("value") != ""
    target_counts_df = (
        unpivot_columns(target_df, sensitive_cols, [run_col])
        .groupBy(column(run_col), "column_name", "value")
        .count()
    )
    plaintext_df = (
        unpivot_columns(source_df, sensitive_cols).filter(is_non_empty).distinct()
    )
    joined_df = target_counts_df.join(
        plaintext_df.withColumn("leaked", F.lit(True)), ["column_name", "value"], "left"
    )
    return joined_df.select(
        column(run_col),
        "column_name",
        F.when(is_non_empty, F.col("count")).alias("cell_count"),
        F.when(F.col("leaked"), F.col("count")).alias("leaked_cells"),
    )


def _count_leaks_in_same_row(
    target_df: DataFrame,
    source_df: DataFrame,
    key_col: str,
    sensitive_cols: Sequence[str],
    run_col: str,
) -> DataFrame:
    source_values_df = select_key_and_string_values(
        source_df, key_col, sensitive_cols, _SOURCE_VALUE_COL
    )
    joined_df = skew_join(
        select_columns(target_df, [key_col, run_col, *sensitive_cols]),
        source_values_df,
        key_col,
    )
    leak_counts = [
        F.count_if(
            (column(name) != "") & (column(name) == F.col(_SOURCE_VALUE_COL)[index])
        ).alias(name)
        for index, name in enumerate(sensitive_cols)
    ]
    per_run_df = joined_df.groupBy(column(run_col)).agg(*leak_counts)
    return per_run_df.unpivot(column(run_col), None, "column_name", "own_row_cells")


def find_free_text_leaks(
    df: DataFrame, key_col: str, text_col: str, sensitive_cols: Sequence[str]
) -> DataFrame:
    """Find where a free-text column contains a sensitive value from the same row.

    Returns the key, ``column_name``, the 1-based ``first_position`` and the non-overlapping
    ``hit_count``. Values are trimmed, matching ignores ASCII case, and values shorter than three
    characters are skipped. No shuffle is required.
    """
    needles = [
        ascii_lower(F.trim(cell)).alias(name)
        for name, cell in zip(sensitive_cols, columns_as_strings(df, sensitive_cols))
    ]
    normalized_df = df.filter(column(text_col) != "").select(
        column(key_col), ascii_lower(column(text_col)).alias("haystack"), *needles
    )
    haystack = F.col("haystack")

    def find_match(name: str) -> Column:
        needle = column(name)
        matched_bytes = F.octet_length(haystack) - F.octet_length(
            F.replace(haystack, needle)
        )
        match_info = F.struct(
            F.lit(name).alias("column_name"),
            F.instr(haystack, needle).alias("first_position"),
            (matched_bytes / F.octet_length(needle)).cast("int").alias("hit_count"),
        )
        return F.when(
            (F.length(needle) >= MIN_VALUE_LENGTH) & haystack.contains(needle),
            match_info,
        )

    matches_df = normalized_df.select(
        column(key_col),
        F.explode(F.array(*map(find_match, sensitive_cols))).alias("hit"),
    )
    return matches_df.filter(F.col("hit").isNotNull()).select(column(key_col), "hit.*")
