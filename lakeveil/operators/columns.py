"""Column selection, renaming and flattening. None of these operators shuffles."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.errors import ColumnListError
from lakeveil.functions.fields import join_unquoted, split_unquoted
from lakeveil.functions.names import column, fold_name, quote_name
from lakeveil.functions.text import to_text

ColumnList = str | Sequence[str]


def parse_column_list(columns: ColumnList) -> list[str]:
    """Parse and validate a sequence or comma-separated string of column names.

    A string may end with one trailing comma.
    """
    if isinstance(columns, str):
        stripped = columns.strip(" ").removesuffix(",")
        columns = [name.strip(" ") for name in stripped.split(",")] if stripped else []
    if not columns:
        raise ColumnListError("The column list is empty.")
    if "" in columns:
        raise ColumnListError("The column list has an empty name.")
    if len({fold_name(name) for name in columns}) < len(columns):
        raise ColumnListError(f"The column list repeats a name: {', '.join(columns)}.")
    return list(columns)


def resolve_columns(available: Sequence[str], columns: ColumnList) -> list[str]:
    """Resolve each requested name to its spelling in ``available``, ignoring ASCII case.

    An unknown name raises, because skipping it would publish the intended column as plaintext.
    """
    resolved = []
    for name in parse_column_list(columns):
        matches = [
            actual for actual in available if fold_name(actual) == fold_name(name)
        ]
        if len(matches) != 1:
            problem = (
                "matches several columns"
                if matches
                else "is not a column of the source"
            )
            raise ColumnListError(f"{name!r} {problem}.")
        resolved.extend(matches)
    return resolved


def select_columns(df: DataFrame, columns: ColumnList) -> DataFrame:
    """Select the given columns in the requested order, keeping the schema's spelling."""
    return df.select(*map(quote_name, resolve_columns(df.columns, columns)))


def select_passthrough(df: DataFrame, sensitive_columns: ColumnList) -> DataFrame:
    """Select all non-sensitive columns, in schema order."""
    return df.drop(*resolve_columns(df.columns, sensitive_columns))


def sql_projection(df: DataFrame, columns: ColumnList, view_name: str) -> DataFrame:
    """Register the given columns as the temporary view ``view_name`` and query it."""
    select_columns(df, columns).createOrReplaceTempView(quote_name(view_name))
    return df.sparkSession.sql(f"SELECT * FROM {quote_name(view_name)}")


def fill_null_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with empty strings in the given string columns (all of them by default)."""
    return df.na.fill(
        "", subset=None if columns is None else [quote_name(c) for c in columns]
    )


def columns_as_strings(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return one expression per column that converts its values to strings."""
    schema = df.schema
    return [to_text(column(name), schema[name].dataType) for name in columns]


def select_key_and_string_values(
    df: DataFrame, key: str, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Select the key and an array of the columns as strings, to compare with an all-string copy."""
    key_string, *value_strings = columns_as_strings(df, [key, *columns])
    return df.select(key_string.alias(key), F.array(*value_strings).alias(output_col))


def replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place, matching their names exactly."""
    return df.select(
        *(
            replacements[name].alias(name) if name in replacements else quote_name(name)
            for name in df.columns
        )
    )


def stringify(df: DataFrame) -> DataFrame:
    """Losslessly convert every column to a string, for targets that only store strings."""
    non_string_cols = [name for name, type_name in df.dtypes if type_name != "string"]
    return replace_columns(
        df, dict(zip(non_string_cols, columns_as_strings(df, non_string_cols)))
    )


def to_ordinal_columns(df: DataFrame, columns: ColumnList) -> DataFrame:
    """Select the columns as strings named "0", "1", etc., matching the service's record keys."""
    selected_df = stringify(select_columns(df, columns))
    return selected_df.toDF(*map(str, range(len(selected_df.columns))))


def split_fields(
    df: DataFrame, line_col: str, positions: Mapping[str, int]
) -> DataFrame:
    """Replace a delimited line with ``field_count`` and the fields at the given positions.

    A position past the end of the line yields null.
    """
    split_df = df.withColumn(line_col, split_unquoted(column(line_col)))
    fields = [
        F.get(column(line_col), position).alias(name)
        for name, position in positions.items()
    ]
    return split_df.select(
        "*", F.size(column(line_col)).alias("field_count"), *fields
    ).drop(line_col)


def join_fields(df: DataFrame, columns: ColumnList, output_col: str) -> DataFrame:
    """Replace the columns with one unquoted delimited line, writing nulls as the word ``null``."""
    resolved = resolve_columns(df.columns, columns)
    line = join_unquoted(columns_as_strings(df, resolved), "null")
    passthrough_cols = [quote_name(name) for name in df.columns if name not in resolved]
    return df.select(*passthrough_cols, line.alias(output_col))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with ``id_columns``, ``column_name`` and a string ``value``."""
    value_cols = [
        expr.alias(name) for name, expr in zip(columns, columns_as_strings(df, columns))
    ]
    quoted_ids = [quote_name(name) for name in id_columns]
    return df.select(*quoted_ids, *value_cols).unpivot(
        quoted_ids, None, "column_name", "value"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (``cells``) per ``column_name`` and string ``value``, including nulls.

    Every column also gets a zero-count null row, so that it is reported even for an empty table.
    """
    unpivoted_df = unpivot_columns(df, columns)
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("cells")
    )
    names_df = df.sparkSession.createDataFrame(pa.table({"column_name": list(columns)}))
    return counts_df.unionByName(
        names_df.withColumn("cells", F.lit(0)), allowMissingColumns=True
    )
