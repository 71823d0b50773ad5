"""Serialize DataFrames to request documents and parse logged documents back into DataFrames."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions import envelopes
from lakeveil.functions.names import column, fold_name, quote_name
from lakeveil.functions.text import ascii_lower
from lakeveil.operators.columns import ColumnList, resolve_columns, columns_as_strings
from lakeveil.operators.ranking import add_row_number
from lakeveil.service.client import build_request_document

_PARSED_COL = "__parsed"


def encode_records(
    df: DataFrame, sensitive_cols: ColumnList, key_col: str
) -> DataFrame:
    """Return each row's key, its count of non-null sensitive cells and their JSON record."""
    cells = columns_as_strings(df, resolve_columns(df.columns, sensitive_cols))
    cell_count = sum((cell.isNotNull().cast("int") for cell in cells), F.lit(0))
    record = envelopes.encode_record(cells)
    return df.select(
        column(key_col), cell_count.alias("cell_count"), record.alias("record_json")
    )


def build_envelopes(
    df: DataFrame,
    sensitive_cols: ColumnList,
    key_col: str,
    application_id: str,
    table_label: str,
    batch_size: int,
) -> DataFrame:
    """Build request bodies for consecutive batches of ``batch_size`` rows, ordered by ``key_col``.

    The key identifies the rows that a batch covers but is not included in its body.
    """
    column_names = resolve_columns(df.columns, sensitive_cols)
    numbered_df = add_row_number(
        encode_records(df, column_names, key_col), [key_col], "row_no"
    )
    batch_no = F.expr(f"(row_no - 1) div {int(batch_size)} + 1").alias("batch_no")
    records = F.sort_array(F.collect_list(F.struct("row_no", "record_json")))[
        "record_json"
    ]
    template = build_request_document(
        [fold_name(name) for name in column_names], [], application_id, table_label
    )
    prefix, suffix = json.dumps(template, separators=(",", ":")).split("[]", 1)
    body = F.concat(
        F.lit(f"{prefix}["), F.array_join(records, ","), F.lit(f"]{suffix}")
    )
    return numbered_df.groupBy(batch_no).agg(
        F.min(column(key_col)).alias("first_id"),
        F.max(column(key_col)).alias("last_id"),
        F.count("*").cast("int").alias("record_count"),
        F.sum("cell_count").cast("int").alias("cell_count"),
        body.alias("body"),
    )


def with_parsed_body(
    df: DataFrame, body_col: str = "body", output_col: str = "document"
) -> DataFrame:
    """Add a column with the parsed JSON body, or null if the body is malformed."""
    # A generator blocks predicate pushdown, which would otherwise reparse the body for each filter.
    parsed_df = df.withColumn(_PARSED_COL, envelopes.parse_body(column(body_col)))
    document = F.explode(F.array(envelopes.validate_envelope(F.col(_PARSED_COL))))
    return parsed_df.withColumn(output_col, document).drop(_PARSED_COL)


def find_malformed_bodies(messages_df: DataFrame, key_col: str) -> DataFrame:
    """Return the keys of messages whose ``body`` is malformed."""
    return (
        with_parsed_body(messages_df)
        .filter(F.col("document").isNull())
        .select(column(key_col))
    )


def _explode_records(
    messages_df: DataFrame, keep_cols: Sequence[str], *body_exprs: Column
) -> DataFrame:
    """Explode valid bodies into one row per ``record``, evaluating ``body_exprs`` once per body."""
    quoted_cols = [quote_name(name) for name in keep_cols]
    documents_df = with_parsed_body(messages_df).select(
        *quoted_cols, *body_exprs, "document.RECORDS"
    )
    exploded_records = F.posexplode("RECORDS").alias("record_no", "record")
    return documents_df.select("*", exploded_records).drop("RECORDS")


def parse_envelopes(messages_df: DataFrame, key_col: str) -> DataFrame:
    """Explode each valid body into one row per cell, named from that body's own column list."""
    records_df = _explode_records(
        messages_df, [key_col], F.col("document.COLUMNS.name").alias("names")
    )
    cells_df = records_df.select(
        "*", F.posexplode("names").alias("cell_no", "column_name")
    )
    value = envelopes.get_cell(F.col("record"), F.col("cell_no")).alias("cell_value")
    return cells_df.select(
        column(key_col), "record_no", "cell_no", "column_name", value
    )


def join_record_values(messages_df: DataFrame, key_col: str) -> DataFrame:
    """Concatenate each record's values into a comma-separated line, in numeric key order."""
    ordered_values = envelopes.get_ordered_values(F.col("record"))
    records_df = _explode_records(messages_df, [key_col]).withColumn(
        "cells", ordered_values
    )
    return records_df.select(
        column(key_col),
        "record_no",
        F.size("cells").alias("cell_count"),
        F.array_join("cells", ",", "null").alias("line_text"),
    )


def records_to_table(
    messages_df: DataFrame, keep_cols: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Return one row per record with the given string columns, resolved by name in each body."""
    body_columns = F.transform("document.COLUMNS.name", ascii_lower)
    positions = F.transform(
        F.lit([fold_name(name) for name in column_names]),
        lambda name: F.nullif(F.array_position(body_columns, name), F.lit(0)) - 1,
    )
    records_df = _explode_records(messages_df, keep_cols, positions.alias("positions"))
    cells = [
        envelopes.get_cell(F.col("record"), F.col("positions")[index]).alias(name)
        for index, name in enumerate(column_names)
    ]
    return records_df.select(*map(quote_name, keep_cols), "record_no", *cells)
