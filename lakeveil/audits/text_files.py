"""Validate incoming export files before they are copied."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions import fields
from lakeveil.functions.names import fold_name

# Sentinel widths for lines whose fields can't be counted.
_EMPTY, _BAD_QUOTING = 0, -1


def validate_files(lines_df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return one summary row per file, given rows of ``file_id``, ``line_no`` and ``line_text``.

    Reports the header's width (field count), the ``required_cols`` it is missing, and how many data
    lines are empty, badly quoted, of the wrong width or valid. ``repeated_lines`` counts non-empty
    duplicates of an earlier line. Lines are aggregated by text, then by width, then by file, so no
    join is needed and a large file is distributed across all tasks.
    """
    distinct_lines_df = lines_df.groupBy("file_id", "line_text").agg(
        F.count("*").alias("lines"), F.min("line_no").alias("line_no")
    )
    text = F.col("line_text")
    field_count = F.coalesce(
        F.array_size(fields.split_quoted(text)), F.lit(_BAD_QUOTING)
    )
    width = F.when(text == "", _EMPTY).otherwise(field_count)
    per_width_df = distinct_lines_df.groupBy("file_id", width.alias("width")).agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(text != "", F.col("lines") - 1).otherwise(0)).alias("repeats"),
        F.min(F.struct("line_no", "line_text")).alias("first"),
    )
    header_names = fields.parse_header(F.col("first.line_text")).alias("names")
    per_file_df = per_width_df.groupBy("file_id").agg(
        F.min_by(F.struct("width", header_names), "first.line_no").alias("header"),
        F.map_from_entries(F.collect_list(F.struct("width", "lines"))).alias(
            "lines_by_width"
        ),
        (F.sum("lines") - 1).alias("data_lines"),
        F.sum("repeats").alias("repeated_lines"),
    )

    def count_data_lines(width: Column) -> Column:
        count_with_header = F.coalesce(
            F.try_element_at("lines_by_width", width), F.lit(0)
        )
        return count_with_header - (F.col("header.width") == width).cast("long")

    header_width = F.size("header.names")
    empty_count = count_data_lines(F.lit(_EMPTY))
    bad_quote_count = count_data_lines(F.lit(_BAD_QUOTING))
    valid_count = count_data_lines(header_width)
    missing_cols = F.array_except(
        F.lit([fold_name(name) for name in required_cols]), "header.names"
    )
    return per_file_df.select(
        "file_id",
        header_width.alias("header_fields"),
        F.array_join(missing_cols, ",").alias("missing_columns"),
        empty_count.alias("empty_lines"),
        bad_quote_count.alias("bad_quote_lines"),
        (F.col("data_lines") - empty_count - bad_quote_count - valid_count).alias(
            "wrong_width_lines"
        ),
        valid_count.alias("good_lines"),
        "repeated_lines",
    )
