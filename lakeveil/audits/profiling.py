"""Profile a source before copying it."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.operators.columns import unpivot_columns

# Unanchored regexes that detect each kind of PII.
SENSITIVE_PATTERNS = {
    "email": "[A-Za-z0-9]@[A-Za-z0-9-]+[.][A-Za-z]",
    "phone": "[+][0-9]{1,3}[ -][0-9]{3}[ -][0-9]{4}",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "ipv4": "([0-9]{1,3}[.]){3}[0-9]",
}

_DIGEST_LENGTH = 64


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column as strings: null, empty, exact distinct and unsafe counts, max length.

    A cell is unsafe for a plain delimited target if it contains a comma, a quote or a line break.
    """
    value, frequency = F.col("value"), F.col("count")
    # Group long strings by their digest to avoid shuffling the full values.
    grouping_key = F.when(
        F.octet_length(value) >= _DIGEST_LENGTH, F.sha2(value, 256)
    ).otherwise(value)
    value_counts_df = (
        unpivot_columns(df, columns)
        .groupBy(
            "column_name",
            grouping_key.alias("identity"),
            F.length(value).alias("length"),
            value.rlike('[,"\r\n]').alias("unsafe"),
        )
        .count()
    )
    column_names_df = df.sparkSession.createDataFrame(
        pa.table({"column_name": list(columns)})
    )

    def count_cells_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, frequency)), F.lit(0))

    return (
        value_counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum(frequency), F.lit(0)).alias("row_count"),
            count_cells_where(F.col("identity").isNull()).alias("null_count"),
            count_cells_where(F.col("length") == 0).alias("empty_count"),
            F.count("identity").alias("distinct_count"),
            F.max("length").alias("max_length"),
            count_cells_where(F.col("unsafe")).alias("unsafe_count"),
        )
    )


def count_pattern_matches(
    df: DataFrame, patterns: Mapping[str, str] = SENSITIVE_PATTERNS
) -> DataFrame:
    """Count the non-empty cells that match each pattern, per string column.

    Runs in a single scan and keeps only counters.
    """
    string_cols = [name for name, type_name in df.dtypes if type_name == "string"]

    def build_counters(name: str) -> Column:
        match_counts = [
            F.count_if(column(name).rlike(pattern)) for pattern in patterns.values()
        ]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(column(name) != "").alias("cell_count"),
            F.map_from_arrays(F.lit(list(patterns)), F.array(*match_counts)).alias(
                "matches"
            ),
        )

    totals_df = df.agg(F.array(*map(build_counters, string_cols)).alias("counters"))
    per_column_df = totals_df.select(F.inline("counters"))
    exploded_matches = F.explode("matches").alias("kind", "match_count")
    return per_column_df.select("column_name", "cell_count", exploded_matches).select(
        "column_name",
        "kind",
        "cell_count",
        "match_count",
        F.try_divide("match_count", "cell_count").alias("match_share"),
    )
