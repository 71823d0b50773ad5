"""Measure how exposed deterministic tokens are to frequency analysis.

A token has the same frequency as its value, so values are counted first and only the distinct
values, or the few that are reported, are tokenized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.functions import ciphers
from lakeveil.functions.secret import Secret
from lakeveil.operators.columns import value_counts
from lakeveil.operators.protect import with_keyed_columns
from lakeveil.operators.sketches import find_frequent_values


def measure_frequency_exposure(
    df: DataFrame, columns: Sequence[str], secret: Secret
) -> DataFrame:
    """Return total, distinct and singleton token counts, top token and entropy (bits) per column.

    Low cardinality or a large top share means that the column should be encrypted instead.
    """
    token_counts_df = _tokenize_values(value_counts(df, columns), secret)
    frequency = F.when(F.col("token").isNotNull(), F.col("cells"))
    totals_df = token_counts_df.groupBy("column_name").agg(
        F.coalesce(F.sum(frequency), F.lit(0)).alias("cell_count"),
        F.count(frequency).alias("distinct_tokens"),
        F.count_if(frequency == 1).alias("single_tokens"),
        F.min(
            F.when(frequency.isNotNull(), F.struct(-frequency, "token", "cells"))
        ).alias("top"),
        F.sum(frequency * F.log2(frequency)).alias("weighted_bits"),
    )
    entropy = F.log2("cell_count") - F.try_divide("weighted_bits", "cell_count")
    return totals_df.select(
        "column_name",
        "cell_count",
        "distinct_tokens",
        "single_tokens",
        F.col("top.token").alias("top_token"),
        F.try_divide("top.cells", "cell_count").alias("top_share"),
        F.when(F.col("distinct_tokens") == 1, 0.0)
        .otherwise(entropy)
        .alias("entropy_bits"),
    )


def find_frequent_tokens(
    df: DataFrame,
    columns: Sequence[str],
    secret: Secret,
    min_share: float,
    error: float,
) -> DataFrame:
    """Return tokens and estimated counts for the values found by :func:`find_frequent_values`."""
    frequent_df = find_frequent_values(df, columns, min_share, error)
    return _tokenize_values(frequent_df, secret).select(
        "column_name", "token", "count_estimate", "cell_count"
    )


def _tokenize_values(values_df: DataFrame, secret: Secret) -> DataFrame:
    tokenized_df = with_keyed_columns(
        values_df, secret, lambda keys: {"token": ciphers.token(F.col("value"), keys)}
    )
    return tokenized_df.drop("value")
