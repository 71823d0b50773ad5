"""Measure k-anonymity and l-diversity, and generalize quasi-identifiers to reach k-anonymity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.operators.checkpoints import materialize
from lakeveil.operators.skew import skew_join

_GROUP_COL = "__group"


def compute_anonymity_groups(
    df: DataFrame,
    key: str,
    quasi_identifiers: Sequence[str],
    sensitive_col: str,
    min_size: int,
) -> DataFrame:
    """Return stats for each row's ``quasi_identifiers`` group, treating null as its own value.

    The result has ``group_size``, ``protected_values`` (the number of distinct sensitive values; at
    1 the group discloses the value) and ``at_risk``, true if the group is smaller than ``min_size``.
    """
    keyed_df = df.select(
        column(key),
        F.struct(*map(column, quasi_identifiers)).alias(_GROUP_COL),
        column(sensitive_col),
    )
    group_stats_df = (
        keyed_df.groupBy(_GROUP_COL, column(sensitive_col))
        .count()
        .groupBy(_GROUP_COL)
        .agg(
            F.sum("count").alias("group_size"),
            F.count(column(sensitive_col)).alias("protected_values"),
        )
    )
    at_risk = (F.col("group_size") < min_size).alias("at_risk")
    joined_df = skew_join(keyed_df.drop(sensitive_col), group_stats_df, _GROUP_COL)
    return joined_df.select(column(key), "group_size", "protected_values", at_risk)


def generalize_codes(
    df: DataFrame,
    key: str,
    attribute_col: str,
    code_col: str,
    max_length: int,
    min_size: int,
) -> DataFrame:
    """Truncate a code, such as a postcode, until each released group has at least ``min_size`` rows.

    For each prefix length from ``max_length`` down to 0, unreleased rows are grouped by
    ``attribute_col`` and code prefix, and groups that are large enough are released. Returns each
    row's attribute, ``prefix`` and ``kept_length``, or nulls and ``suppressed`` if never released.
    """
    truncated_code = F.substring(F.coalesce(column(code_col), F.lit("")), 1, max_length)
    group_key = F.struct(
        column(attribute_col).alias("attribute"), truncated_code.alias("code")
    ).alias(_GROUP_COL)
    keyed_df = df.select(column(key), group_key)
    attribute_value = F.col(_GROUP_COL)["attribute"]
    full_prefix = F.col(_GROUP_COL)["code"]

    # Iterate over the counts of undersized groups rather than raw rows. Window partitions stay
    # bounded: each has fewer than ``min_size`` rows per character that can follow its prefix.
    small_groups_df = (
        keyed_df.groupBy(_GROUP_COL).count().filter(F.col("count") < min_size)
    )
    small_groups_df = small_groups_df.withColumn("released_at", F.lit(None).cast("int"))
    is_pending = F.col("released_at").isNull()
    for length in range(max_length - 1, -1, -1):
        prefix = F.when(is_pending, F.substring(full_prefix, 1, length)).otherwise(
            full_prefix
        )
        group_size = F.sum("count").over(
            Window.partitionBy(is_pending, attribute_value, prefix)
        )
        released_at = F.coalesce("released_at", F.when(group_size >= min_size, length))
        small_groups_df = small_groups_df.withColumn("released_at", released_at)

    joined_df = skew_join(keyed_df, materialize(small_groups_df), _GROUP_COL, "left")
    kept_length = F.when(F.col("count").isNull(), max_length).otherwise(
        F.col("released_at")
    )
    return joined_df.select(
        column(key),
        F.when(kept_length.isNotNull(), attribute_value).alias(attribute_col),
        F.substring(full_prefix, 1, kept_length).alias("prefix"),
        kept_length.alias("kept_length"),
        kept_length.isNull().alias("suppressed"),
    )
