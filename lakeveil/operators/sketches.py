"""Approximate aggregations that scan the data once and shuffle only sketches."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.operators.columns import unpivot_columns

# Pre-merge sketches in this many groups, so that no task receives one from every input partition.
_NUM_MERGE_GROUPS = 64
_MERGE_GROUP_COL = "__merge_group"

# A KLL sketch of this size has a rank error of about 0.05% of the row count.
_QUANTILE_SKETCH_SIZE = 4096
# A HyperLogLog sketch of 2^15 registers has a standard error of about 0.6%.
_DISTINCT_SKETCH_LOG_SIZE = 15
# A frequent-items sketch has an error of at most 3.5 / (items tracked) of the total count.
_TRACKED_ITEMS_FACTOR = 8


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(_MERGE_GROUP_COL, F.spark_partition_id() % _NUM_MERGE_GROUPS)


def approx_quantile_keys(df: DataFrame, key: str, num_quantiles: int) -> list[int]:
    """Return the integer keys at approximate quantiles 1/``num_quantiles`` through 1.

    Every returned key exists in the data and the last is the maximum; the list is empty if there
    are no non-null keys. ``percentile_approx`` would cast the keys to double, which loses
    precision for large values.
    """
    keys_df = _with_merge_group(
        df.select(column(key).cast("long").alias("key")).dropna()
    )
    partial_df = keys_df.groupBy(_MERGE_GROUP_COL).agg(
        F.kll_sketch_agg_bigint("key", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.max("key").alias("greatest"),
    )
    merged_df = partial_df.agg(
        F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.max("greatest").alias("greatest"),
    )
    ranks = F.lit([i / num_quantiles for i in range(1, num_quantiles + 1)])
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", ranks)
    row = (
        merged_df.filter(F.col("greatest").isNotNull())
        .select(quantiles, "greatest")
        .first()
    )
    return [] if row is None else [*row[0][:-1], row[1]]


def estimate_distinct(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each column's non-null count and approximate distinct count per period.

    ``period_col`` is a string column. Overall totals are reported under the period ``all``.
    """
    # Values are hashed first because the sketch would skip empty strings.
    hashed = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    sketch = F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_LOG_SIZE)
    sketches_df = (
        _with_merge_group(unpivot_columns(df, columns, [period_col]))
        .groupBy(column(period_col), "column_name", _MERGE_GROUP_COL)
        .agg(F.count("value").alias("cells"), sketch.alias("sketch"))
        .withColumn(period_col, F.explode(F.array(column(period_col), F.lit("all"))))
    )
    overall_rows = pa.table(
        {period_col: ["all"] * len(columns), "column_name": list(columns)}
    )
    cell_count = F.coalesce(F.sum("cells"), F.lit(0))
    estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)), cell_count
    )
    return (
        sketches_df.unionByName(
            df.sparkSession.createDataFrame(overall_rows), allowMissingColumns=True
        )
        .groupBy(column(period_col), "column_name")
        .agg(cell_count.alias("cell_count"), estimate.alias("distinct_estimate"))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, error: float
) -> DataFrame:
    """Find each ``value`` that makes up at least ``min_share`` of its column's non-null values.

    ``cell_count`` is the column's non-null count. ``count_estimate`` is off by less than
    ``error * cell_count``, and values with a share below ``min_share - error`` are not returned.
    """
    max_tracked = math.ceil(_TRACKED_ITEMS_FACTOR / error)
    top_k = math.ceil(1 / (min_share - error))
    values_df = _with_merge_group(unpivot_columns(df, columns).dropna(subset=["value"]))
    partial_df = values_df.groupBy("column_name", _MERGE_GROUP_COL).agg(
        F.count("*").alias("cells"),
        F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("cells").alias("cell_count"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_values = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    candidates_df = merged_df.select(
        "column_name", top_values.alias("value", "count_estimate"), "cell_count"
    )
    return candidates_df.filter(
        F.col("count_estimate") >= F.col("cell_count") * (min_share - error / 2)
    )
