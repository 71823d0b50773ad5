"""Range partitioning of an integer key into roughly equal row counts, regardless of key gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.operators.sketches import approx_quantile_keys


def build_range_filters(key: str, upper_bounds: list[int]) -> list[Column]:
    """Build one predicate per range. Every row, even one with a null key, matches exactly one."""
    split_points = sorted(set(upper_bounds))[:-1]
    key_col = column(key)
    if not split_points:
        return [F.lit(True)]
    inner_filters = [
        (key_col > low) & (key_col <= high)
        for low, high in zip(split_points, split_points[1:])
    ]
    return [
        key_col.isNull() | (key_col <= split_points[0]),
        *inner_filters,
        key_col > split_points[-1],
    ]


def plan_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return ``range_no``, ``upper_id`` and the exact ``row_count`` of each range.

    The input rows are not shuffled.
    """
    upper_bounds = approx_quantile_keys(df, key, num_ranges)
    if not upper_bounds:
        return df.sparkSession.createDataFrame(
            [], "range_no int, upper_id long, row_count long"
        )
    cumulative_counts = F.array(
        F.lit(0), *(F.count_if(column(key) <= bound) for bound in upper_bounds)
    )
    ranges_df = df.agg(cumulative_counts.alias("running")).select(
        "running",
        F.posexplode(F.lit(upper_bounds).cast("array<long>")).alias(
            "before", "upper_id"
        ),
    )
    range_no = F.col("before") + 1
    row_count = F.get("running", range_no) - F.get("running", "before")
    return ranges_df.select(
        range_no.alias("range_no"), "upper_id", row_count.alias("row_count")
    )
