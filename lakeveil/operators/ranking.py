"""Global row numbering and zipping of large tables without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column, quote_name
from lakeveil.operators.checkpoints import materialize

_ORIGIN = "__origin"
_SLICE = "__slice"
_POSITION = "__position"
_SHIFT = "__shift"


def assign_range_partitions(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-partition rows into roughly equal sizes and add the partition ID as ``output_col``.

    If ``num_partitions`` is omitted, Spark chooses it from the data size. The boundaries are
    sampled, so they hold for only one evaluation: materialize anything that depends on them.
    """
    # Break ties by input partition so that even a large group of equal rows can be split.
    tagged_df = df.withColumn(_ORIGIN, F.spark_partition_id())
    range_cols = [*map(column, order_by), F.col(_ORIGIN)]
    partitioned_df = tagged_df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *range_cols
    ).drop(_ORIGIN)
    return partitioned_df.withColumn(output_col, F.spark_partition_id())


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number as the first column, in ascending order with nulls first.

    Each range partition is sorted and numbered by its own task, then offset by the row count of
    the preceding partitions. Ties are numbered consecutively, in no particular order.
    """
    sorted_df = assign_range_partitions(df, order_by, _SLICE).sortWithinPartitions(
        *map(column, order_by)
    )
    indexed_df = materialize(
        sorted_df.withColumn(_POSITION, F.monotonically_increasing_id())
    )

    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        indexed_df.groupBy(_SLICE).agg(F.min(_POSITION), F.count("*")).collect()
    )
    first_row_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = pa.table(
        {
            _SLICE: pa.array(
                [partition_id for partition_id, _, _ in partition_stats], pa.int32()
            ),
            _SHIFT: pa.array(
                [
                    first - start
                    for (_, start, _), first in zip(partition_stats, first_row_numbers)
                ],
                pa.int64(),
            ),
        }
    )
    joined_df = indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), _SLICE
    )
    row_number = (F.col(_POSITION) + F.col(_SHIFT)).alias(output_col)
    return joined_df.select(row_number, *map(quote_name, df.columns))


def zip_by_rank(
    left_df: DataFrame,
    right_df: DataFrame,
    left_order: Sequence[str],
    right_order: Sequence[str],
    output_col: str = "row_no",
) -> DataFrame:
    """Join both sides on row number, each in its own order, padding the shorter one with nulls.

    The result is meaningful only if the two orderings correspond. Copy jobs never rely on it.
    """
    numbered_left_df = add_row_number(left_df, left_order, output_col)
    return numbered_left_df.join(
        add_row_number(right_df, right_order, output_col), output_col, "full"
    )
