"""Reduce a change log to the latest row per key or to an SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeveil.functions.names import column, quote_name
from lakeveil.operators.checkpoints import materialize
from lakeveil.operators.ranking import assign_range_partitions
from lakeveil.operators.sizing import get_shuffle_partitions
from lakeveil.operators.skew import split_hot_rows

# Range slices are hash-partitioned across tasks, so an even load needs several slices per task.
_SLICES_PER_TASK = 4

_ROW = "__row"
_STATE = "__state"
_SLICE = "__slice"
_RANK = "__rank"
_REPEATS = "__repeats"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregation instead of a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    payload = F.struct(*(column(name) for name in df.columns if name not in keys))
    latest = F.max_by(payload, F.struct(*map(column, order_by))).alias(_ROW)
    latest_df = df.groupBy(*map(column, keys)).agg(latest).select("*", f"{_ROW}.*")
    return latest_df.select(*map(quote_name, df.columns))


def build_scd2_history(
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    is_deleted: Column,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version and its end time in ``valid_to``.

    The first ``order_by`` column must be the change time. A version starts when the tracked values
    differ from the previous change, or after a delete. It ends at the next version or delete, and
    is current if ``valid_to`` is null. Duplicate changes are ignored.
    """
    state = F.when(~is_deleted, F.struct(*map(column, tracked_cols)))
    regular_df, hot_df = split_hot_rows(changes_df.withColumn(_STATE, state), key)
    periods_df = _compute_validity_periods(regular_df, [key], order_by)
    if hot_df is not None:
        periods_df = periods_df.unionByName(
            _compute_hot_key_periods(hot_df, key, order_by)
        )
    return periods_df.filter(F.col(_STATE).isNotNull()).drop(_STATE, _RANK)


def _compute_validity_periods(
    changes_df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate consecutive equal states per partition, then add ``valid_to`` and a row number."""
    window = Window.partitionBy(*map(column, partition_by)).orderBy(
        *map(column, order_by)
    )
    is_unchanged = _is_same_as_previous(window)
    deduped_df = (
        changes_df.withColumn(_REPEATS, is_unchanged)
        .filter(~F.col(_REPEATS))
        .drop(_REPEATS)
    )
    return deduped_df.withColumns(
        {
            "valid_to": F.lead(column(order_by[0])).over(window),
            _RANK: F.row_number().over(window),
        }
    )


def _compute_hot_key_periods(
    changes_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Compute validity periods per range slice, then merge those that span slice boundaries.

    Merging needs only each slice's first two periods and its last, so a key's window stays small.
    """
    n_slices = _SLICES_PER_TASK * get_shuffle_partitions(changes_df.sparkSession)
    sliced_df = assign_range_partitions(changes_df, [key, *order_by], _SLICE, n_slices)
    periods_df = materialize(
        _compute_validity_periods(sliced_df, [key, _SLICE], order_by)
    )
    is_boundary = (F.col(_RANK) <= 2) | F.col("valid_to").isNull()

    window = Window.partitionBy(column(key)).orderBy(_SLICE, _RANK)
    is_continuation = (F.col(_RANK) == 1) & _is_same_as_previous(window)
    boundary_df = (
        periods_df.filter(is_boundary)
        .withColumn(_REPEATS, is_continuation)
        .filter(~F.col(_REPEATS))
    )
    next_start = F.lead(column(order_by[0])).over(window)
    merged_df = boundary_df.withColumn(
        "valid_to", F.coalesce("valid_to", next_start)
    ).drop(_REPEATS)
    return periods_df.filter(~is_boundary).unionByName(merged_df).drop(_SLICE)


def _is_same_as_previous(window: WindowSpec) -> Column:
    same_state = F.col(_STATE).eqNullSafe(F.lag(_STATE).over(window))
    return (F.row_number().over(window) > 1) & same_state
