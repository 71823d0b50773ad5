"""Salted joins that stay balanced when one key holds a large share of the rows.

Adaptive query execution splits a skewed join only in some plan shapes, never for a full outer
join, and not when one side comes directly from an aggregation. These joins detect hot keys in a
sample, salt their rows across several tasks and replicate the other side's matching rows for each
salt. Other keys are joined as usual, and the sample affects only the balance, never the result.

Each join takes one key column. Pack a composite key into a struct; its null fields then match each
other. Salts are derived from row content, so rows must be deterministic across task retries: join
before encrypting, or materialize the encrypted rows first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.operators.sizing import get_shuffle_partitions, is_broadcastable

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 5
# A key is hot when it holds more than 1 / _SHARES_PER_TASK of an average task's rows.
_SHARES_PER_TASK = 4

_HOT_KEY = "__hot"
_WAYS = "__ways"
_SALT = "__salt"
_OTHER_SALT = "__salt2"
_PRESENT = "__present"


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the keys that would overload a task and their salt counts, or None if there are none.

    Each hot key holds more than 1 / ``num_shares`` of the sample, so there are fewer than
    ``num_shares`` of them regardless of table size, and the result is safe to broadcast.
    """
    spark = df.sparkSession
    num_shares = _SHARES_PER_TASK * get_shuffle_partitions(spark)
    sample_df = df.select(column(key).alias(_HOT_KEY)).sample(_SAMPLE_FRACTION, seed=1)
    counts_df = sample_df.groupBy(_HOT_KEY).count()
    num_salts = F.ceil(
        F.col("count") * num_shares / counts_df.agg(F.sum("count")).scalar()
    ).cast("int")
    frequent_df = counts_df.filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    hot_keys_df = frequent_df.select(_HOT_KEY, num_salts.alias(_WAYS)).filter(
        F.col(_WAYS) > 1
    )
    # Collect to the driver so that both sides of a join see the same hot keys.
    collected = hot_keys_df.toArrow()
    return (
        spark.createDataFrame(collected, hot_keys_df.schema)
        if collected.num_rows
        else None
    )


def skew_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``many.join(one, key, how)``, salting hot keys in ``many``; ``one`` must have none.

    ``how`` is inner, left, left_semi, left_anti or full. Hot keys are sampled from ``many``, or
    from ``like`` if given, which should have the same keys and be cheaper to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "full"):
        raise ValueError(f"Unsupported join type: {how}")
    needs_shuffle = how == "full" or not is_broadcastable(one)
    hot_keys_df = (
        find_hot_keys(many if like is None else like, key) if needs_shuffle else None
    )
    if hot_keys_df is None:
        return many.join(one, key, how)
    salted_df = _add_salt(many, key, hot_keys_df, _SALT)
    replicated_df = _replicate_per_salt(one, key, hot_keys_df, _SALT)
    if how != "full":
        return salted_df.join(replicated_df.drop(_WAYS), [key, _SALT], how).drop(_SALT)
    joined_df = salted_df.withColumn(_PRESENT, F.lit(True)).join(
        replicated_df, [key, _SALT], how
    )
    # A hot key always has matches in `many`, so drop replicas whose salt happened to match nothing.
    keep_row = F.col(_PRESENT).isNotNull() | F.col(_WAYS).isNull()
    return joined_df.filter(keep_row).drop(_SALT, _PRESENT, _WAYS)


def two_sided_skew_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either or both sides."""
    join_keys = [key]
    left_hot_df = find_hot_keys(left_df, key)
    right_hot_df = find_hot_keys(right_df, key)
    if left_hot_df is not None:
        left_df = _add_salt(left_df, key, left_hot_df, _SALT)
        right_df = _replicate_per_salt(right_df, key, left_hot_df, _SALT)
        join_keys.append(_SALT)
    if right_hot_df is not None:
        right_df = _add_salt(right_df.drop(_WAYS), key, right_hot_df, _OTHER_SALT)
        left_df = _replicate_per_salt(left_df, key, right_hot_df, _OTHER_SALT)
        join_keys.append(_OTHER_SALT)
    return (
        left_df.drop(_WAYS).join(right_df.drop(_WAYS), join_keys).drop(*join_keys[1:])
    )


def repartition_with_salt(df: DataFrame, key: str, salt_by: Sequence[str]) -> DataFrame:
    """Repartition by key to write few files per key, salting hot keys across several tasks.

    Only the ``salt_by`` columns need to be deterministic across task retries.
    """
    hot_keys_df = find_hot_keys(df, key)
    if hot_keys_df is None:
        return df.hint("rebalance", column(key))
    salted_df = _add_salt(df, key, hot_keys_df, _SALT, salt_by)
    return salted_df.hint("rebalance", column(key), F.col(_SALT)).drop(_SALT)


def split_hot_rows(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split into rows with non-hot keys and rows with hot keys (None if no key is hot)."""
    hot_keys_df = find_hot_keys(df, key)
    if hot_keys_df is None:
        return df, None
    is_hot = column(key).eqNullSafe(F.col(_HOT_KEY))
    hot_keys_df = F.broadcast(hot_keys_df)
    return df.join(hot_keys_df, is_hot, "left_anti"), df.join(
        hot_keys_df, is_hot, "left_semi"
    )


def _add_salt(
    df: DataFrame,
    key: str,
    hot_keys_df: DataFrame,
    salt_col: str,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each row of a hot key one of that key's salts, and every other row salt 0.

    The salt depends on the row and its input partition but not on row order, so it is stable
    across task retries, and identical rows from different partitions are still spread out.
    """
    if salt_by is None:
        salt_by = [name for name, type_name in df.dtypes if "map<" not in type_name]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *map(column, salt_by)), F.col(_WAYS)
    ).cast("int")
    tagged_df = df.join(
        F.broadcast(hot_keys_df), column(key).eqNullSafe(F.col(_HOT_KEY)), "left"
    )
    salted_df = tagged_df.withColumn(
        salt_col, F.when(F.col(_WAYS).isNull(), 0).otherwise(salt)
    )
    return salted_df.drop(_HOT_KEY, _WAYS)


def _replicate_per_salt(
    df: DataFrame, key: str, hot_keys_df: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row of a hot key once per salt, and assign every other row salt 0."""
    tagged_df = df.join(
        F.broadcast(hot_keys_df), column(key) == F.col(_HOT_KEY), "left"
    ).drop(_HOT_KEY)
    salts = F.sequence(F.lit(0), F.coalesce(F.col(_WAYS), F.lit(1)) - 1)
    return tagged_df.withColumn(salt_col, F.explode(salts))
