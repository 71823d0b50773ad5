"""Deterministic sampling for test data that preserves referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column, quote_name
from lakeveil.operators.skew import skew_join

_NUM_BUCKETS = 1_000_000


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """Return whether an integer key is sampled, based only on a hash of the key and the seed."""
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), key.cast("long")), F.lit(_NUM_BUCKETS)
    )
    return key.isNotNull() & (bucket < int(fraction * _NUM_BUCKETS))


def sample_related(
    parent_df: DataFrame,
    key: str,
    child_df: DataFrame,
    foreign_key: str,
    fraction: float,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the sampled parent rows and all child rows that reference them.

    Child rows are filtered with the same predicate at scan time, so only the sample reaches the
    semi join that removes orphans.
    """
    sampled_parents = parent_df.filter(is_sampled(column(key), fraction, seed))
    candidate_children = child_df.filter(
        is_sampled(column(foreign_key), fraction, seed)
    )
    parent_keys = sampled_parents.select(column(key).alias(foreign_key))
    sampled_children = skew_join(
        candidate_children, parent_keys, foreign_key, "left_semi"
    )
    return sampled_parents, sampled_children.select(*map(quote_name, child_df.columns))
