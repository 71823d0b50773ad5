"""Deduplicate and cache values so that the service does not receive them repeatedly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeveil.functions.names import column, fold_name, quote_name
from lakeveil.functions.secret import Secret
from lakeveil.operators.checkpoints import materialize
from lakeveil.operators.columns import columns_as_strings
from lakeveil.operators.protect import Protector, with_fingerprint
from lakeveil.operators.skew import skew_join
from lakeveil.sinks.formats import Parquet
from lakeveil.sinks.target import Target

_LOOKUP, _ANSWER = "__lookup", "__answer"


@dataclass(frozen=True)
class AnswerMemory:
    """Persistent cache of protected values under ``path``, with one directory per column.

    Entries are keyed by a fingerprint of the value, so the cache holds no plaintext. Use one cache
    and one ``secret`` per application and table label, and only one writer at a time.
    """

    path: str
    secret: Secret

    def folder(self, column_name: str) -> Target:
        """Return the target that stores a column's cached values."""
        return Target(f"{self.path}/{fold_name(column_name)}", file_format=Parquet())


@dataclass(frozen=True)
class DistinctValueProtector:
    """Sends each distinct value of a column to ``inner`` once and joins the results back.

    This trades one shuffle per column for fewer calls, which pays off when values repeat and the
    service is the bottleneck. Results are materialized before use, so neither a lost executor nor a
    second action repeats the calls. With a ``memory`` cache, later runs reuse the results too;
    without one, the lookup keys are derived from an ephemeral secret.
    """

    inner: Protector
    memory: AnswerMemory | None = None

    def protect(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the values in ``columns`` with protected values, which are fetched eagerly."""
        secret = self.memory.secret if self.memory else Secret.random()

        def with_lookup_key(source_df: DataFrame, name: str) -> DataFrame:
            return with_fingerprint(
                source_df, *columns_as_strings(source_df, [name]), secret, _LOOKUP
            )

        protected_df = df
        for name in columns:
            distinct_df = (
                df.select(column(name)).filter(column(name).isNotNull()).distinct()
            )
            lookup_df = self._answers(with_lookup_key(distinct_df, name), name)
            keyed_df = with_lookup_key(protected_df, name).drop(name)
            joined_df = skew_join(
                keyed_df, lookup_df, _LOOKUP, "left", like=with_lookup_key(df, name)
            )
            protected_df = joined_df.drop(_LOOKUP).withColumnRenamed(_ANSWER, name)
        return protected_df.select(*map(quote_name, df.columns))

    def _answers(self, values_df: DataFrame, column_name: str) -> DataFrame:
        """Return a materialized lookup table covering at least the values in ``values_df``."""
        if self.memory is None:
            return materialize(self._ask(values_df, column_name))
        spark = values_df.sparkSession
        cache = self.memory.folder(column_name)
        if cache.exists(spark):
            values_df = values_df.join(
                cache.read(spark).select(_LOOKUP), _LOOKUP, "left_anti"
            )
        cache.append(self._ask(values_df, column_name))
        return cache.read(spark)

    def _ask(self, values_df: DataFrame, column_name: str) -> DataFrame:
        return self.inner.protect(values_df, [column_name]).select(
            _LOOKUP, column(column_name).alias(_ANSWER)
        )
