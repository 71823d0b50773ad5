"""Maintain protected tables from a change data capture (CDC) log.

A change log has the table's key and columns, ``op`` (``D`` for a delete), ``changed_at`` and the
tiebreaker ``change_id``. Changes may arrive late, duplicated or out of order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.functions.names import column, quote_name
from lakeveil.operators.changes import get_latest_per_key, build_scd2_history
from lakeveil.operators.protect import Protector, protect_rows
from lakeveil.sinks.keyed import KeyedTable
from lakeveil.sinks.versioned import CleanupReport

_CHANGE_ORDER_COLS = ["changed_at", "change_id"]


def _is_delete() -> Column:
    return F.col("op") == "D"


class ProtectedMirror:
    """The current state of a table, with ``passthrough_cols`` as is and ``sensitive`` protected.

    A deleted key keeps a tombstone row, so that an older change can't reinsert it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        passthrough_cols: Sequence[str],
        sensitive: Sequence[str],
        protector: Protector,
    ):
        self._table = KeyedTable(spark, path, [key], _CHANGE_ORDER_COLS)
        self._key = key
        self._sensitive = sensitive
        self._protector = protector
        self._values = [*passthrough_cols, *sensitive]

    def load(self, df: DataFrame) -> None:
        """Initialize from a full extract. Any change, however old, supersedes these rows."""
        initial_df = df.select(
            column(self._key),
            F.lit(None).cast("long").alias("change_id"),
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(False).alias("is_deleted"),
            *map(quote_name, self._values),
        )
        self._table.load(protect_rows(initial_df, self._sensitive, self._protector))

    def merge(self, changes_df: DataFrame, batch_no: int | None = None) -> None:
        """Upsert changes atomically. Only the latest change per key is protected and stored."""
        self._table.merge(self._deciding(changes_df), batch_no)

    def declare(self, changes_df: DataFrame) -> None:
        """Validate the change schema and make the table readable before the first merge."""
        self._table.versions.declare(self._deciding(changes_df))

    def read_all(self) -> DataFrame:
        """Return the latest state of every key, including tombstones flagged by ``is_deleted``."""
        return self._table.read()

    def read(self) -> DataFrame:
        """Return the active rows with ``last_change_id``, which is null if they never changed."""
        active_df = self.read_all().filter(~F.col("is_deleted"))
        last_change_id = F.col("change_id").alias("last_change_id")
        return active_df.select(
            column(self._key), *map(quote_name, self._values), last_change_id
        )

    def vacuum(self) -> CleanupReport:
        """Delete superseded files once no reader uses them; see :meth:`VersionedTable.vacuum`."""
        return self._table.versions.vacuum()

    def _deciding(self, changes_df: DataFrame) -> DataFrame:
        value_exprs = [
            F.when(~_is_delete(), column(name)).alias(name) for name in self._values
        ]
        updates_df = changes_df.select(
            column(self._key),
            "change_id",
            "changed_at",
            _is_delete().alias("is_deleted"),
            *value_exprs,
        )
        latest_df = get_latest_per_key(updates_df, [self._key], _CHANGE_ORDER_COLS)
        return protect_rows(latest_df, self._sensitive, self._protector)


def build_protected_history(
    changes_df: DataFrame,
    key: str,
    passthrough_cols: Sequence[str],
    sensitive: Sequence[str],
    protector: Protector,
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per key and period of unchanged values.

    Values are protected before they are compared, so that no intermediate table contains
    plaintext. The protector must therefore be deterministic, as tokenization is.
    """
    tracked_cols = [*passthrough_cols, *sensitive]
    selected_df = changes_df.select(
        *_CHANGE_ORDER_COLS, column(key), "op", *map(quote_name, tracked_cols)
    )
    protected_df = protect_rows(selected_df, sensitive, protector)
    history_df = build_scd2_history(
        protected_df, key, _CHANGE_ORDER_COLS, tracked_cols, _is_delete()
    )
    valid_from = F.col("changed_at").alias("valid_from")
    return history_df.select(
        "change_id", column(key), valid_from, "valid_to", *map(quote_name, tracked_cols)
    )
