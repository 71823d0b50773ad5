"""A merge-on-read table that supports upserts and exposes one current row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeveil.errors import LayoutError
from lakeveil.functions.names import quote_name
from lakeveil.operators.changes import get_latest_per_key
from lakeveil.operators.sizing import is_broadcastable
from lakeveil.sinks.versioned import TableVersion, VersionedTable


class KeyedTable:
    """Holds the latest row per key according to ``order_by``, regardless of merge order.

    A merge writes only a delta, so its cost scales with the changes rather than the table; reads
    apply the deltas to the base. Once the deltas exceed ``max_change_share`` of the base's size,
    or there are more than ``max_merges``, the next merge compacts them. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_change_share: float = 0.25,
        max_merges: int = 500,
    ):
        self.versions = VersionedTable(spark, path)
        self._keys = list(keys)
        self._order_by = list(order_by)
        self._max_change_share = max_change_share
        self._max_merges = max_merges

    def load(self, df: DataFrame) -> None:
        """Bulk load an empty table without a shuffle. Keys in ``df`` must be unique."""
        version = self.versions.current()
        if version.number:
            raise LayoutError(f"{self.versions.path} is already loaded.")
        self._write_base(version, df, {})

    def merge(self, changes_df: DataFrame, batch_no: int | None = None) -> None:
        """Atomically upsert a batch of changes. Keys in ``changes_df`` must be unique.

        If ``batch_no`` is given and isn't greater than the last merged one, the batch is skipped.
        """
        version = self.versions.current()
        if batch_no is not None and batch_no <= version.notes.get("batch_no", -1):
            return
        metadata = {} if batch_no is None else {"batch_no": batch_no}
        if not version.number:
            self._write_base(version, changes_df, metadata)
        elif self._is_due_for_folding(version):
            combined_df = self.versions.read(version.folders).unionByName(changes_df)
            self._write_base(version, self._latest(combined_df), metadata)
        else:
            self.versions.replace(version, [], changes_df, metadata)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = list(self.versions.current().folders)
        base_df = self.versions.read(folders[:1])
        if len(folders) < 2:
            return base_df
        changes_df = self.versions.read(folders[1:])
        changed_keys_df = changes_df.select(*map(quote_name, self._keys)).distinct()
        if not is_broadcastable(changed_keys_df):
            return self._latest(base_df.unionByName(changes_df))
        # The changed keys are small enough to broadcast, so unchanged base rows avoid a shuffle.
        affected_df = base_df.join(
            changed_keys_df, self._keys, "left_semi"
        ).unionByName(changes_df)
        unchanged_df = base_df.join(changed_keys_df, self._keys, "left_anti")
        return (
            self._latest(affected_df)
            .unionByName(unchanged_df)
            .select(*map(quote_name, base_df.columns))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._keys, self._order_by)

    def _write_base(self, version: TableVersion, df: DataFrame, metadata: dict) -> None:
        self.versions.replace(version, list(version.folders), df, metadata)

    def _is_due_for_folding(self, version: TableVersion) -> bool:
        base_size, *delta_sizes = (stats["bytes"] for stats in version.folders.values())
        return (
            len(delta_sizes) > self._max_merges
            or sum(delta_sizes) > self._max_change_share * base_size
        )
