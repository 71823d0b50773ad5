"""Envelope encryption: data keys encrypt values and are wrapped by a cheaply rotated master key.

Each value of a *scope* column, such as a day or a customer, has one random AES-256 key. The keys
are only stored wrapped, in a separate table of any size. A small key table is unwrapped once and
broadcast, like the master key; a large one is joined first and unwrapped row by row, so that no
shuffle file contains a plaintext key.
"""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.errors import ColumnListError, SettingsError
from lakeveil.functions import ciphers
from lakeveil.functions.names import quote_name
from lakeveil.operators.checkpoints import ScratchTable
from lakeveil.operators.columns import (
    ColumnList,
    replace_columns,
    resolve_columns,
    columns_as_strings,
)
from lakeveil.operators.sizing import is_broadcastable
from lakeveil.operators.skew import skew_join
from lakeveil.plans.copy import (
    CopyReport,
    validate_copy,
    copy_rows,
    require_outside_target,
)
from lakeveil.plans.rotation import Keyring, rotate_key
from lakeveil.sinks.target import Target
from lakeveil.sinks.versioned import CleanupReport, VersionedTable

# The scope is wrapped in a struct to make joins null-safe, so rows with a null scope get a key too.
_KEY_TABLE_SCHEMA = "scope struct<value: string>, wrapped_key string, key_version int"
_SCOPE, _KEY = "__scope", "__data_key"


@dataclass(frozen=True)
class DataKeys:
    """A protector that stores one data key in ``table`` per value of plaintext column ``scope``.

    The latest version in ``masters`` wraps new keys. Scopes are matched by their string form, so
    the column may be typed in the source and a string in the target.
    """

    table: VersionedTable
    scope: str
    masters: Keyring

    def issue(self, df: DataFrame) -> None:
        """Generate and store a key for each scope that has none. Only the scope column is read."""
        snapshot = self.table.current()
        latest_master_version = max(self.masters.secrets)
        if (
            snapshot.number
            and not self._stored()
            .filter(F.col("key_version") > latest_master_version)
            .isEmpty()
        ):
            raise SettingsError(
                f"The master key has been changed since version {latest_master_version}."
            )
        scopes = df.select(self._scope_of(df).alias("scope")).distinct()
        missing_scopes = ScratchTable(scopes.join(self._stored(), "scope", "left_anti"))
        if not missing_scopes.rows.isEmpty():
            random_key = F.arrow_udf(
                _generate_random_keys, "binary"
            ).asNondeterministic()("scope")
            new_keys_df = missing_scopes.rows.withColumn(
                "wrapped_key", random_key.cast("string")
            )
            self.table.replace(
                snapshot,
                [],
                self.masters.encrypt(
                    new_keys_df, ["wrapped_key"], latest_master_version
                ),
            )
        missing_scopes.discard()

    def protect(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Encrypt ``columns``. The job fails if no key has been issued for a row's scope."""
        if set(resolve_columns(df.columns, [self.scope])) & set(columns):
            raise ColumnListError(
                f"{self.scope!r} can't be both encrypted and the keys' scope."
            )
        missing_key_error = F.raise_error(
            F.lit("No data key has been issued for a row's scope.")
        )
        return self._apply(
            ciphers.encrypt, df, columns, F.coalesce(F.col(_KEY), missing_key_error)
        )

    def reveal(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Decrypt ``columns``. A value becomes null if it is corrupt or its key is missing."""
        return self._apply(ciphers.decrypt, df, columns, F.col(_KEY))

    def with_wrapped_key(self, df: DataFrame) -> DataFrame:
        """Add each row's ``wrapped_key`` and the ``master_version`` that unwraps it."""
        keyed_df = self._joined(df, self._by_scope())
        key_exprs = {
            "wrapped_key": F.col(_KEY).wrapped_key,
            "master_version": F.col(_KEY).key_version,
        }
        return keyed_df.withColumns(key_exprs).drop(_KEY)

    def change_master(self, files_per_step: int = 10_000) -> CleanupReport:
        """Rewrap every data key with the latest master key. No data file is read or written.

        If interrupted, each key can still be unwrapped with its recorded version, and a second call
        finishes the rotation. Keep the old master key until the result is ``complete``: see
        :func:`rotate_key`.
        """
        if not self.table.current().number:
            return CleanupReport([])
        latest_master_version = max(self.masters.secrets)
        return rotate_key(
            self.table,
            ["wrapped_key"],
            self.masters,
            latest_master_version,
            files_per_step,
        )

    def destroy(self, df: DataFrame) -> CleanupReport:
        """Crypto-shred the scopes in ``df`` by deleting their data keys.

        Once the result is ``complete``, as for :meth:`change_master`, their values can't be
        recovered from any copy or backup of the data.
        """
        snapshot = self.table.current()
        scopes = df.select(self._scope_of(df).alias("scope"))
        if not snapshot.number:
            return CleanupReport([])
        keys_to_delete_df = self.table.read_with_file(snapshot).join(
            scopes.distinct(), "scope", "left_semi"
        )
        if files := self.table.files_of(keys_to_delete_df):
            retained_df = self.table.read(files).join(
                scopes.distinct(), "scope", "left_anti"
            )
            self.table.replace(snapshot, files, retained_df)
        return self.table.vacuum()

    def _apply(
        self,
        cipher_fn: Callable,
        df: DataFrame,
        columns: Sequence[str],
        data_key: Column,
    ) -> DataFrame:
        keys_df = self._by_scope()
        if is_broadcastable(self._stored()):
            keyed_df = self._joined(
                df, F.broadcast(self._unwrapped(keys_df)), DataFrame.join
            )
        else:
            keyed_df = self._unwrapped(self._joined(df, keys_df))
        cipher_keys = F.struct(data_key.alias("cipher_key"))
        string_exprs = zip(columns, columns_as_strings(df, columns))
        replacements = {
            name: cipher_fn(string_expr, cipher_keys)
            for name, string_expr in string_exprs
        }
        return replace_columns(keyed_df, replacements).drop(_KEY)

    def _joined(
        self, df: DataFrame, keys_df: DataFrame, join_fn: Callable = skew_join
    ) -> DataFrame:
        joined_df = join_fn(
            df.withColumn(_SCOPE, self._scope_of(df)), keys_df, _SCOPE, "left"
        )
        return joined_df.select(*map(quote_name, df.columns), _KEY)

    def _unwrapped(self, keyed_df: DataFrame) -> DataFrame:
        wrapped_df = keyed_df.select(
            F.struct("*").dropFields(_KEY).alias("row"), f"{_KEY}.*"
        )
        unwrapped_df = self.masters.decrypt(
            wrapped_df.na.fill(0, "key_version"), ["wrapped_key"]
        )
        return unwrapped_df.select(
            "row.*", F.col("wrapped_key").cast("binary").alias(_KEY)
        )

    def _by_scope(self) -> DataFrame:
        key_struct = F.struct("wrapped_key", "key_version").alias(_KEY)
        return self._stored().select(F.col("scope").alias(_SCOPE), key_struct)

    def _stored(self) -> DataFrame:
        if self.table.current().number:
            return self.table.read()
        return self.table.spark.createDataFrame([], _KEY_TABLE_SCHEMA).limit(0)

    def _scope_of(self, df: DataFrame) -> Column:
        (scope_str,) = columns_as_strings(df, resolve_columns(df.columns, [self.scope]))
        return F.struct(scope_str.alias("value"))


def copy_under_data_keys(
    df: DataFrame,
    sensitive_cols: ColumnList,
    data_keys: DataKeys,
    target: Target,
    run_id: str | None = None,
) -> CopyReport:
    """Append rows encrypted with per-scope data keys, persisting the keys before any data."""
    require_outside_target(df.sparkSession, target.path, data_keys.table.path)
    validate_copy(df, sensitive_cols, data_keys, target)
    data_keys.issue(df)
    return copy_rows(df, sensitive_cols, data_keys, target, run_id)


def _generate_random_keys(scopes: pa.Array) -> pa.Array:
    return pa.array([secrets.token_bytes(32) for _ in range(len(scopes))], pa.binary())
