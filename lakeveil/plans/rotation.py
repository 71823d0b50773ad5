"""Incremental key rotation for an encrypted table, without persisting plaintext."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.errors import SettingsError
from lakeveil.functions import ciphers
from lakeveil.functions.names import column
from lakeveil.functions.secret import Secret
from lakeveil.operators.columns import replace_columns
from lakeveil.operators.protect import Encryptor
from lakeveil.sinks.versioned import CleanupReport, VersionedTable

_VERSION, _KEYS = "key_version", "__row_keys"


@dataclass(frozen=True)
class Keyring:
    """Secrets indexed by key version, for rows that store their version in ``key_version``."""

    secrets: Mapping[int, Secret]

    def encrypt(self, df: DataFrame, columns: Sequence[str], version: int) -> DataFrame:
        """Encrypt columns with the given key version and record it in ``key_version``."""
        encrypted_df = Encryptor(self.secrets[version]).protect(df, columns)
        return encrypted_df.withColumn(_VERSION, F.lit(version))

    def decrypt(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Decrypt each row with its own key version. An undecryptable value fails the job."""
        spark = df.sparkSession
        key_cases = [
            F.when(F.col(_VERSION) == v, key.keys(spark))
            for v, key in self.secrets.items()
        ]
        keyed_df = df.withColumn(_KEYS, F.coalesce(*key_cases))

        def decrypt_column(name: str) -> Column:
            error = F.raise_error(
                F.lit(f"A cell of {name} is damaged, or its key is missing.")
            )
            plaintext = F.coalesce(ciphers.decrypt(column(name), F.col(_KEYS)), error)
            return F.when(column(name).isNotNull(), plaintext)

        return replace_columns(
            keyed_df, {name: decrypt_column(name) for name in columns}
        ).drop(_KEYS)


def iter_rotation_steps(
    table: VersionedTable,
    columns: Sequence[str],
    keyring: Keyring,
    version: int,
    files_per_step: int,
) -> Iterator[int]:
    """Re-encrypt files containing other key versions, yielding the number of files remaining.

    Each step replaces a batch of files in a single commit, so every row stays readable with the
    keyring throughout. A later run resumes from the key versions stored in the rows.
    """
    if version not in keyring.secrets:
        raise SettingsError(f"The keyring has no version {version}.")
    snapshot = table.current()
    stale_files = table.files_of(
        table.read_with_file(snapshot).filter(F.col(_VERSION) != version)
    )
    while stale_files:
        batch = stale_files[:files_per_step]
        stale_files = stale_files[files_per_step:]
        rotated_df = keyring.encrypt(
            keyring.decrypt(table.read(batch), columns), columns, version
        )
        snapshot = table.replace(snapshot, batch, rotated_df)
        yield len(stale_files)


def rotate_key(
    table: VersionedTable,
    columns: Sequence[str],
    keyring: Keyring,
    version: int,
    files_per_step: int = 10_000,
) -> CleanupReport:
    """Run or resume key rotation for the whole table, then vacuum the replaced files.

    Replaced files written by earlier runs are not deleted and still contain old ciphertext. The
    result and the table's ``cleanup`` report ``incomplete`` until their owner removes them; keep
    the old key secure until then.
    """
    for _ in iter_rotation_steps(table, columns, keyring, version, files_per_step):
        pass
    return table.vacuum()
