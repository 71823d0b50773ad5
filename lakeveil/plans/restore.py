"""Restore the original typed table from an encrypted, all-string copy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeveil.functions.names import column
from lakeveil.functions.text import from_text
from lakeveil.operators.protect import Encryptor

_STORED, _DAMAGED = "__stored", "damaged_columns"


def restore_table(
    encrypted_df: DataFrame,
    schema: StructType,
    encrypted_cols: Sequence[str],
    encryptor: Encryptor,
) -> DataFrame:
    """Decrypt the rows and cast them to ``schema``, adding ``damaged_columns`` and ``intact``.

    A cell that fails authentication is null and listed as damaged; the rest of its row is restored.
    """
    not_null_flags = F.array(*(column(name).isNotNull() for name in encrypted_cols))
    decrypted_df = encryptor.reveal(
        encrypted_df.withColumn(_STORED, not_null_flags), encrypted_cols
    )
    failure_exprs = [
        F.when(F.col(_STORED)[index] & column(name).isNull(), name)
        for index, name in enumerate(encrypted_cols)
    ]
    typed_exprs = [
        from_text(column(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    restored_df = decrypted_df.select(
        *typed_exprs, F.array_compact(F.array(*failure_exprs)).alias(_DAMAGED)
    )
    return restored_df.withColumn("intact", F.size(_DAMAGED) == 0)


def find_damaged_cells(restored_df: DataFrame, key_col: str) -> DataFrame:
    """Return the key and ``column_name`` of each cell :func:`restore_table` couldn't decrypt."""
    # explode_outer keeps the optimizer from adding a filter that would decrypt every cell twice.
    exploded_df = restored_df.select(
        column(key_col), F.explode_outer(_DAMAGED).alias("column_name")
    )
    return exploded_df.filter(F.col("column_name").isNotNull())
