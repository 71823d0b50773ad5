"""In-place column protection, which ensures a protected value can't end up in another row.

Every protector converts the selected columns to strings, protects each value and preserves nulls.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from lakeveil.errors import ColumnListError
from lakeveil.functions import ciphers, digit_cipher
from lakeveil.functions.names import column, fold_name, quote_name
from lakeveil.functions.secret import Secret
from lakeveil.functions.text import to_text, normal_email
from lakeveil.operators.columns import (
    ColumnList,
    parse_column_list,
    resolve_columns,
    columns_as_strings,
)

_KEYS = "__keys"


class Protector(Protocol):
    """Interface for protecting columns by tokenization, encryption or the encryption service."""

    def protect(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the same rows and columns, with the values in ``columns`` protected."""


def protect_rows(
    df: DataFrame, sensitive_columns: ColumnList, protector: Protector
) -> DataFrame:
    """Validate and protect the sensitive columns, moving them after the others in list order.

    Any columns that the protector adds come last.
    """
    resolved = resolve_columns(df.columns, sensitive_columns)
    passthrough_cols = [name for name in df.columns if name not in resolved]
    protected_df = protector.protect(df, resolved)
    added_cols = [name for name in protected_df.columns if name not in df.columns]
    return protected_df.select(
        *map(quote_name, passthrough_cols + resolved + added_cols)
    )


def preview(
    df: DataFrame,
    sensitive_columns: ColumnList,
    protector: Protector,
    order_by: str,
    num_rows: int = 20,
) -> DataFrame:
    """Return the first rows as a copy job would write them. Only these rows are protected."""
    return protect_rows(
        df.orderBy(column(order_by)).limit(num_rows), sensitive_columns, protector
    )


def with_keyed_columns(
    df: DataFrame, secret: Secret, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add or replace the columns that ``build_columns`` derives from the secret's keys column."""
    keyed_df = df.withColumn(_KEYS, secret.keys(df.sparkSession))
    exprs = build_columns(F.col(_KEYS))
    existing_cols = [
        exprs[name].alias(name) if name in exprs else quote_name(name)
        for name in df.columns
    ]
    added_cols = [
        expr.alias(name) for name, expr in exprs.items() if name not in df.columns
    ]
    return keyed_df.select(*existing_cols, *added_cols)


def with_email_token(
    df: DataFrame, email_col: str, secret: Secret, output_col: str
) -> DataFrame:
    """Add a token of the normalized email address, used to match a person across tables."""
    normalized_email = normal_email(column(email_col))
    return with_keyed_columns(
        df, secret, lambda keys: {output_col: ciphers.token(normalized_email, keys)}
    )


def with_fingerprint(
    df: DataFrame, text: Column, secret: Secret, output_col: str
) -> DataFrame:
    """Add a short keyed fingerprint of ``text``, for joins and lookups without storing the text."""
    return with_keyed_columns(
        df, secret, lambda keys: {output_col: ciphers.fingerprint(text, keys)}
    )


def _transform_columns(
    df: DataFrame,
    columns: Sequence[str],
    secret: Secret,
    transform: Callable[[str, Column, Column], Column],
) -> DataFrame:
    """Replace each column with ``transform(name, text, keys)``."""
    string_exprs = dict(zip(columns, columns_as_strings(df, columns)))
    return with_keyed_columns(
        df,
        secret,
        lambda keys: {
            name: transform(name, text, keys) for name, text in string_exprs.items()
        },
    )


@dataclass(frozen=True)
class Tokenizer:
    """Deterministic one-way tokenization, so that a copy can still be grouped and joined.

    With a ``scope``, the token is computed from ``<scope>:<column>:<value>`` and never matches one
    from another scope or column. Columns listed in ``emails`` are normalized first.
    """

    secret: Secret
    scope: str | Column | None = None
    emails: Sequence[str] = ()

    def protect(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the values in ``columns`` with their tokens."""
        return _transform_columns(df, columns, self.secret, self._token)

    def protect_nested(self, df: DataFrame, paths: ColumnList) -> DataFrame:
        """Tokenize values inside structs, arrays and maps, preserving structure and nulls.

        A path such as ``device.serial_no`` names a struct field and traverses arrays and map
        values. A path that ends at a nested value protects everything inside it.
        """
        split_paths = [path.split(".") for path in parse_column_list(paths)]
        field_paths = _group_paths_by_field(df.schema, split_paths)
        return with_keyed_columns(
            df,
            self.secret,
            lambda keys: {
                field.name: self._nested(
                    field.name, column(field.name), field.dataType, subpaths, keys
                )
                for field, subpaths in field_paths
            },
        )

    def _token(self, name: str, text: Column, keys: Column) -> Column:
        if fold_name(name) in map(fold_name, self.emails):
            text = normal_email(text)
        if self.scope is not None:
            text = F.concat(F.lit(self.scope), F.lit(f":{fold_name(name)}:"), text)
        return ciphers.token(text, keys)

    def _nested(
        self,
        name: str,
        value: Column,
        data_type: DataType,
        paths: list[list[str]],
        keys: Column,
    ) -> Column:
        if isinstance(data_type, ArrayType):
            item_type = data_type.elementType
            return F.transform(
                value, lambda item: self._nested(name, item, item_type, paths, keys)
            )
        if isinstance(data_type, MapType):
            item_type = data_type.valueType
            return F.transform_values(
                value, lambda _, item: self._nested(name, item, item_type, paths, keys)
            )
        if isinstance(data_type, StructType):
            result = value
            for field, subpaths in _group_paths_by_field(data_type, paths):
                protected = self._nested(
                    field.name, value[field.name], field.dataType, subpaths, keys
                )
                result = result.withField(quote_name(field.name), protected)
            return result
        if any(paths):
            raise ColumnListError(f"{name!r} has no fields.")
        return self._token(name, to_text(value, data_type), keys)


def _group_paths_by_field(
    struct: StructType, paths: list[list[str]]
) -> list[tuple[StructField, list[list[str]]]]:
    """Pair each field that the paths select with its subpaths. An empty path selects all fields."""
    subpaths_by_field: dict[str, list[list[str]]] = {}
    for path in paths:
        for name in resolve_columns(struct.names, path[:1]) if path else struct.names:
            subpaths_by_field.setdefault(name, []).append(path[1:])
    return [(struct[name], subpaths) for name, subpaths in subpaths_by_field.items()]


@dataclass(frozen=True)
class Encryptor:
    """Reversible, randomized AES-256-GCM encryption; equal values get different ciphertexts.

    If ``bind_to`` names a plaintext row key column, a ciphertext decrypts only in the row and
    column it was created for.
    """

    secret: Secret
    bind_to: str | None = None

    def protect(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the values in ``columns`` with their ciphertexts."""
        return self._apply(ciphers.encrypt, df, columns)

    def reveal(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Decrypt ``columns`` to strings; values that fail authentication become null."""
        return self._apply(ciphers.decrypt, df, columns)

    def _apply(
        self, cipher: Callable, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        if self.bind_to in columns:
            raise ColumnListError(
                f"{self.bind_to!r} can't be both encrypted and the row key."
            )
        row_key = columns_as_strings(df, [self.bind_to]) if self.bind_to else []

        def apply_cipher(name: str, text: Column, keys: Column) -> Column:
            associated_data = (
                F.concat_ws(":", F.lit(fold_name(name)), *row_key) if row_key else None
            )
            return cipher(text, keys, associated_data)

        return _transform_columns(df, columns, self.secret, apply_cipher)


@dataclass(frozen=True)
class DigitEncryptor:
    """Reversible, deterministic encryption of digits only, preserving length and punctuation."""

    secret: Secret

    def protect(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Encrypt the digits in the values of ``columns``."""
        return _transform_columns(
            df,
            columns,
            self.secret,
            lambda _, text, keys: digit_cipher.encrypt_digits(text, keys),
        )

    def reveal(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Decrypt the digits in the values of ``columns``."""
        return _transform_columns(
            df,
            columns,
            self.secret,
            lambda _, text, keys: digit_cipher.decrypt_digits(text, keys),
        )
