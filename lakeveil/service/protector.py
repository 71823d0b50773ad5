"""Protect columns by calling the service from the executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lakeveil.errors import ColumnListError
from lakeveil.functions.names import fold_name, quote_name
from lakeveil.operators.columns import columns_as_strings
from lakeveil.service.budget import Shares
from lakeveil.service.client import RequestSender, ServiceClient

_ANSWERS, _REFUSED = "__answers", "refused"


@dataclass(frozen=True)
class ServiceProtector:
    """Sends the sensitive values of each Arrow batch to the service, without a shuffle.

    The other columns never leave the JVM. Column names are sent in lowercase, so results do not
    depend on the casing used by the source. A retried task resends its values.

    Values are sent as strings unless ``typed`` is set, in which case numbers and booleans are sent
    as JSON literals at full precision. ``receipts`` names response metadata fields, such as a
    reference number, to add as string columns to the rows that the response covers.

    The client's rate limit applies to a single evaluation of one :meth:`protect` result. If the
    cluster can run more concurrent tasks than the limit, a large table is sent by a few
    long-running tasks: cap the executors, or copy the table in chunks with
    :func:`lakeveil.plans.resumable.copy_resumably`.
    """

    client: ServiceClient
    typed: bool = False
    receipts: Sequence[str] = ()

    def protect(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the values in ``columns`` with protected values; any failure fails the job."""
        return self._protect(df, columns, held=None)

    def protect_or_hold(
        self, df: DataFrame, columns: Sequence[str], held: str
    ) -> DataFrame:
        """Like :meth:`protect`, but rejected rows get nulls and are flagged in column ``held``."""
        return self._protect(df, columns, held)

    def _protect(
        self, df: DataFrame, columns: Sequence[str], held: str | None
    ) -> DataFrame:
        if set(map(fold_name, self.receipts)) & set(map(fold_name, df.columns)):
            raise ColumnListError("A receipt is named like a column of the rows.")
        client = self.client
        receipts = self.receipts
        normalized_names = [fold_name(name) for name in columns]
        key_by_name = {
            name: str(position) for position, name in enumerate([*columns, *receipts])
        }
        fields = [StructField(key, StringType()) for key in key_by_name.values()]
        unquoted_types = (NumericType, BooleanType) if self.typed else ()
        unquoted_keys = {
            key_by_name[name]
            for name in columns
            if isinstance(df.schema[name].dataType, unquoted_types)
        }
        rate_shares = None
        if client.requests_per_second:
            df, rate_shares = Shares.divide(df, client.requests_per_second)

        @F.arrow_udf(StructType([*fields, StructField(_REFUSED, BooleanType())]))
        def call_service(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            sender = RequestSender(
                client,
                normalized_names,
                unquoted_keys,
                receipts,
                rate_shares and rate_shares.own_permits(),
            )
            for batch in batches:
                yield _protect_batch(
                    sender, batch.flatten(), hold_refused=held is not None
                )

        string_cols = [
            col.alias(key_by_name[name])
            for name, col in zip(columns, columns_as_strings(df, columns))
        ]
        # Mark the UDF nondeterministic so the optimizer never copies it into a filter and runs it twice.
        udf_result = call_service.asNondeterministic()(F.struct(*string_cols))
        output_cols = [
            (
                F.col(f"{_ANSWERS}.{key_by_name[name]}").alias(name)
                if name in key_by_name
                else quote_name(name)
            )
            for name in [*df.columns, *receipts]
        ]
        if held is not None:
            output_cols.append(F.col(f"{_ANSWERS}.{_REFUSED}").alias(held))
        return df.withColumn(_ANSWERS, udf_result).select(*output_cols)


def _protect_batch(
    sender: RequestSender, arrays: Sequence[pa.Array], hold_refused: bool
) -> pa.StructArray:
    """Protect one Arrow batch, keyed by column position. All-null rows are sent only if needed."""
    records = [
        {key: value for key, value in zip(sender.keys, row) if value is not None}
        for row in zip(
            *(array.to_numpy(zero_copy_only=False).tolist() for array in arrays)
        )
    ]
    if sender.needs_every_row:
        results = sender.protect(records, hold_refused)
    else:
        result_iter = iter(
            sender.protect([record for record in records if record], hold_refused)
        )
        results = [next(result_iter) if record else record for record in records]

    def build_output_array(key: str) -> pa.Array:
        requested = (
            [sender.receipts] * len(records) if key in sender.receipts else records
        )
        pairs = zip(requested, results)
        values = [
            result[key] if result and key in record else None
            for record, result in pairs
        ]
        return pa.array(values, pa.string())

    keys = [*sender.keys, *sender.receipts]
    is_rejected = pa.array([result is None for result in results], pa.bool_())
    return pa.StructArray.from_arrays(
        [*map(build_output_array, keys), is_rejected], [*keys, _REFUSED]
    )
