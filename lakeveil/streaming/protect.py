"""Deduplicate and protect a stream, appending each distinct row exactly once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeveil.functions.names import column
from lakeveil.functions.secret import Secret
from lakeveil.functions.text import to_text
from lakeveil.operators.columns import ColumnList
from lakeveil.operators.protect import Protector, protect_rows, with_fingerprint
from lakeveil.streaming.runs import StreamConfig

_FINGERPRINT_COL = "__fingerprint"


def protect_stream(
    df: DataFrame,
    sensitive_cols: ColumnList,
    protector: Protector,
    secret: Secret,
    path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Deduplicate and protect the rows, then append them to the Parquet directory at ``path``.

    A duplicate matches an earlier row in every column and may arrive arbitrarily late, so there is
    no watermark. State is kept in RocksDB and grows by one fingerprint per distinct row. ``secret``
    is the fingerprint key and must not change across restarts. Deduplication runs before
    protection, so the protector need not be deterministic.
    """
    serialized_row = to_text(F.struct(*map(column, df.columns)), df.schema)
    fingerprinted_df = with_fingerprint(df, serialized_row, secret, _FINGERPRINT_COL)
    is_first_udf = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    prefiltered_df = fingerprinted_df.filter(is_first_udf(_FINGERPRINT_COL))
    deduplicated_df = prefiltered_df.dropDuplicates([_FINGERPRINT_COL]).drop(
        _FINGERPRINT_COL
    )
    protected_df = protect_rows(deduplicated_df, sensitive_cols, protector)
    writer = protected_df.writeStream.format("parquet").option("path", path)
    return config.start(df.sparkSession, writer, large_state=True)


def _is_first_in_batch(fingerprints: pa.Array) -> pa.Array:
    """Flag the first occurrence of each fingerprint in an Arrow batch.

    Streaming deduplication has no map-side step, so without this prefilter every copy of a heavily
    duplicated row would be shuffled to the same task.
    """
    codes = pc.dictionary_encode(fingerprints).indices.to_numpy()
    is_first = np.zeros(len(codes), bool)
    is_first[np.unique(codes, return_index=True)[1]] = True
    return pa.array(is_first)
