"""Input conventions for corpus operators, and helpers for joining results back to the input.

These rules apply unless an operator documents otherwise:

- Null text is treated as empty. Invalid UTF-8 bytes become U+FFFD. Text is never truncated.
- Rows that share a ``doc_id`` are one document. Each distinct text gets its own result, and
  duplicate rows get the same result. Texts with the same id, or a null id, are distinguished by a
  32-bit hash, so one in four billion pairs collides and shares a result. Prefer a unique id per
  text.
- Other columns are passed through unread. A column with the same name as a result column is
  overwritten.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.functions.names import column, fold_name
from lakeveil.operators.checkpoints import ScratchTable

ROW_KEY = ["doc_id", "checksum"]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def whole_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    The arrays built from a batch take about 30 times its size, so call this at the start of a job.
    Operators don't call it, because the setting persists and affects every UDF in the session.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(4 << 20))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, a ``checksum`` that distinguishes texts with the same id, and ``text``."""
    return docs.select(*_row_key_columns(), whole_text().alias("text"))


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``ROW_KEY``, onto ``docs``.

    ``results`` grows with the corpus, so it is never broadcast and a trial run uses the same plan
    as the full corpus. Materialize it with ``store`` first so that Spark can split a skewed join.
    """
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    passthrough_cols = [
        name for name in docs.columns if fold_name(name) not in result_cols
    ]
    doc_struct = F.struct(*map(column, passthrough_cols)).alias("document")
    keyed_docs = docs.select(F.struct(*_row_key_columns()).alias("row_key"), doc_struct)
    keyed_results = results.select(F.struct(*ROW_KEY).alias("row_key"), *result_cols)
    return keyed_docs.join(keyed_results.hint("merge"), "row_key", "left").select(
        "document.*", *result_cols
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join ``docs`` with the materialized table ``excluded`` on ``ROW_KEY``.

    No text is shuffled as long as ``excluded`` is within Spark's broadcast threshold.
    """
    keyed_docs = docs.select(
        F.struct(*_row_key_columns()).alias("row_key"), F.struct("*").alias("document")
    )
    excluded_keys = excluded.select(F.struct(*ROW_KEY).alias("row_key"))
    return keyed_docs.join(excluded_keys, "row_key", "left_anti").select("document.*")


def store(df: DataFrame) -> ScratchTable:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return ScratchTable(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _row_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("checksum"),
    ]
