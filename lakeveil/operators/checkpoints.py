"""Checkpoint intermediate tables to the cluster's shared scratch folder to survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lakeveil.operators.sizing import is_broadcastable
from lakeveil.storage import Storage, get_scratch_root

_SCOPED_SCRATCH_TABLES: ContextVar[list | None] = ContextVar(
    "scratch_tables", default=None
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTable:
    """A DataFrame materialized as Parquet until :meth:`discard` is called or the run ends."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        root = get_scratch_root(spark)
        self._storage = Storage(spark, root)
        self._folder = self._storage.new_folder(root, "lakeveil-scratch")
        self._storage.discard_on_exit(self._folder)
        if (scoped_tables := _SCOPED_SCRATCH_TABLES.get()) is not None:
            scoped_tables.append(self)
        rows.write.mode("append").parquet(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the table's files. Call only once nothing will read ``rows`` again."""
        self._storage.discard(self._folder)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Discard, on exit, every scratch table that this thread created inside the block.

    Some results, such as numbered rows or request bodies, are backed by scratch tables that hold
    their input in plaintext. Write those results inside the block so the tables don't outlive it.
    """
    scoped_tables = []
    token = _SCOPED_SCRATCH_TABLES.set(scoped_tables)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_TABLES.reset(token)
        for table in scoped_tables:
            table.discard()


@contextmanager
def temporary_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as that query ends.

    Otherwise they remain until the driver runs garbage collection, and accumulate over many passes.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate lineage or avoid nondeterministic or costly recomputation."""
    return ScratchTable(rows).rows


def with_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame, unless already broadcastable, so joins are planned on its real size.

    Spark estimates a small result, such as that of a large aggregation, from the size of its input,
    and would shuffle the other side of the join before runtime statistics correct the estimate.
    """
    return rows if is_broadcastable(rows) else materialize(rows)
