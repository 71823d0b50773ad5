"""Shared streaming utilities: a Parquet file source and query configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using an explicit schema."""
    options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(path)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location (on shared storage) and trigger settings for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes the available data and
    stops. ``partitions`` overrides the session's shuffle partition count. A stateful query keeps
    the count from its first run, and checkpoints every partition in every batch, however small.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        """Start or resume the query. ``large_state`` uses RocksDB unless the session overrides it."""
        defaults = _ROCKSDB_STATE_STORE_CONF if large_state else {}
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The query copies the session configuration on start, so a temporary override is enough.
        with _override_conf(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
