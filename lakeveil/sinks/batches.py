"""An append-only Parquet sink that writes each numbered batch exactly once."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeveil.sinks.layout import FolderLayout
from lakeveil.storage import Storage

_METADATA_FILE = "_note.json"


class BatchFolder:
    """Stores batches in ``<label>=<number>`` directories, which Parquet readers see as partitions.

    A batch is written to a hidden staging directory and then renamed, which commits its data and
    metadata in one step. This requires a file system with atomic directory renames, such as HDFS.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str = "batch_no"):
        self.spark = spark
        self.path = path
        self.label = partition_col
        self.storage = Storage(spark, path)
        self._layout = FolderLayout(self.storage, path)

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        prefix = f"{self.label}="
        names = self.storage.names(self.path)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return self.storage.exists(self._folder(batch_no))

    def note(self, batch_no: int) -> Any:
        """Return the metadata that was committed with the batch."""
        return self.storage.read_json(f"{self._folder(batch_no)}/{_METADATA_FILE}")

    def publish(self, batch_no: int, df: DataFrame) -> bool:
        """Write a batch and return True, or return False if it is already committed."""
        if self.has(batch_no):
            return False
        self.commit(batch_no, self.stage(df))
        return True

    def declare(self, df: DataFrame) -> None:
        """Register the schema of ``df``, or raise if the sink already has a different one."""
        self._layout.declare(df.schema)

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging directory hidden from readers and return its path."""
        self.declare(df)
        staging_path = self.storage.new_folder(f"{self.path}/_staging", "batch")
        df.write.parquet(staging_path)
        return staging_path

    def commit(self, batch_no: int, staging_path: str, metadata: Any = None) -> None:
        """Commit the staged data as this batch, making it visible to readers."""
        if metadata is not None:
            self.storage.write_json(f"{staging_path}/{_METADATA_FILE}", metadata)
        self.storage.move(staging_path, self._folder(batch_no))

    def read(self) -> DataFrame:
        """Read all committed rows, with the batch number in a final column named by ``label``."""
        schema = self._layout.schema().add(self.label, "integer")
        return self.spark.read.schema(schema).parquet(self.path)

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/{self.label}={batch_no}"
