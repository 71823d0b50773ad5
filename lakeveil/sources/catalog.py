"""Source for tables in the session catalog, such as a Hive metastore."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeveil.functions.names import quote_name


@dataclass(frozen=True)
class CatalogSource:
    """A warehouse table whose files are read directly by the executors."""

    database: str
    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table."""
        return spark.table(f"{quote_name(self.database)}.{quote_name(self.table)}")
