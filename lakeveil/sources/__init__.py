"""Data sources: databases, catalog tables and delimited files."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from lakeveil.operators.columns import ColumnList, select_columns


class Source(Protocol):
    """Interface for a table that a copy job can read."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the full table. Spark fetches only the rows and columns that the job uses."""


def read_source(
    spark: SparkSession, source: Source, columns: ColumnList | None = None
) -> DataFrame:
    """Read ``columns`` in the given order, or all columns if None. Raise on an invalid list."""
    df = source.read(spark)
    return df if columns is None else select_columns(df, columns)
