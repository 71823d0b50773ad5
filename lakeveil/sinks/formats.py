"""Target file formats and their corresponding table definitions."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeveil.functions.fields import join_unquoted, join_quoted, split_unquoted
from lakeveil.functions.names import column, quote_name
from lakeveil.operators.columns import stringify
from lakeveil.sinks.catalog import (
    TableName,
    column_types,
    create_external_table,
    describe_table,
    drop_external_table,
    to_sql_literal,
    take_definition,
    uses_hive,
    build_using_clause,
)
from lakeveil.sources.csv import CSV_QUOTE_OPTIONS

# Spark's CSV reader parses a quoted empty string as null unless nullValue is overridden. This
# sentinel won't collide with real data, and is only written where a null would leave a blank line.
_NULL_SENTINEL = "null-3f9c1b7e52d84a06a1e8c4d07b6f295a"
# The null representation in Hive's delimited text tables.
_HIVE_NULL_MARKER = "\\N"
# The view property that holds the name of the underlying external table.
_FILES_TABLE = "lakeveil.files"


class FileFormat(ABC):
    """Defines how rows are written to a folder and registered in the catalog."""

    def storable(self, rows: DataFrame) -> DataFrame:
        """Cast columns to the types this format stores."""
        return stringify(rows)

    def catalog_entries(self, spark: SparkSession, name: TableName) -> list[TableName]:
        """Return the entries :meth:`register` creates: any views, then the external table."""
        return [name]

    def append(self, rows: DataFrame, path: str, by: Sequence[str] = ()) -> None:
        """Append the output of :meth:`storable` to a folder, partitioned by the ``by`` columns."""
        columns = [column(name) for name in rows.columns if name not in by]
        encoded_df = rows.select(*self._encode(columns), *by)
        self._save(encoded_df.write.mode("append").partitionBy(*by), path)

    def switch(
        self, spark: SparkSession, name: TableName, path: str, schema: StructType
    ) -> None:
        """Atomically point a table at a new location, updating its schema if it has changed."""
        external_table = self.catalog_entries(spark, name)[-1]
        if not spark.catalog.tableExists(str(name)):
            drop_external_table(spark, external_table)
            self.register(spark, name, path, schema)
            return
        spark.catalog.refreshTable(str(external_table))
        if column_types(spark.table(str(name)).schema) == column_types(schema):
            spark.sql(
                f"ALTER TABLE {external_table} SET LOCATION {to_sql_literal(path)}"
            )
            spark.catalog.refreshTable(str(external_table))
            return
        temp_table = replace(name, table=f"{name.table}_{uuid.uuid4().hex[:12]}")
        self.register(spark, temp_table, path, schema)
        take_definition(spark, name, temp_table)
        spark.catalog.refreshTable(str(name))
        for unused_table in {temp_table, external_table} - {name}:
            drop_external_table(spark, unused_table)

    @abstractmethod
    def _encode(self, columns: list[Column]) -> list[Column]:
        """Return the expressions that serialize these columns for writing."""

    @abstractmethod
    def _save(self, writer: DataFrameWriter, path: str) -> None:
        """Write encoded rows."""

    @abstractmethod
    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given files or folders into a DataFrame."""

    @abstractmethod
    def provider(self, spark: SparkSession) -> str:
        """Return the data source provider that the catalog reports for this format."""

    @abstractmethod
    def register(
        self, spark: SparkSession, name: TableName, path: str, schema: StructType
    ) -> None:
        """Create the external table if it doesn't exist, and refresh it."""


@dataclass(frozen=True)
class QuotedCsv(FileFormat):
    """Lossless, headerless CSV: values are quoted and null is written as an empty field.

    Values may contain line breaks, so files aren't splittable; ``rows_per_file`` caps their size
    to preserve read parallelism.
    """

    rows_per_file: int = 500_000

    def _encode(self, columns: list[Column]) -> list[Column]:
        # Spark's CSV writer can't quote every value while leaving nulls unquoted, and its reader
        # strips a byte-order mark from an unquoted first field.
        return [join_quoted(columns, "" if len(columns) > 1 else _NULL_SENTINEL)]

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.option("maxRecordsPerFile", self.rows_per_file).text(path)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        return spark.read.schema(schema).options(**self._options()).csv(list(paths))

    def provider(self, spark: SparkSession) -> str:
        return "csv"

    def register(
        self, spark: SparkSession, name: TableName, path: str, schema: StructType
    ) -> None:
        create_external_table(
            spark, name, path, schema, build_using_clause("csv", self._options())
        )

    @staticmethod
    def _options() -> dict[str, str]:
        return {
            **CSV_QUOTE_OPTIONS,
            "multiLine": "true",
            "lineSep": "\n",
            "nullValue": _NULL_SENTINEL,
        }


@dataclass(frozen=True)
class PlainDelimited(FileFormat):
    r"""Hive's delimited text format: comma-separated, unquoted, with ``\N`` for null.

    The write fails on any value the format would corrupt; use :meth:`defect` to find those first.
    """

    @staticmethod
    def defect(value: Column) -> Column:
        """Return the reason a string value can't be stored, or null if it can."""
        return (
            F.when(value.contains(","), "comma")
            .when(value.contains("\n") | value.contains("\r"), "line_break")
            .when(value == _HIVE_NULL_MARKER, "null_marker")
        )

    def _encode(self, columns: list[Column]) -> list[Column]:
        is_valid = ~F.exists(
            F.array(*columns), lambda value: self.defect(value).isNotNull()
        )
        error = F.raise_error(F.lit("A cell can't be stored as plain delimited text."))
        return [
            F.when(is_valid, join_unquoted(columns, _HIVE_NULL_MARKER)).otherwise(error)
        ]

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.text(path)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        fields_df = spark.read.text(list(paths)).select(
            split_unquoted(F.col("value")).alias("fields")
        )
        columns = [
            F.nullif(F.get("fields", index), F.lit(_HIVE_NULL_MARKER))
            for index in range(len(schema))
        ]
        return fields_df.select(*columns).toDF(*schema.names)

    def provider(self, spark: SparkSession) -> str:
        return "hive" if uses_hive(spark) else "csv"

    def catalog_entries(self, spark: SparkSession, name: TableName) -> list[TableName]:
        if self.provider(spark) == "hive":
            return [name]
        raw_table_name = (
            describe_table(spark, name).get("table_properties", {}).get(_FILES_TABLE)
        )
        return [name, replace(name, table=raw_table_name or f"{name.table}_raw")]

    def register(
        self, spark: SparkSession, name: TableName, path: str, schema: StructType
    ) -> None:
        """Create a native table in a Hive catalog, or an equivalent view in any other catalog.

        Spark's CSV source always reads an empty field as null. Without Hive, the external table is
        therefore named ``<table>_raw``, and a view over it restores the original values.
        """
        if self.provider(spark) == "hive":
            storage_clause = (
                "ROW FORMAT DELIMITED FIELDS TERMINATED BY ',' STORED AS TEXTFILE"
            )
            create_external_table(spark, name, path, schema, storage_clause)
            return
        options = {"quote": "", "escape": "", "nullValue": _NULL_SENTINEL}
        view, raw_table = self.catalog_entries(spark, name)
        create_external_table(
            spark, raw_table, path, schema, build_using_clause("csv", options)
        )
        select_list = ", ".join(
            f"nullif(coalesce({quoted}, ''), {to_sql_literal(_HIVE_NULL_MARKER)}) AS {quoted}"
            for quoted in map(quote_name, schema.names)
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} TBLPROPERTIES ('{_FILES_TABLE}' = '{raw_table.table}')"
            f" AS SELECT {select_list} FROM {raw_table}"
        )


@dataclass(frozen=True)
class Parquet(FileFormat):
    """Typed, columnar files, for consumers that don't need text."""

    def storable(self, rows: DataFrame) -> DataFrame:
        return rows

    def _encode(self, columns: list[Column]) -> list[Column]:
        return columns

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths)

    def provider(self, spark: SparkSession) -> str:
        return "parquet"

    def register(
        self, spark: SparkSession, name: TableName, path: str, schema: StructType
    ) -> None:
        create_external_table(spark, name, path, schema, build_using_clause("parquet"))
