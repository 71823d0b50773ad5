"""Catalog helpers for external tables, whose data files are retained when the table is dropped."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from lakeveil.errors import LayoutError, SettingsError
from lakeveil.functions.names import fold_name, quote_name
from lakeveil.storage import Storage

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9_]+")


@dataclass(frozen=True)
class TableName:
    """A catalog table identifier. A missing database is created, at ``database_path`` if given."""

    database: str
    table: str
    database_path: str | None = None

    def __post_init__(self):
        for name in (self.database, self.table):
            if not _IDENTIFIER_PATTERN.fullmatch(name):
                raise SettingsError(
                    f"{name!r} isn't a name of letters, digits and underscores."
                )

    def __str__(self) -> str:
        return f"{quote_name(self.database)}.{quote_name(self.table)}"


def to_sql_literal(text: str) -> str:
    """Escape text as a Spark SQL string literal, for statements that can't be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_types(schema: StructType) -> list[tuple[str, str]]:
    """Return the ordered (normalized name, type) pairs used to check schema compatibility."""
    return [(fold_name(field.name), field.dataType.simpleString()) for field in schema]


def build_using_clause(provider: str, options: Mapping[str, str] | None = None) -> str:
    """Build the USING clause of a CREATE TABLE statement for a Spark data source."""
    options_sql = ", ".join(
        f"{key} {to_sql_literal(value)}" for key, value in (options or {}).items()
    )
    return (
        f"USING {provider} OPTIONS ({options_sql})"
        if options_sql
        else f"USING {provider}"
    )


def uses_hive(spark: SparkSession) -> bool:
    """Return whether the session's catalog is a Hive metastore."""
    return spark.conf.get("spark.sql.catalogImplementation") == "hive"


def describe_table(spark: SparkSession, name: TableName) -> dict[str, Any]:
    """Return the current catalog metadata of a table or view, or ``{}`` if it doesn't exist."""
    if not spark.catalog.tableExists(str(name)):
        return {}
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def validate_table(
    spark: SparkSession,
    name: TableName,
    path: str,
    schema: StructType,
    provider: str,
    views: Sequence[TableName] = (),
) -> None:
    """Raise if the table exists with a different schema, format or location.

    If the table doesn't exist yet, raise if any name in ``views`` is already in use.
    """
    if not spark.catalog.tableExists(str(name)):
        if conflicts := [
            str(view) for view in views if spark.catalog.tableExists(str(view))
        ]:
            raise LayoutError(f"{conflicts[0]} exists, and isn't a view of {name}.")
        return
    expected = column_types(schema)
    actual = column_types(spark.table(str(name)).schema)
    if expected != actual:
        raise LayoutError(
            f"Table {name} has the columns {actual}, but the rows have {expected}."
        )
    metadata = describe_table(spark, name)
    if fold_name(metadata.get("provider", "")) != provider:
        raise LayoutError(f"Table {name} isn't stored as {provider}.")
    if metadata.get("location") != Storage(spark, path).qualified(path):
        raise LayoutError(
            f"Table {name} lies at {metadata.get('location')}, not at {path}."
        )


def create_external_table(
    spark: SparkSession,
    name: TableName,
    path: str,
    schema: StructType,
    storage_clause: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external table at ``path`` if needed, and refresh it to pick up new files."""
    location = (
        f" LOCATION {to_sql_literal(name.database_path)}" if name.database_path else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name.database)}{location}")
    columns = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    ).toDDL()
    if partition_by:
        storage_clause += (
            f" PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        )
    spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({columns}) {storage_clause}"
        f" LOCATION {to_sql_literal(Storage(spark, path).qualified(path))}"
    )
    spark.catalog.refreshTable(str(name))


def take_definition(spark: SparkSession, name: TableName, model: TableName) -> None:
    """Atomically copy the schema, location and properties of ``model`` to a table or view.

    SQL can only drop and recreate the table, which leaves it briefly missing for readers. The
    underlying catalog APIs can do it in a single call.
    """
    catalog = spark._jsparkSession.sharedState().externalCatalog().unwrapped()
    catalog = catalog.client() if uses_hive(spark) else catalog
    old_table, new_table = (
        catalog.getTable(fold_name(entry.database), fold_name(entry.table))
        for entry in (name, model)
    )
    non_identifier_fields = map(
        new_table.productElement, range(1, new_table.productArity())
    )
    catalog.alterTable(new_table.copy(old_table.identifier(), *non_identifier_fields))


def drop_external_table(spark: SparkSession, name: TableName) -> None:
    """Drop a view or an external table from the catalog without deleting any data files."""
    if not spark.catalog.tableExists(str(name)):
        return
    table_type = spark.catalog.getTable(str(name)).tableType
    if table_type not in ("VIEW", "EXTERNAL"):
        raise LayoutError(
            f"{name} is a managed table, whose files would be deleted with it."
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
