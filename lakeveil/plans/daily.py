"""A large table partitioned by day, where each load can append rows to any day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeveil.functions.names import column, quote_name
from lakeveil.functions.text import to_text
from lakeveil.operators.skew import repartition_with_salt
from lakeveil.sinks.catalog import (
    TableName,
    validate_table,
    create_external_table,
    to_sql_literal,
    build_using_clause,
)
from lakeveil.storage import Storage

_UNKNOWN_DAY = "unknown"


class DailyTable:
    """An external Parquet table partitioned as ``<day_col>=yyyy-MM-dd/load_no=<n>``.

    A load only adds partitions, so late-arriving rows need no rewrite and other days stay
    untouched. Each load is staged in a hidden directory and then moved in one day at a time;
    retrying it only completes the moves left over from an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: TableName,
        time_col: str,
        day_col: str,
    ):
        self._spark = spark
        self._path = path
        self._table = table
        self._time, self._day = time_col, day_col
        self._storage = Storage(spark, path)

    def add_load(self, df: DataFrame, load_no: int) -> None:
        """Append rows, partitioned by the UTC date of their timestamp, or ``unknown`` if null."""
        schema = (
            StructType([*df.schema]).add(self._day, "string").add("load_no", "integer")
        )
        validate_table(self._spark, self._table, self._path, schema, "parquet")
        pending_path = f"{self._path}/_loads/{load_no}"
        if not self._storage.exists(pending_path):
            self._storage.move(self._write_days(df), pending_path)

        for partition_dir in self._storage.names(pending_path):
            self._storage.move(
                f"{pending_path}/{partition_dir}",
                f"{self._path}/{partition_dir}/load_no={load_no}",
            )
        partition_by = [self._day, "load_no"]
        create_external_table(
            self._spark,
            self._table,
            self._path,
            schema,
            build_using_clause("parquet"),
            partition_by,
        )
        self._register_days(
            self._storage.read_json(f"{pending_path}/_days.json"), load_no
        )

    def read(self) -> DataFrame:
        """Read the table, with the day and ``load_no`` partition columns last."""
        return self._spark.table(str(self._table))

    def summary(self, token_col: str, load_no: int) -> DataFrame:
        """Return each day's row count, rows from ``load_no``, distinct token count and min token."""
        grouped_by_day = self.read().groupBy(column(self._day))
        return grouped_by_day.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("load_no") == load_no).alias("load_rows"),
            F.count_distinct(column(token_col)).alias("distinct_tokens"),
            F.min(column(token_col)).alias("min_token"),
        )

    def _write_days(self, df: DataFrame) -> str:
        time_str = to_text(column(self._time), df.schema[self._time].dataType)
        day_expr = F.coalesce(F.substring_index(time_str, " ", 1), F.lit(_UNKNOWN_DAY))
        partitioned_df = repartition_with_salt(
            df.withColumn(self._day, day_expr), self._day, [self._time]
        )
        staging_path = self._storage.new_folder(f"{self._path}/_staging", "load")
        partitioned_df.write.partitionBy(self._day).parquet(staging_path)
        days = [
            partition_dir.partition("=")[2]
            for partition_dir in self._storage.names(staging_path)
        ]
        self._storage.write_json(f"{staging_path}/_days.json", days)
        return staging_path

    def _register_days(self, days: list[str], load_no: int) -> None:
        partition_specs = " ".join(
            f"PARTITION ({quote_name(self._day)} = {to_sql_literal(day)}, load_no = {int(load_no)})"
            for day in days
        )
        if partition_specs:
            self._spark.sql(
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partition_specs}"
            )
