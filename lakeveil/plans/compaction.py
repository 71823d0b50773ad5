"""Compact and deduplicate a target directory that repeated runs have appended to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from lakeveil.functions.names import column, quote_name
from lakeveil.functions.text import from_text
from lakeveil.operators.skew import skew_join
from lakeveil.plans.copy import require_outside_target
from lakeveil.sinks.target import Target

_LANDING_COL = "__landing"


def get_latest_rows(
    df: DataFrame, key_col: str, loaded_at_col: str, loaded_at_type: DataType
) -> DataFrame:
    """Return the distinct rows from the latest load of each non-null key.

    If ``loaded_at_col`` is stored as a string, it is parsed as ``loaded_at_type`` for comparison,
    so run 10 sorts after run 9. An unparseable value is an error, as its row can't be ordered.
    """
    loaded_at = column(loaded_at_col)
    if isinstance(df.schema[loaded_at_col].dataType, StringType):
        parse_error = F.raise_error(
            F.lit(f"A cell of {loaded_at_col} is no {loaded_at_type.simpleString()}.")
        )
        loaded_at = F.when(
            loaded_at.isNotNull(),
            F.coalesce(from_text(loaded_at, loaded_at_type), parse_error),
        )
    join_key = F.struct(column(key_col).alias("key"), loaded_at.alias("at")).alias(
        _LANDING_COL
    )
    keyed_df = df.filter(column(key_col).isNotNull()).select("*", join_key)
    last_load_df = keyed_df.groupBy(f"{_LANDING_COL}.key").agg(
        F.max(f"{_LANDING_COL}.at").alias("at")
    )
    latest_df = skew_join(
        keyed_df,
        last_load_df.select(F.struct("*").alias(_LANDING_COL)),
        _LANDING_COL,
        "left_semi",
    )
    return latest_df.drop(_LANDING_COL).distinct()


def compact_target(
    spark: SparkSession,
    target: Target,
    key_col: str,
    loaded_at_col: str,
    loaded_at_type: DataType,
    quarantine: Target,
    retired_path: str,
) -> None:
    """Rewrite the target into a few files that contain only the latest rows for each key.

    Rows with a null key are quarantined. Readers see either the old rows or the new ones, and an
    interruption loses no data. See :meth:`Target.rewrite` for how the old directory and
    ``retired_path`` are handled.
    """
    require_outside_target(spark, target.path, quarantine.path)
    require_outside_target(spark, target.path, retired_path)
    target.settle(spark)
    df = target.read(spark)
    _quarantine_rows(df.filter(column(key_col).isNull()), quarantine)
    target.rewrite(
        get_latest_rows(df, key_col, loaded_at_col, loaded_at_type), retired_path
    )


def _quarantine_rows(df: DataFrame, quarantine: Target) -> None:
    """Quarantine rows with their source file name, skipping files an interrupted run handled."""
    spark = df.sparkSession
    tagged_df = df.withColumn("source_file", F.input_file_name())
    tagged_df = tagged_df.withColumn(
        "source_file", F.substring_index("source_file", "/", -1)
    )
    if quarantine.exists(spark):
        processed_files_df = quarantine.read(spark).select("source_file").distinct()
        unprocessed_df = skew_join(
            tagged_df, processed_files_df, "source_file", "left_anti"
        )
        tagged_df = unprocessed_df.select(*map(quote_name, tagged_df.columns))
    quarantine.append(tagged_df)
