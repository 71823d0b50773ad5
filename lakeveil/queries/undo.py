"""Queries that roll back accidental runs. Each returns the rows visible after the rollback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.operators.columns import stringify
from lakeveil.plans.copy import copy_to_plain_delimited
from lakeveil.plans.refresh import refresh_table
from lakeveil.plans.undo import undo_refresh, withdraw_run
from lakeveil.queries import sql
from lakeveil.queries.dataset import Workspace, load_repartitioned, make_stub_protector
from lakeveil.sinks.formats import Parquet, PlainDelimited
from lakeveil.sinks.snapshots import read_whole_runs
from lakeveil.sinks.target import Target

_SENSITIVE = ["last_name", "email_address"]
_COLUMNS = ["id", "city", *_SENSITIVE]
_DESTINATION_SELECT_SQL = rf"""
    CASE WHEN regexp_matches(city, '[,\r\n]') OR city = '\N' THEN 'quarantine' ELSE 'table' END
        AS place, id::VARCHAR AS id, city, {sql.service_protected_columns("profiles", _SENSITIVE)}"""


def undo_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profiles, overwrite them with the change log by mistake, then roll back."""
    target = _make_profiles_target(Workspace(spark))
    protector = make_stub_protector("profiles")
    profiles, changes = _load_extracts(spark, data_dir)
    refresh_table(profiles, _SENSITIVE, protector, target, "profiles")
    refresh_table(changes, _SENSITIVE, protector, target, "mistake")
    undo_refresh(spark, target, "mistake")
    return _union_table_and_quarantine(
        spark.table(str(target.table)), target.read_with_quarantines(spark)[1]["rows"]
    )


UNDO_TABLE_REFRESH_SQL = f"SELECT {_DESTINATION_SELECT_SQL} FROM person_profiles"


def withdraw_appended_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the changes with the wrong table label, then the correct one; roll back the bad run.

    The table and its quarantine end up with the profiles and the correctly protected changes.
    """
    workspace = Workspace(spark)
    target = _make_profiles_target(workspace)
    quarantine = Target(workspace.path("aside"), None, Parquet())
    profiles, changes = _load_extracts(spark, data_dir)
    runs = [
        ("1", profiles, "profiles"),
        ("2", changes, "changes"),
        ("3", changes, "profiles"),
    ]
    for run_id, df, table_label in runs:
        protector = make_stub_protector(table_label)
        copy_to_plain_delimited(df, _SENSITIVE, protector, target, quarantine, run_id)
    withdraw_run(spark, target, "2")
    return _union_table_and_quarantine(*read_whole_runs(spark, target, quarantine))


WITHDRAW_APPENDED_RUN_SQL = f"""
    SELECT {_DESTINATION_SELECT_SQL} FROM (
        SELECT id, city, last_name, email_address FROM person_profiles UNION ALL
        SELECT profile_id, city, last_name, email_address FROM profile_changes WHERE op <> 'D')"""


def _make_profiles_target(workspace: Workspace) -> Target:
    return workspace.table("profiles", PlainDelimited())


def _load_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    profiles = load_repartitioned(spark, data_dir, "person_profiles")
    changes = load_repartitioned(spark, data_dir, "profile_changes").filter("op != 'D'")
    return profiles.select(_COLUMNS), changes.withColumnRenamed(
        "profile_id", "id"
    ).select(_COLUMNS)


def _union_table_and_quarantine(
    table_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    published_df = table_df.select(F.lit("table").alias("place"), *_COLUMNS)
    rejected_df = quarantine_df.select(F.lit("quarantine").alias("place"), *_COLUMNS)
    return published_df.unionByName(stringify(rejected_df))
