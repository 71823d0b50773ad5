"""Envelope encryption of logins with daily data keys: master key rotation and crypto-shredding."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.functions.secret import Secret
from lakeveil.plans.data_keys import DataKeys, copy_under_data_keys
from lakeveil.plans.rotation import Keyring
from lakeveil.queries.dataset import (
    EXAMPLE_KEY,
    LOGIN_SENSITIVE,
    Workspace,
    load_repartitioned,
)
from lakeveil.sinks.versioned import VersionedTable

_RETENTION_DAYS = 60


def rotate_master_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write logins under master key 1, rotate to key 2, and decrypt the emails without key 1."""
    encrypted_df, data_keys = _build_encrypted_logins(spark, data_dir)
    replace(data_keys, masters=_make_master_keyring(1, 2)).change_master()
    data_keys = replace(data_keys, masters=_make_master_keyring(2))
    df = data_keys.with_wrapped_key(encrypted_df).withColumn(
        "restored_email", F.col("email_address")
    )
    return data_keys.reveal(df, ["restored_email"])


def expire_data_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destroy the data keys for all but the last 60 days of loads, then decrypt what remains."""
    encrypted_df, data_keys = _build_encrypted_logins(spark, data_dir)
    max_load_day = encrypted_df.agg(F.max("load_day")).scalar()
    data_keys.destroy(
        encrypted_df.filter(F.date_diff(max_load_day, "load_day") >= _RETENTION_DAYS)
    )
    return data_keys.reveal(encrypted_df, LOGIN_SENSITIVE)


EXPIRE_DATA_KEYS_SQL = f"""
    SELECT login_id, load_day, CASE WHEN is_kept THEN email_address END AS email_address,
           CASE WHEN is_kept THEN ip_address END AS ip_address
    FROM (SELECT *, loaded_at::DATE AS load_day,
                 max(loaded_at::DATE) OVER () - loaded_at::DATE < {_RETENTION_DAYS} AS is_kept
          FROM profile_logins)"""


def _build_encrypted_logins(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataKeys]:
    workspace = Workspace(spark)
    load_day = F.col("loaded_at").cast("date").alias("load_day")
    logins = load_repartitioned(spark, data_dir, "profile_logins")
    data_keys = DataKeys(
        VersionedTable(spark, workspace.path("keys")),
        "load_day",
        _make_master_keyring(1),
    )
    target = workspace.folder("logins")
    df = logins.select("login_id", load_day, *LOGIN_SENSITIVE)
    copy_under_data_keys(df, LOGIN_SENSITIVE, data_keys, target)
    return target.read(spark), data_keys


def _make_master_keyring(*versions: int) -> Keyring:
    return Keyring(
        {version: Secret(f"{EXAMPLE_KEY}-{version}") for version in versions}
    )
