"""Tests for envelope encryption: master key rotation, crash recovery and data key destruction."""

import hashlib
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lakeveil import storage
from lakeveil.errors import ColumnListError, SettingsError
from lakeveil.functions.secret import Secret
from lakeveil.plans.data_keys import DataKeys, copy_under_data_keys
from lakeveil.plans.rotation import Keyring
from lakeveil.queries.keys import rotate_master_key
from lakeveil.sinks.target import Target
from lakeveil.sinks.versioned import VersionedTable
from tests.support import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    to_multiset,
    get_data_file_mtimes,
    run_with_crash_after,
    get_max_partition_fraction,
    read_all_bytes,
    read_parquet_as_text,
)

PEOPLE = [
    (f"{n}", [None, "", "a"][n % 3], text) for n, text in enumerate(EDGE_CASE_TEXTS)
]


def with_master_key_versions(keys, *versions):
    return replace(keys, masters=Keyring({n: Secret(f"made-up-{n}") for n in versions}))


def try_decrypt(ciphertext, master_secret):
    return F.try_aes_decrypt(
        F.unhex(ciphertext), F.lit(hashlib.sha256(master_secret.encode()).digest())
    )


@pytest.fixture
def keys(spark, tmp_path):
    return with_master_key_versions(
        DataKeys(VersionedTable(spark, f"{tmp_path}/keys"), "Team", Keyring({})), 1
    )


@pytest.fixture
def target(spark, tmp_path, keys):
    """Return a text target loaded with PEOPLE in two batches; the second adds a new key scope."""
    people_target = Target(f"{tmp_path}/people")
    for batch in (PEOPLE[:2], PEOPLE[2:]):
        people_df = spark.createDataFrame(
            batch, "row string, team string, wrapped_key string"
        )
        copy_under_data_keys(people_df, "wrapped_key", keys, people_target)
    return people_target


@pytest.mark.parametrize("steps", [1, 2, 99])
def test_master_key_rotation_is_resumable_and_leaves_data_files_unchanged(
    spark, keys, target, steps
):
    def decrypt_rows(*versions):
        return to_multiset(
            with_master_key_versions(keys, *versions).reveal(
                target.read(spark), ["wrapped_key"]
            )
        )

    data_mtimes = get_data_file_mtimes(target.path)
    data_bytes = read_all_bytes(target.path)
    old_keys = (
        keys.table.read()
        .select("wrapped_key", try_decrypt("wrapped_key", "made-up-1"))
        .collect()
    )
    assert (
        len({bytes(key) for _, key in old_keys if len(key) == 32}) == len(old_keys) == 3
    )

    run_with_crash_after(
        steps,
        lambda: with_master_key_versions(keys, 1, 2).change_master(files_per_step=1),
    )
    assert decrypt_rows(1, 2) == to_multiset(PEOPLE)
    assert with_master_key_versions(
        keys, 1, 2
    ).change_master().status == "complete" and decrypt_rows(2) == to_multiset(PEOPLE)
    assert (get_data_file_mtimes(target.path), read_all_bytes(target.path)) == (
        data_mtimes,
        data_bytes,
    )
    key_table_text = read_parquet_as_text(keys.table.path)
    assert not any(
        wrapped in key_table_text or key.hex() in key_table_text
        for wrapped, key in old_keys
    )
    key_mtimes = get_data_file_mtimes(keys.table.path)
    with_master_key_versions(keys, 2).change_master()
    assert get_data_file_mtimes(keys.table.path) == key_mtimes


def test_rejects_stale_master_key_and_missing_data_key(
    spark, keys, target, monkeypatch
):
    monkeypatch.setattr(storage, "_OWN_FOLDERS", set())
    assert with_master_key_versions(keys, 1, 2).change_master().status == "incomplete"
    new_scope_df = spark.sql("SELECT '99' AS row, 'new' AS team, 'Ada' AS wrapped_key")
    with pytest.raises(SettingsError, match="has been changed"):
        copy_under_data_keys(new_scope_df, "wrapped_key", keys, target)
    with pytest.raises(Exception, match="key is missing"):
        keys.reveal(target.read(spark), ["wrapped_key"]).collect()
    with pytest.raises(SparkRuntimeException, match="No data key"):
        with_master_key_versions(keys, 2).protect(
            new_scope_df, ["wrapped_key"]
        ).collect()
    with pytest.raises(ColumnListError):
        copy_under_data_keys(
            new_scope_df, "team", with_master_key_versions(keys, 2), target
        )


def test_destroying_key_makes_only_its_scope_unreadable(spark, keys, target):
    assert keys.destroy(spark.sql("SELECT string(NULL) AS team")).status == "complete"
    expected = [
        (row, team, None if team is None else text) for row, team, text in PEOPLE
    ]
    assert to_multiset(keys.reveal(target.read(spark), ["wrapped_key"])) == to_multiset(
        expected
    )


def test_handles_skewed_scope_when_keys_are_too_large_to_broadcast(
    spark, as_on_a_cluster, keys
):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS team", "string(id) AS name"
    )
    keys.issue(df)
    encrypted_df = keys.protect(df, ["name"])
    assert (
        get_max_partition_fraction(encrypted_df.dropna()) < 0.3
        and keys.table.read().count() == 20_001
    )
    assert to_multiset(keys.reveal(encrypted_df, ["name"])) == to_multiset(df)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_daily_keys_unwrap_only_with_new_master_key(spark, request, tables):
    dataset_dir = request.getfixturevalue(tables)
    df = rotate_master_key(spark, dataset_dir).withColumn(
        "key", try_decrypt("wrapped_key", "test-key-2")
    )
    decrypted_columns = [
        F.aes_decrypt(F.unhex(name), "key").cast("string").alias(name)
        for name in ("email_address", "ip_address")
    ]
    old_master_fails = (
        try_decrypt("wrapped_key", "test-key-1").isNull().alias("is_closed")
    )
    expected_sql = """
        SELECT login_id, loaded_at::DATE AS load_day, email_address, ip_address,
               2 AS master_version, email_address AS restored_email, true AS is_closed
        FROM profile_logins"""
    columns = [
        "login_id",
        "load_day",
        *decrypted_columns,
        "master_version",
        "restored_email",
        old_master_fails,
    ]
    assert_equals_sql(df.select(columns), expected_sql, dataset_dir)
    day_key_pairs = list(to_multiset(df.select("load_day", "key")))
    assert (
        len(dict(day_key_pairs))
        == len({key for _, key in day_key_pairs})
        == len(day_key_pairs)
    )
