"""Test single-pass, single-commit, exactly-once appends to a target and its quarantine tables."""

import gzip
import itertools
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from lakeveil.errors import LayoutError, SettingsError
from lakeveil.plans.copy import copy_rows, copy_to_plain_delimited
from lakeveil.plans.repair import evolve_target_schema
from lakeveil.sinks.catalog import TableName
from lakeveil.sinks.formats import Parquet, PlainDelimited
from lakeveil.sinks.runs import RunLog
from lakeveil.sinks.target import Target
from tests.support import (
    EDGE_CASE_TEXTS,
    TOKENIZER,
    SimulatedCrash,
    to_multiset,
    get_data_file_mtimes,
    run_with_crash_after,
    service,
    token,
)


def make_targets(base_dir):
    table_name = TableName(f"lake_{uuid.uuid4().hex}", "people")
    target = Target(
        f"{base_dir}/{table_name.database}/people", table_name, PlainDelimited()
    )
    return target, Target(
        f"{target.path}_aside", TableName(table_name.database, "aside"), Parquet()
    )


def copy(spark, target, quarantine, run_id, protector=TOKENIZER):
    source_df = spark.range(0, 12, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, 'a,b', 'Oslo') AS city", "concat('name', id) AS name"
    )
    return copy_to_plain_delimited(
        source_df, "name", protector, target, quarantine, run_id
    )


def read_stored_ids(spark, *targets):
    return sorted(
        int(row.id)
        for target in targets
        for row in spark.table(str(target.table)).collect()
    )


def test_retry_after_crash_at_any_step_writes_rows_exactly_once(spark, tmp_path):
    for num_steps in itertools.count(1):
        targets = make_targets(tmp_path)
        crashed = run_with_crash_after(
            num_steps, lambda: copy(spark, *targets, "first")
        )
        assert copy(spark, *targets, "first").rows_written == 8
        assert read_stored_ids(spark, *targets) == list(range(12))
        if not crashed:
            break
    mtimes = get_data_file_mtimes(tmp_path)
    assert (
        num_steps > 10
        and copy(spark, *targets, "first")
        and get_data_file_mtimes(tmp_path) == mtimes
    )
    for run_id in ("second", None):
        copy(spark, *targets, run_id)
    assert read_stored_ids(spark, *targets) == sorted([*range(12)] * 3)


def test_retry_of_failed_run_without_id_creates_no_duplicates(spark, tmp_path):
    targets = make_targets(tmp_path)
    with pytest.raises(PythonException):
        copy(spark, *targets, None, service(lambda body: "{}"))
    assert not any(target.exists(spark) for target in targets)
    copy(spark, *targets, None)
    assert read_stored_ids(spark, *targets) == list(range(12))


def test_next_writer_recovers_committed_but_unfinished_run(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    target, quarantine = make_targets(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(RunLog, "finish", crash)
        copy(spark, target, quarantine, "2024-01-01T00:00+00:00")
    with pytest.raises(
        SettingsError, match=r"Run 2024-01-01T00:00\+00:00 is unfinished"
    ):
        copy(spark, target, quarantine, None)
    with pytest.raises(LayoutError, match="settle it first"):
        target.rewrite(target.read(spark), f"{tmp_path}/retired")
    evolve_target_schema(
        spark, target, ["id", "city", "name"], "name,city", TOKENIZER, f"{tmp_path}/old"
    )
    assert read_stored_ids(spark, target, quarantine) == list(range(12))


def test_copy_rows_is_idempotent_per_run_id(spark, tmp_path):
    target = Target(f"{tmp_path}/people")
    for run_id in "aab":
        copy_rows(
            spark.sql("SELECT explode(array('Ada', NULL))"),
            "col",
            TOKENIZER,
            target,
            run_id,
        )
    assert to_multiset(target.read(spark)) == {(token("Ada"),): 2, (None,): 2}


def test_quarantine_preserves_values_and_types(spark, tmp_path):
    typed_values = (
        2**63 - 1,
        Decimal("1.50"),
        date(1500, 2, 28),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    )
    rows = [
        (text, *typed_values, b"\xff", {1: "a,b"}, "Ada") for text in EDGE_CASE_TEXTS
    ]
    schema = """`a.b` string, n long, pay decimal(9,2), day date, at timestamp_ntz, bytes binary,
        tags map<int,string>, note string"""
    target, quarantine = make_targets(tmp_path)
    source_df = spark.createDataFrame(rows, schema)
    copy_to_plain_delimited(source_df, "note", TOKENIZER, target, quarantine)
    expected = [(*row[:-2], '{"1":"a,b"}', token("Ada")) for row in rows]
    assert to_multiset(quarantine.read(spark).drop("quarantine_reason")) == to_multiset(
        expected
    )
    assert target.read(spark).isEmpty()
