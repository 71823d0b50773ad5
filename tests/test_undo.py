"""Tests for rolling back runs and for consistent reads during concurrent writes and rollbacks."""

import itertools
import uuid
from pathlib import Path

import pytest

from lakeveil.__main__ import main
from lakeveil.errors import LayoutError, SettingsError
from lakeveil.plans.copy import copy_rows, copy_to_plain_delimited
from lakeveil.plans.undo import withdraw_run
from lakeveil.sinks.catalog import TableName
from lakeveil.sinks.formats import Parquet, PlainDelimited, QuotedCsv
from lakeveil.sinks.snapshots import read_run, read_whole_runs
from lakeveil.sinks.target import Target
from tests.support import (
    TOKENIZER,
    after_each_step,
    to_multiset,
    get_data_file_mtimes,
    run_with_crash_after,
    read_all_bytes,
)


def make_targets(base_dir, file_format=PlainDelimited()):
    table_name = TableName(f"lake_{uuid.uuid4().hex}", "people")
    target = Target(
        f"{base_dir}/{table_name.database} 100%/people", table_name, file_format
    )
    return target, Target(f"{target.path}_aside", None, Parquet())


def make_source_df(spark, run_id, *extra_exprs):
    """Return a two-partition DataFrame where each partition has a row containing the delimiter."""
    exprs = (
        f"'{run_id}' AS run",
        "if(id % 2 = 0, 'a,b', 'Oslo') AS city",
        "'Ada' AS name",
    )
    return spark.range(0, 4, numPartitions=2).selectExpr(*exprs, *extra_exprs)


def append(spark, targets, run_id):
    copy_to_plain_delimited(
        make_source_df(spark, run_id), "name", TOKENIZER, *targets, run_id
    )


def collect_run_ids(*dfs):
    return tuple("".join(sorted(row.run for row in df.collect())) for df in dfs)


def published(spark, target):
    new_session = spark.newSession()
    quarantines = target.read_with_quarantines(new_session)[1]
    return collect_run_ids(new_session.table(str(target.table)), *quarantines.values())


def test_run_visibility_is_atomic_across_target_and_quarantine(spark, tmp_path):
    targets, snapshots = make_targets(tmp_path), []
    append(spark, targets, "1")
    with after_each_step(
        lambda: snapshots.append(collect_run_ids(*read_whole_runs(spark, *targets)))
    ):
        append(spark, targets, "2")
        withdraw_run(spark, targets[0], "1")
    states = [state for state, _ in itertools.groupby(snapshots)]
    assert states == [("11", "11"), ("1122", "1122"), ("22", "22")]


def test_run_committed_between_file_listings_is_excluded(spark, tmp_path, monkeypatch):
    targets = make_targets(tmp_path)
    original_read = Target.read
    append(spark, targets, "1")

    def read_with_concurrent_write(self, session):
        df = original_read(self, session)
        append(spark, targets, "2")
        return df

    monkeypatch.setattr(Target, "read", read_with_concurrent_write)
    assert collect_run_ids(*read_whole_runs(spark, *targets)) == ("11", "11")


def test_rollback_resumes_after_crash_at_every_step(spark, tmp_path):
    target, quarantine = targets = make_targets(tmp_path)
    for run_id in "123":
        append(spark, targets, run_id)
    assert collect_run_ids(*read_run(spark, "2", *targets)) == ("22", "22")
    file_count = len(get_data_file_mtimes(tmp_path))
    crash_count = 0
    while run_with_crash_after(1, lambda: withdraw_run(spark, target, "2")):
        if not crash_count:
            with pytest.raises(LayoutError, match="settle it first"):
                target.rewrite(target.read(spark), f"{tmp_path}/retired")
        crash_count += 1
    assert collect_run_ids(spark.table(str(target.table)), quarantine.read(spark)) == (
        "1133",
        "1133",
    )
    assert crash_count > 3 and len(get_data_file_mtimes(tmp_path)) == file_count
    archive_dirs = withdraw_run(spark, target, "2")
    assert len(archive_dirs) == 2 and all(
        get_data_file_mtimes(path.removeprefix("file:")) for path in archive_dirs
    )
    with pytest.raises(SettingsError, match="withdrawn"):
        append(spark, targets, "2")
    with pytest.raises(SettingsError, match="no finished run"):
        read_run(spark, "2", target)


def test_rollback_isolates_targets_sharing_quarantine_and_run_id(spark, tmp_path):
    (target, quarantine), (other_target, _) = make_targets(tmp_path), make_targets(
        tmp_path
    )
    for label, sink in (("1", target), ("2", other_target)):
        copy_to_plain_delimited(
            make_source_df(spark, label), "name", TOKENIZER, sink, quarantine, "day/1*"
        )
    withdraw_run(spark, target, "day/1*")
    assert collect_run_ids(
        *(sink.read(spark) for sink in (target, other_target, quarantine))
    ) == ("", "22", "22")


@pytest.mark.parametrize("has_table", [True, False])
def test_rollback_fails_after_rows_are_rewritten(spark, tmp_path, has_table):
    target = (
        make_targets(tmp_path, QuotedCsv())[0]
        if has_table
        else Target(f"{tmp_path}/people")
    )
    copy_rows(make_source_df(spark, "0").limit(0), "name", TOKENIZER, target, "empty")
    copy_rows(make_source_df(spark, "1"), "name", TOKENIZER, target, "1")
    withdraw_run(spark, target, "empty")
    assert collect_run_ids(*read_run(spark, "1", target)) == ("1111",)
    target.rewrite(target.read(spark), f"{tmp_path}/retired")
    with pytest.raises(LayoutError, match="rewritten"):
        withdraw_run(spark, target, "1")
    with pytest.raises(SettingsError, match="no finished run"):
        withdraw_run(spark, target, "unknown")
    assert collect_run_ids(*read_whole_runs(spark, target)) == ("1111",)


def test_cli_rolls_back_copy_of_export_with_malformed_record(spark, tmp_path):
    # Synthetic export whose second record deliberately has an extra field.
    (tmp_path / "export.csv").write_text('name,note\nAda,"two\nlines"\nHidden,x,y\n')
    config_path = tmp_path / "job.properties"
    config_path.write_text(f"""text.filepath={tmp_path}/export.csv
        text.format=multiline
        text.ragged=quarantine
        EncryptColumnNames=name
        service.url=stand-in:digest
        ApplicationID=5
        hdfs.path={tmp_path}/lake
        JDBC.target.databasename=crm
        JDBC.target.tablename=people""")
    target = Target(f"{tmp_path}/lake/crm/people")
    quarantine = Target(f"{target.path}.quarantine/lines", None, Parquet())
    assert main([str(config_path), "--run-id", "1"]) == 0
    assert to_multiset(target.read(spark).select("note")) == to_multiset(
        [("two\nlines",)]
    )
    assert to_multiset(quarantine.read(spark).select("line_no")) == to_multiset([(4,)])
    assert b"Hidden" not in read_all_bytes(tmp_path / "lake")

    assert [
        main([str(config_path), "--undo", "--run-id", run_id]) for run_id in "211"
    ] == [2, 0, 0]
    assert target.read(spark).isEmpty() and quarantine.read(spark).isEmpty()
    with pytest.raises(SystemExit):
        main([str(config_path), "--undo", "--run-id", "1", "--preview"])
