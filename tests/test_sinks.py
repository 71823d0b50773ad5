"""Tests for targets, batch folders and versioned tables."""

import csv
import itertools
import subprocess
import sys
import uuid
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from lakeveil import storage
from lakeveil.errors import ConcurrentWriteError, LayoutError, SettingsError
from lakeveil.operators.checkpoints import ScratchTable, temporary_scratch
from lakeveil.operators.ranking import add_row_number
from lakeveil.sinks.batches import BatchFolder
from lakeveil.sinks.catalog import TableName
from lakeveil.sinks.formats import Parquet, PlainDelimited, QuotedCsv
from lakeveil.sinks.keyed import KeyedTable
from lakeveil.sinks.target import Target
from lakeveil.sinks.versioned import VersionedTable
from tests.support import EDGE_CASE_TEXTS, to_multiset, get_data_file_mtimes

DELIMITED_SAFE_TEXTS = [
    text
    for text in EDGE_CASE_TEXTS
    if text is None or not (set(text) & set(",\r\n") or text == "\\N")
]


@pytest.fixture
def name():
    return TableName(f"lake_{uuid.uuid4().hex}", "people")


def test_quoted_csv_round_trips_values_in_any_position(spark, tmp_path, name):
    pairs = list(itertools.product(EDGE_CASE_TEXTS, repeat=2))
    target = Target(
        str(tmp_path / "it's a folder"),
        name,
        QuotedCsv(rows_per_file=len(EDGE_CASE_TEXTS)),
    )
    target.append(
        spark.createDataFrame(pairs, "`a b` string, `select` string").coalesce(1)
    )
    assert (
        to_multiset(target.read(spark))
        == to_multiset(spark.table(str(name)))
        == to_multiset(pairs)
    )


def test_preserves_nulls_in_single_column_table(spark, tmp_path):
    target = Target(str(tmp_path))
    target.append(spark.createDataFrame(zip(EDGE_CASE_TEXTS), "a string"))
    assert to_multiset(target.read(spark)) == to_multiset(zip(EDGE_CASE_TEXTS))


def test_writes_standard_headerless_csv(spark, tmp_path):
    Target(str(tmp_path)).append(
        spark.sql("""SELECT 1 AS a, 'x,"y"\n' AS b, NULL AS c""")
    )
    (file,) = get_data_file_mtimes(tmp_path)
    with file.open(newline="") as lines:
        assert list(csv.reader(lines)) == [["1", 'x,"y"\n', ""]]


def test_plain_delimited_round_trips_values(spark, tmp_path, name):
    rows = [(str(i), text) for i, text in enumerate(DELIMITED_SAFE_TEXTS)]
    target = Target(str(tmp_path), name, PlainDelimited())
    target.append(spark.createDataFrame(rows, "n string, text string"))
    assert to_multiset(target.read(spark)) == to_multiset(rows)
    assert to_multiset(spark.table(str(name))) == to_multiset(rows)


@pytest.mark.parametrize("text", ["a,b", "a\nb", "a\r", "\\N"])
def test_plain_delimited_rejects_unrepresentable_values(spark, tmp_path, text):
    with pytest.raises(SparkRuntimeException, match="plain delimited"):
        Target(str(tmp_path), file_format=PlainDelimited()).append(
            spark.createDataFrame([(text,)], "a string")
        )
    assert not get_data_file_mtimes(tmp_path)


HIVE_SCRIPT = r"""
from pyspark.sql import SparkSession
from lakeveil.sinks.catalog import TableName
from lakeveil.sinks.formats import PlainDelimited, QuotedCsv
from lakeveil.sinks.target import Target

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
spark = spark.enableHiveSupport().getOrCreate()
rows = [("1", ""), ("2", None), ("3", ' "a\\b" ')]
for table, file_format in [("plain", PlainDelimited()), ("quoted", QuotedCsv())]:
    for _ in range(2):
        Target(table, TableName("lake", table), file_format).append(spark.createDataFrame(rows))
    assert sorted(map(tuple, spark.table(f"lake.{table}").collect())) == sorted(rows * 2)
    assert spark.catalog.getTable(f"lake.{table}").tableType == "EXTERNAL"
    target = Target(table, TableName("lake", table), file_format)
    for replacement in ("'4' AS _1, '' AS _2", "'5' AS other", "'6' AS other"):
        new_rows = spark.sql(f"SELECT {replacement}")
        target.rewrite(new_rows, "retired")
        target.append(new_rows)
        for session in (spark, spark.newSession()):
            stored = session.table(f"lake.{table}")
            assert (stored.columns, stored.collect()) == (new_rows.columns, new_rows.collect() * 2)
    assert spark.catalog.getTable(f"lake.{table}").tableType == "EXTERNAL"
assert "LazySimpleSerDe" in spark.sql("SHOW CREATE TABLE lake.plain AS SERDE").first()[0]
assert len(spark.catalog.listTables("lake")) == 2
"""


def test_append_and_rewrite_with_embedded_hive_metastore(tmp_path):
    root = Path(storage.__file__).parents[1]
    script = f"import sys; sys.path.insert(0, {str(root)!r})\n{HIVE_SCRIPT}"
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-3000:]


@pytest.mark.parametrize("file_format", [QuotedCsv(), PlainDelimited(), Parquet()])
def test_append_is_visible_immediately_and_drop_table_keeps_files(
    spark, tmp_path, name, file_format
):
    target = Target(str(tmp_path), name, file_format)
    target.append(spark.range(3))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    assert spark.table(str(name)).count() == 3
    target.append(spark.range(3))
    assert spark.table(str(name)).count() == 6
    assert initial_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    external_table = file_format.catalog_entries(spark, name)[-1]
    assert spark.catalog.getTable(str(external_table)).tableType == "EXTERNAL"
    spark.sql(f"DROP TABLE {external_table}")
    assert target.read(spark).count() == 6


def test_incompatible_append_fails_without_writing(spark, tmp_path, name):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    path = str(tmp_path / "t")
    other_path = str(tmp_path / "u")
    Target(path, name).append(df)
    mtimes_before = get_data_file_mtimes(tmp_path)
    incompatible_appends = [
        (Target(path, name), df.select("a")),
        (Target(path), df.select("b", "a")),
        (Target(path, file_format=PlainDelimited()), df),
        (Target(other_path, name), df),
    ]
    for target, incoming_df in incompatible_appends:
        with pytest.raises(LayoutError):
            target.append(incoming_df)
    assert (
        get_data_file_mtimes(tmp_path) == mtimes_before
        and not Path(other_path).exists()
    )


def test_validates_format_of_preexisting_table(spark, tmp_path, name):
    spark.sql(f"CREATE DATABASE {name.database}")
    spark.sql(f"CREATE TABLE {name} (id string) USING json LOCATION '{tmp_path}'")
    with pytest.raises(LayoutError, match="stored as csv"):
        Target(str(tmp_path), name).append(spark.range(1))


def test_adopts_folder_written_by_another_tool(spark, tmp_path, name):
    (tmp_path / "old.txt").write_text("1,\\N\n2,\n")
    target = Target(str(tmp_path), name, PlainDelimited())
    with pytest.raises(LayoutError):
        target.read(spark)
    target.adopt(spark, ["id", "city"])
    target.append(spark.sql("SELECT 3 AS id, 'Oslo' AS city"))
    assert to_multiset(target.read(spark)) == to_multiset(
        [("1", None), ("2", ""), ("3", "Oslo")]
    )
    assert spark.table(str(name)).count() == 3
    with pytest.raises(LayoutError):
        target.adopt(spark, ["id"])


def test_rejects_invalid_table_name_on_construction():
    with pytest.raises(SettingsError):
        TableName("lake", "x; DROP TABLE y")


def test_batch_is_published_once_and_invisible_until_committed(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    staged = folder.stage(spark.range(2))
    assert folder.read().isEmpty() and folder.numbers() == []
    folder.commit(10, staged, {"mark": 1})
    assert not folder.publish(10, spark.range(5)) and folder.publish(9, spark.range(1))
    assert folder.numbers() == [9, 10] and folder.note(10) == {"mark": 1}
    assert (
        to_multiset(folder.read())
        == to_multiset(spark.read.parquet(str(tmp_path)))
        == to_multiset([(0, 9), (0, 10), (1, 10)])
    )
    with pytest.raises(ConcurrentWriteError):
        folder.commit(10, folder.stage(spark.range(1)))
    with pytest.raises(LayoutError):
        folder.publish(11, spark.range(1).toDF("other"))


def test_readers_get_snapshot_isolation_and_conflicting_write_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    v1 = table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(v1, list(v1.folders), spark.range(5, 6))
    with pytest.raises(ConcurrentWriteError):
        table.replace(v1, [], spark.range(7, 8))
    assert to_multiset(snapshot_df) == to_multiset([(0,), (1,)]) and to_multiset(
        table.read()
    ) == to_multiset([(5,)])


def test_vacuum_deletes_only_files_written_by_current_run(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    v1 = table.append(spark.range(1).coalesce(1))
    (old_file,) = get_data_file_mtimes(tmp_path)
    monkeypatch.setattr(storage, "_OWN_FOLDERS", set())
    v2 = table.replace(v1, list(v1.folders), spark.range(1, 2).coalesce(1))
    v3 = table.replace(v2, list(v2.folders), spark.range(2, 3).coalesce(1))
    assert table.vacuum().pending_files == [str(old_file)]
    assert {file.parent.name for file in get_data_file_mtimes(tmp_path)} == {
        *v1.folders,
        *v3.folders,
    }
    assert not storage.Storage(spark, str(tmp_path)).discard(str(tmp_path))


def test_commit_manifest_does_not_list_untouched_files(spark, tmp_path):
    def measure_manifest_sizes(num_files):
        table = VersionedTable(spark, str(tmp_path / str(num_files)))
        version = table.append(spark.range(0, 40, numPartitions=num_files))
        (matched_file,) = table.files_of(table.read_with_file(version).filter("id = 0"))
        table.replace(
            version, [matched_file], table.read([matched_file]).filter("id > 0")
        )
        assert to_multiset(table.read()) == to_multiset(spark.range(1, 40))
        assert table.vacuum().status == "complete" and table.read().count() == 39
        return [
            path.stat().st_size
            for path in sorted(Path(table.path).glob("_versions/0*"))
        ]

    assert measure_manifest_sizes(40) == pytest.approx(measure_manifest_sizes(2), abs=4)


def test_rejects_append_with_different_protected_columns(spark, tmp_path):
    target = Target(str(tmp_path))
    df = spark.sql("SELECT 'a' AS one, 'b' AS two")
    target.append(df, ["TWO"])
    with pytest.raises(LayoutError):
        target.append(df, ["one", "two"])
    assert (
        target.protected_columns(spark) == ["two"] and target.read(spark).count() == 1
    )


@pytest.mark.parametrize("max_change_share", [0, 100])
def test_upsert_keeps_latest_row_per_key_with_or_without_compaction(
    spark, tmp_path, max_change_share
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "value string, key int, at int").coalesce(1)

    table = KeyedTable(spark, str(tmp_path), ["key"], ["at"], max_change_share)
    table.load(make_df(("old", 1, 1), ("new", 2, 9), ("only", 3, 1)))
    table.merge(make_df(("new", 1, 9), ("added", 4, 1)), batch_no=0)
    table.merge(make_df(("late", 1, 5), ("late", 2, 5)), batch_no=1)
    table.merge(make_df(("replayed", 1, 99)), batch_no=1)
    assert to_multiset(table.read()) == to_multiset(
        [("new", 1, 9), ("new", 2, 9), ("only", 3, 1), ("added", 4, 1)]
    )
    assert len(table.versions.current().folders) == (3 if max_change_share else 1)
    with pytest.raises(LayoutError):
        table.load(make_df())


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    scratch = ScratchTable(spark.range(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    (scratch_dir,) = {
        Path(file.removeprefix("file://")).parent for file in scratch.rows.inputFiles()
    }
    assert str(scratch_dir.parent) == checkpoint_dir and scratch.rows.count() == 3
    scratch.discard()
    assert not scratch_dir.exists()


def test_temporary_scratch_deletes_plaintext_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("lakeveil-scratch*"))
    with temporary_scratch():
        assert add_row_number(spark.sql("SELECT 'Ada' AS name"), ["name"]).first() == (
            1,
            "Ada",
        )
        assert set(checkpoint_dir.glob("lakeveil-scratch*")) > paths_before
    assert set(checkpoint_dir.glob("lakeveil-scratch*")) == paths_before
