"""Tests for maintenance jobs on an existing copy, with a crash injected at each commit step."""

import itertools
import json
import random
import uuid
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lakeveil import storage
from lakeveil.audits.reconcile import detect_misaligned_cells, reconcile_rows
from lakeveil.errors import LayoutError, SettingsError
from lakeveil.functions.secret import Secret
from lakeveil.operators.protect import Encryptor
from lakeveil.plans import repair
from lakeveil.plans.access import SubjectStore
from lakeveil.plans.compaction import compact_target
from lakeveil.plans.copy import copy_rows
from lakeveil.plans.daily import DailyTable
from lakeveil.plans.erasure import erase_subjects, read_receipts
from lakeveil.plans.incremental import copy_new_rows
from lakeveil.plans.mirror import ProtectedMirror
from lakeveil.plans.restore import find_damaged_cells, restore_table
from lakeveil.plans.resumable import copy_resumably
from lakeveil.plans.rotation import Keyring, rotate_key
from lakeveil.sinks.batches import BatchFolder
from lakeveil.sinks.catalog import TableName
from lakeveil.sinks.formats import Parquet, PlainDelimited, QuotedCsv
from lakeveil.sinks.target import Target
from lakeveil.sinks.versioned import VersionedTable
from lakeveil.storage import Storage
from tests.support import (
    SECRET,
    TOKENIZER,
    RecordingService,
    answer,
    to_multiset,
    get_data_file_mtimes,
    service,
    read_parquet_as_text,
    token,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stopping_at_move(number):
    """Crash a job just before rename `number` (zero-based). Renames commit every change."""
    move_counter = itertools.count()
    original_move = Storage.move

    def move_or_crash(storage, source, destination):
        if next(move_counter) >= number:
            raise SimulatedCrash
        original_move(storage, source, destination)

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(Storage, "move", move_or_crash)
        yield


@pytest.mark.parametrize("stop", range(5))
def test_resumed_copy_skips_committed_chunks(spark, tmp_path, stop):
    df = spark.range(90).selectExpr(
        "nullif(id div 2, 7) AS id", "string(id div 2) AS name"
    )
    path = str(tmp_path / "target")
    recorder = RecordingService(tmp_path / "requests")

    def run_copy(protector):
        return copy_resumably(
            df, "id", "name", protector, BatchFolder(spark, path), chunks=3
        )

    with stopping_at_move(stop):
        run_copy(service())
    committed_chunks = BatchFolder(spark, path).numbers()
    committed_row_count = (
        BatchFolder(spark, path).read().count() if committed_chunks else 0
    )

    assert run_copy(service(recorder)) == [
        chunk for chunk in range(3) if chunk not in committed_chunks
    ]
    assert recorder.cells().total() == 90 - committed_row_count
    expected = [(key, answer("name", name)) for key, name in df.collect()]
    assert to_multiset(BatchFolder(spark, path).read().drop("batch_no")) == to_multiset(
        expected
    )
    mtimes = get_data_file_mtimes(path)
    assert run_copy(service()) == [] and get_data_file_mtimes(path) == mtimes


def test_copy_chunked_by_file_does_not_reread_completed_files(spark, tmp_path):
    source_dir = tmp_path / "source"
    target = BatchFolder(spark, str(tmp_path / "target"))
    spark.range(0, 60, numPartitions=30).selectExpr("id", "id AS name").write.parquet(
        str(source_dir)
    )
    df = spark.read.parquet(str(source_dir))
    with stopping_at_move(3):
        copy_resumably(df, None, "name", TOKENIZER, target, chunks=2)
    assert target.numbers() == [0]

    copied_df = df.withColumn("file", F.col("_metadata.file_name")).join(
        target.read(), "id"
    )
    for (file,) in copied_df.select("file").distinct().collect():
        (source_dir / file).write_text(
            "corrupted on purpose, so that reading it would fail"
        )
    assert copy_resumably(df, None, "name", TOKENIZER, target, chunks=2) == [1]
    assert to_multiset(target.read().drop("batch_no")) == to_multiset(
        [(n, token(str(n))) for n in range(60)]
    )


def test_resumed_copy_rejects_changed_settings(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "id AS a", "id AS b")
    target = BatchFolder(spark, str(tmp_path))
    copy_resumably(df, "id", "a,b", TOKENIZER, target, chunks=2)
    with pytest.raises(LayoutError):
        copy_resumably(df, "id", "a", TOKENIZER, target, chunks=2)


@pytest.mark.parametrize(
    "loaded_at", ["id", "timestamp_micros(1730611800000000 + id * 1200000001)"]
)
def test_incremental_copy_loads_new_rows_and_keeps_watermark_on_crash(
    spark, tmp_path, loaded_at
):
    def run_copy(run_no, source_row_count):
        df = spark.range(source_row_count).selectExpr(
            f"{loaded_at} AS loaded_at", "string(id) AS name"
        )
        return copy_new_rows(
            df,
            "loaded_at",
            "name",
            TOKENIZER,
            BatchFolder(spark, str(tmp_path)),
            run_no,
        )

    assert run_copy(1, 0) == 0 and run_copy(2, 4) == 4
    with stopping_at_move(1):
        run_copy(3, 6)
    assert run_copy(4, 7) == 3
    mtimes = get_data_file_mtimes(tmp_path)
    assert (
        run_copy(4, 9) == 0
        and run_copy(5, 7) == 0
        and get_data_file_mtimes(tmp_path) == mtimes
    )
    expected = [(token(str(number)), 2 if number < 4 else 4) for number in range(7)]
    assert to_multiset(
        BatchFolder(spark, str(tmp_path)).read().drop("loaded_at")
    ) == to_multiset(expected)
    with pytest.raises(SettingsError):
        run_copy(3, 9)


@pytest.mark.parametrize("stop", range(4))
def test_daily_load_is_idempotent_and_leaves_other_partitions_unchanged(
    spark, tmp_path, stop
):
    def make_load_df(*timestamps):
        return spark.createDataFrame(zip(timestamps), "at timestamp_ntz")

    table = DailyTable(
        spark, str(tmp_path), TableName(f"lake_{uuid.uuid4().hex}", "t"), "at", "day"
    )
    table.add_load(make_load_df(datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2)), 1)
    initial_mtimes = get_data_file_mtimes(tmp_path)
    late_df = make_load_df(datetime(2024, 1, 2), None)
    with stopping_at_move(stop):
        table.add_load(late_df, 2)
    table.add_load(late_df, 2)
    table.add_load(late_df, 2)
    expected = [("2024-01-01", 1), ("2024-01-02", 1), ("2024-01-02", 2), ("unknown", 2)]
    assert to_multiset(table.read().drop("at")) == to_multiset(expected)
    expected_summary = [
        ("2024-01-01", 1, 0, 1),
        ("2024-01-02", 2, 1, 1),
        ("unknown", 1, 1, 0),
    ]
    assert to_multiset(table.summary("at", load_no=2).drop("min_token")) == to_multiset(
        expected_summary
    )
    assert initial_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    assert len(get_data_file_mtimes(tmp_path / "day=2024-01-01")) == 1


@pytest.mark.parametrize("stop", range(6))
def test_interrupted_compaction_loses_no_data_and_completes_on_retry(
    spark, tmp_path, stop
):
    target = Target(str(tmp_path / "target"))
    quarantine = Target(str(tmp_path / "quarantine"), file_format=Parquet())
    runs = [
        [("1", "old", 9), ("", "only", 9), (None, "lost", 9)],
        [("1", "a", 10), ("1", None, 10)] * 2,
    ]
    for rows in runs:
        target.append(
            spark.createDataFrame(rows, "id string, value string, run int").repartition(
                2
            )
        )
    expected = to_multiset([("1", "a", "10"), ("1", None, "10"), ("", "only", "9")])

    def compact():
        compact_target(
            spark, target, "id", "run", IntegerType(), quarantine, f"{tmp_path}/retired"
        )

    original_rows = to_multiset(target.read(spark))
    with stopping_at_move(stop):
        compact()
    assert to_multiset(target.read(spark)) in (original_rows, expected)
    compact()
    assert (
        to_multiset(target.read(spark)) == expected
        and len(get_data_file_mtimes(target.path)) == 1
    )
    assert to_multiset(quarantine.read(spark).drop("source_file")) == to_multiset(
        [(None, "lost", "9")]
    )


def test_cdc_merge_is_independent_of_batching_and_order(spark, tmp_path):
    def make_timestamp(second):
        return datetime(2024, 1, 1, 0, 0, second)

    change_log = [
        (1, 10, make_timestamp(1), "U", "first"),
        (1, 11, make_timestamp(2), "D", "ignored"),
        (2, 13, make_timestamp(1), "U", None),
        (2, 12, make_timestamp(1), "U", "loses the tie"),
        (4, 15, make_timestamp(1), "D", None),
        (4, 14, make_timestamp(2), "I", "back"),
    ]
    schema = "id long, change_id long, changed_at timestamp_ntz, op string, name string"
    for seed in range(2):
        mirror = ProtectedMirror(
            spark, str(tmp_path / str(seed)), "id", [], ["name"], TOKENIZER
        )
        mirror.load(
            spark.createDataFrame(
                [(1, "Ada"), (2, "Bob"), (3, "Cyd")], "id long, name string"
            )
        )
        shuffled_changes = random.Random(seed).sample(change_log * 2, 12)
        for start in range(0, 12, 3):
            mirror.merge(
                spark.createDataFrame(shuffled_changes[start : start + 3], schema)
            )
        assert to_multiset(mirror.read()) == to_multiset(
            [(2, None, 13), (3, token("Cyd"), None), (4, token("back"), 14)]
        )
    assert "Ada" not in read_parquet_as_text(
        tmp_path
    ) and "back" not in read_parquet_as_text(tmp_path)


KEYRING = Keyring({1: Secret("made-up-1"), 2: Secret("made-up-2")})


@pytest.mark.parametrize("stop", range(3))
def test_interrupted_key_rotation_keeps_rows_readable_and_completes_on_retry(
    spark, tmp_path, stop
):
    df = spark.range(0, 6, numPartitions=3).selectExpr(
        "id", "concat('plain', nullif(id, 2)) AS name"
    )
    table = VersionedTable(spark, str(tmp_path))
    table.append(KEYRING.encrypt(df, ["name"], 1))
    old_ciphertexts = [row.name for row in table.read().dropna().collect()]

    with stopping_at_move(stop):
        rotate_key(table, ["name"], KEYRING, 2, files_per_step=1)
    assert table.read().filter("key_version = 2").count() == 2 * stop
    assert to_multiset(
        KEYRING.decrypt(table.read(), ["name"]).drop("key_version")
    ) == to_multiset(df)

    assert rotate_key(table, ["name"], KEYRING, 2).status == "complete"
    assert to_multiset(
        Encryptor(KEYRING.secrets[2]).reveal(table.read(), ["name"]).drop("key_version")
    ) == to_multiset(df)
    assert not any(
        text in read_parquet_as_text(tmp_path) for text in ["plain", *old_ciphertexts]
    )
    version = table.current()
    assert rotate_key(table, ["name"], KEYRING, 2).status == "complete"
    assert table.current() == version


def test_key_rotation_does_not_overwrite_undecryptable_cells(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    version = table.append(
        KEYRING.encrypt(spark.sql("SELECT 'Ada' AS name"), ["name"], 1)
    )
    with pytest.raises(SparkRuntimeException, match="damaged, or its key is missing"):
        rotate_key(table, ["name"], Keyring({2: KEYRING.secrets[2]}), 2)
    assert table.current() == version


def test_restore_reports_corrupted_cells_and_decrypts_the_rest(spark):
    df = spark.sql(
        "SELECT 1L AS id, '' AS name, DATE '1984-02-29' AS born, array(1) AS marks"
    )
    encrypted_columns = ["name", "born", "marks"]
    encryptor = Encryptor(SECRET, bind_to="id")
    encrypted_df = encryptor.protect(df, encrypted_columns).withColumn("id", F.lit("1"))
    assert restore_table(
        encrypted_df, df.schema, encrypted_columns, encryptor
    ).first() == (*df.first(), [], True)
    corrupted_df = encrypted_df.withColumn("born", F.concat("born", F.lit("00")))
    restored_df = restore_table(corrupted_df, df.schema, encrypted_columns, encryptor)
    assert restored_df.first() == (1, "", None, [1], ["born"], False)
    assert to_multiset(find_damaged_cells(restored_df, "id")) == to_multiset(
        [(1, "born")]
    )


def test_access_requests_are_matched_or_reported_as_unanswered(spark):
    subject_store = SubjectStore(SECRET, "id", "email", ["email"])
    protected_df = subject_store.protect(
        spark.createDataFrame(
            [(1, "A@x "), (2, "a@x"), (3, " ")], "id int, email string"
        )
    )
    tickets_df = spark.createDataFrame(
        [(7, "a@X"), (8, "b@x"), (9, ""), (10, None)], "ticket_id int, email string"
    )
    assert to_multiset(subject_store.answer(protected_df, tickets_df)) == to_multiset(
        [(7, 1, "A@x "), (7, 2, "a@x")]
    )
    assert to_multiset(
        subject_store.unanswered(protected_df, tickets_df)
    ) == to_multiset([(8,), (9,), (10,)])


@pytest.mark.parametrize("stop", [1, 2, 3, 99])
def test_interrupted_erasure_keeps_unrelated_rows_and_completes_on_retry(
    spark, tmp_path, stop
):
    def create_table(name, schema, *rows_per_file):
        table = VersionedTable(spark, str(tmp_path / name))
        for rows in rows_per_file:
            table.append(spark.createDataFrame(rows, schema).coalesce(1))
        return table

    retained_logins = [(2, "kept"), (None, None), (2, None), (2, None)]
    profiles = create_table(
        "profiles", "id long, email_token string", [(1, "gone"), (2, "kept"), (3, None)]
    )
    erased_logins = [
        (1, "gone"),
        (1, "alias"),
        (1, None),
        (2, "gone"),
        (None, "guest"),
        (1, "guest"),
    ]
    logins = create_table(
        "logins",
        "profile_id long, email_token string",
        erased_logins + retained_logins,
        [(4, "alias")],
    )
    unaffected_file = next(
        Path(logins.path, "data", [*logins.current().folders][-1]).glob("part-*")
    )
    ticket_rows = [(1, "gone"), (2, "gone"), (3, "guest"), (4, None), (5, "unknown")]
    tickets_df = spark.createDataFrame(
        ticket_rows, "ticket_id long, email_token string"
    )
    receipts = BatchFolder(spark, str(tmp_path / "receipts"))

    with stopping_at_move(stop):
        erase_subjects(profiles, logins, tickets_df, receipts, 1)
    assert to_multiset(retained_logins) <= to_multiset(logins.read())
    assert (
        erase_subjects(profiles, logins, tickets_df, receipts, 1).status == "complete"
    )

    assert to_multiset(profiles.read()) == to_multiset([(2, "kept"), (3, None)])
    assert (
        to_multiset(logins.read()) == to_multiset([*retained_logins, (4, "alias")])
        and unaffected_file.exists()
    )
    assert "gone" not in read_parquet_as_text(
        tmp_path
    ) and "guest" not in read_parquet_as_text(tmp_path)
    expected_receipts = [(1, 1, 5), (2, 1, 5), (3, 0, 2), (4, 0, 0), (5, 0, 0)]
    assert to_multiset(receipts.read().drop("batch_no")) == to_multiset(
        expected_receipts
    )


def test_erasure_and_rotation_are_incomplete_until_old_files_are_deleted(
    spark, tmp_path, monkeypatch
):
    people_df = spark.createDataFrame(
        [(1, "gone"), (2, "kept")], "id long, email_token string"
    )
    profiles, logins, encrypted_table = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in "abc"
    )
    profiles.append(people_df.coalesce(1))
    logins.append(people_df.withColumnRenamed("id", "profile_id").coalesce(1))
    encrypted_table.append(KEYRING.encrypt(people_df, ["email_token"], 1).coalesce(1))
    previous_run_files = sorted(map(str, get_data_file_mtimes(tmp_path)))
    monkeypatch.setattr(storage, "_OWN_FOLDERS", set())

    ticket_rows = [(1, "gone"), (2, "unknown")]
    tickets_df = spark.createDataFrame(
        ticket_rows, "ticket_id long, email_token string"
    )
    receipts = BatchFolder(spark, f"{tmp_path}/receipts")

    def get_statuses():
        receipt_rows = (
            read_receipts(profiles, logins, receipts).orderBy("ticket_id").collect()
        )
        return [*(row.status for row in receipt_rows), encrypted_table.cleanup().status]

    erasure_result = erase_subjects(profiles, logins, tickets_df, receipts, 1)
    rotation_result = rotate_key(encrypted_table, ["email_token"], KEYRING, 2)
    assert (
        sorted(erasure_result.pending_files + rotation_result.pending_files)
        == previous_run_files
    )
    pending_manifests = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("*/_pending/0*"))
    ]
    assert pending_manifests == [[file] for file in previous_run_files]
    assert get_statuses() == ["incomplete", "complete", "incomplete"]
    for file in previous_run_files:
        Path(file).unlink()
    assert get_statuses() == ["complete"] * 3


def test_distinguishes_misaligned_cells_from_key_change_and_plaintext(spark):
    cell_generators = {
        "first": lambda key: f"cipher{key}",
        "consistent": lambda key: f"cipher{key if key else 'edited'}",
        "misplaced": lambda key: f"cipher{(key + 1) % 20}",
        "changed by a key": lambda key: f"other{key}",
        "changed to plaintext": lambda key: f"name{key % 3}",
    }
    rows = [
        (key, make_cell(key), run)
        for run, make_cell in enumerate(cell_generators.values())
        for key in range(20)
    ]
    target_df = spark.createDataFrame(rows, "id int, name string, run int")
    report = (
        detect_misaligned_cells(target_df, "id", ["name"], "run")
        .orderBy("run")
        .collect()
    )
    assert [row.verdict for row in report] == [
        scenario.split()[0] for scenario in cell_generators
    ]


def test_recopy_differences_repairs_missing_and_stale_rows(spark, tmp_path):
    schema = "id long, city string, name string"
    source_df = spark.createDataFrame(
        [(1, "a", "Ada"), (2, "b", "Bob"), (3, None, "Cyd")], schema
    )
    existing_df = spark.createDataFrame([(1, "a", "x"), (2, "old", "y")], schema)
    target = Target(f"{tmp_path}/target")
    recorder = RecordingService(tmp_path / "requests")
    target.append(existing_df.withColumn("at", F.lit("2024-01-01 00:00:00")))
    for now in ("2024-02-01 00:00:00", "2024-03-01 00:00:00"):
        repair.recopy_differences(
            source_df, "id", "name", service(recorder), target, "at", F.lit(now)
        )
    target_df = target.read(spark).withColumn("at", F.col("at").cast("timestamp_ntz"))
    reconciliation_df = reconcile_rows(source_df, target_df, "id", ["city"], "at")
    assert to_multiset(reconciliation_df.select("status")) == {("equal",): 3}
    assert recorder.cells() == {"Bob": 1, "Cyd": 1}


@pytest.mark.parametrize("stop", [2, 3, 99])
def test_leak_repair_protects_only_leaked_cells_even_after_crash(spark, tmp_path, stop):
    source_df = spark.createDataFrame(
        [("Ada", "x"), ("Ada", ""), (None, "y")], ["name", "tag"]
    )
    rows = [
        ("1", "Ada", "cipher"),
        ("1", "Ada", "cipher"),
        ("1", "ada", "Ada"),
        ("2", None, "y"),
    ]
    target = Target(f"{tmp_path}/target")
    recorder = RecordingService(tmp_path / "requests")
    target.append(spark.createDataFrame([*rows, ("2", "", "")], ["run", "name", "tag"]))

    def repair_leaks():
        protector = service(recorder)
        retired_path = f"{tmp_path}/retired"
        return repair.protect_leaked_cells(
            source_df, "name,tag", protector, target, "run", retired_path
        )

    with stopping_at_move(stop):
        assert to_multiset(repair_leaks()) == to_multiset(
            [("1", "name", 2), ("2", "tag", 1)]
        )
    assert target.read(spark).count() == 5
    repair_leaks()
    repaired_rows = [("1", answer("name", "Ada"), "cipher")] * 2 + [
        ("2", None, answer("tag", "y"))
    ]
    assert to_multiset(target.read(spark)) == to_multiset(
        [*repaired_rows, rows[2], ("2", "", "")]
    )
    assert set(recorder.cells()) == {"Ada", "y"}


@pytest.mark.parametrize(
    "file_format, stop", [(QuotedCsv(), 2), (QuotedCsv(), 3), (PlainDelimited(), 9)]
)
def test_schema_evolution_protects_each_cell_once(spark, tmp_path, file_format, stop):
    table_name = TableName(f"lake_{uuid.uuid4().hex}", "people")
    target = Target(f"{tmp_path}/t", table_name, file_format)
    recorder = RecordingService(tmp_path / "r")
    copy_rows(
        spark.sql("SELECT 1 AS id, '555' AS phone, 'Ada' AS name"),
        "name",
        service(),
        target,
    )
    new_schema_df = spark.sql("SELECT 2 AS id, 'Bob' AS name, '' AS phone, 'z' AS zip")

    def evolve_schema(columns=new_schema_df.columns, sensitive_columns="name,phone"):
        protector = service(recorder)
        retired_path = f"{tmp_path}/retired"
        return repair.evolve_target_schema(
            spark, target, columns, sensitive_columns, protector, retired_path
        )

    with stopping_at_move(stop):
        evolve_schema()
    evolve_schema()
    assert not evolve_schema() and set(recorder.cells()) == {"555"}
    migrated_row = ("1", None, answer("name", "Ada"), answer("phone", "555"))
    assert to_multiset(spark.table(str(table_name))) == to_multiset([migrated_row])
    copy_rows(new_schema_df, "name,phone", service(), target)
    appended_row = ("2", "z", answer("name", "Bob"), answer("phone", ""))
    assert to_multiset(spark.table(str(table_name))) == to_multiset(
        [migrated_row, appended_row]
    )
    for columns, sensitive_columns in (
        (new_schema_df.columns, "name"),
        (new_schema_df.columns[1:], "name,phone"),
    ):
        with pytest.raises(LayoutError):
            evolve_schema(columns, sensitive_columns)
