"""Tests for full table copies: written output, quarantined rows and rejected input."""

import json
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from lakeveil.__main__ import main
from lakeveil.errors import ColumnListError, LayoutError, RequestRefusedError
from lakeveil.plans import copy
from lakeveil.plans.applications import publish_per_application
from lakeveil.plans.related import PublishSpec, publish_related
from lakeveil.service.standin import digest_service
from lakeveil.sinks.catalog import TableName
from lakeveil.sinks.formats import Parquet, PlainDelimited
from lakeveil.sinks.target import Target
from lakeveil.sources.catalog import CatalogSource
from tests.support import (
    SECRET,
    TOKENIZER,
    answer,
    to_multiset,
    get_data_file_mtimes,
    service,
    session_settings,
    read_all_bytes,
    read_parquet_as_text,
    token,
)

PEOPLE = [
    (1, "Ada", "Oslo", Decimal("10.50")),
    (2, "Reed, Bo", "a,b", None),
    (3, None, None, Decimal(0)),
]


@pytest.fixture
def people(spark):
    return spark.createDataFrame(
        PEOPLE, "id long, name string, city string, balance decimal(12,2)"
    )


@pytest.fixture
def database():
    return f"lake_{uuid.uuid4().hex}"


@pytest.fixture
def target(tmp_path, database):
    return Target(str(tmp_path / "target"), TableName(database, "people"))


@pytest.fixture
def quarantine(tmp_path):
    return Target(str(tmp_path / "quarantine"), file_format=Parquet())


def test_copy_table_writes_string_columns_without_plaintext(
    spark, people, target, database
):
    spark.sql(f"CREATE DATABASE {database}_source")
    people.write.saveAsTable(f"{database}_source.people")
    source = CatalogSource(f"{database}_source", "people")
    report = copy.copy_table(spark, source, "NAME,", service(), target)

    written_df = spark.table(str(target.table))
    assert written_df.dtypes == [
        (name, "string") for name in ("id", "city", "balance", "name")
    ]
    ada_token = answer("name", "Ada")
    bo_token = answer("name", "Reed, Bo")
    assert to_multiset(written_df) == to_multiset(
        [
            ("1", "Oslo", "10.50", ada_token),
            ("2", "a,b", None, bo_token),
            ("3", None, "0.00", None),
        ]
    )
    assert report == copy.CopyReport(3, max(ada_token, bo_token))
    assert b"Ada" not in read_all_bytes(target.path)


def test_invalid_column_list_writes_nothing(people, target, tmp_path):
    with pytest.raises(ColumnListError):
        copy.copy_rows(people, "name,nmae", service(), target)
    assert not list(tmp_path.iterdir())


def test_service_failure_commits_no_files_or_table(spark, people, target, tmp_path):
    def fail_one_task(body):
        return "{}" if "Reed" in body else digest_service(body)

    with pytest.raises(PythonException):
        copy.copy_rows(people, "name", service(fail_one_task), target)
    assert not [
        path
        for path in get_data_file_mtimes(tmp_path)
        if "_temporary" not in path.parts
    ]
    assert not spark.catalog.tableExists(str(target.table))


def test_task_retries_do_not_lose_or_duplicate_rows(spark, target):
    def crash_on_first_attempt(body):
        if TaskContext.get().attemptNumber() == 0 and '999"' in body:
            raise SystemExit(1)
        return digest_service(body)

    df = spark.range(0, 4000, numPartitions=4).selectExpr("id", "string(id) AS name")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        report = copy.copy_rows(df, "name", service(crash_on_first_attempt), target)
    assert report.rows_written == 4000
    assert to_multiset(target.read(spark)) == to_multiset(
        [(str(n), answer("name", str(n))) for n in range(4000)]
    )


def test_every_source_row_is_written_or_quarantined(
    spark, people, tmp_path, quarantine
):
    target = Target(str(tmp_path / "out"), file_format=PlainDelimited())
    copy.copy_to_plain_delimited(
        people.drop("balance"), "name", service(), target, quarantine
    )
    assert to_multiset(target.read(spark)) == to_multiset(
        [("1", "Oslo", answer("name", "Ada")), ("3", None, None)]
    )
    assert to_multiset(quarantine.read(spark)) == to_multiset(
        [(2, "a,b", "city: comma", answer("name", "Reed, Bo"))]
    )


def test_rejected_row_does_not_block_other_rows(
    spark, people, target, quarantine, tmp_path
):
    def reject_one_row(body):
        if "Reed" in body:
            raise RequestRefusedError("refused")
        return digest_service(body)

    copy.copy_quarantining_rejected(
        people.coalesce(1), "id", "name", service(reject_one_row), target, quarantine
    )
    assert to_multiset(target.read(spark).select("id", "name")) == to_multiset(
        [("1", answer("name", "Ada")), ("3", None)]
    )
    assert to_multiset(quarantine.read(spark)) == to_multiset([(2, "refused")])
    status_df = copy.read_written_and_quarantined(
        spark, "id", target, quarantine
    ).select("id", "status")
    assert to_multiset(status_df) == to_multiset(
        [("1", "written"), ("2", "held"), ("3", "written")]
    )
    assert b"Reed" not in read_all_bytes(tmp_path)


def test_publish_related_validates_all_tables_before_writing(
    people, tmp_path, quarantine
):
    def make_specs(second_sensitive_columns):
        return {
            "first": PublishSpec(people, "name", Target(str(tmp_path / "first"))),
            "second": PublishSpec(
                people, second_sensitive_columns, Target(str(tmp_path / "second"))
            ),
        }

    for invalid_columns in ("name,nmae", "city"):
        with pytest.raises(ColumnListError):
            publish_related(
                make_specs(invalid_columns), TOKENIZER, "name", "first", quarantine
            )
    assert not list(tmp_path.iterdir())


def test_publish_related_rejects_changed_sensitive_columns(
    people, tmp_path, quarantine
):
    def publish(sensitive_columns):
        df = people.select("id", "city", "name")
        target = Target(str(tmp_path / "first"))
        specs = {"first": PublishSpec(df, sensitive_columns, target)}
        publish_related(specs, TOKENIZER, "name", "first", quarantine)

    publish("city,name")
    with pytest.raises(LayoutError, match="protects"):
        publish("name")


def test_each_application_gets_its_own_partition_and_tokens(people, tmp_path):
    df = people.filter("id = 1").select("id", "name")
    published_df = publish_per_application(
        df, "name", SECRET, ["5", "05", "a/b", "5"], "t", str(tmp_path / "out")
    )
    assert to_multiset(published_df) == to_multiset(
        [(app, 1, token(f"{app}:t:name:Ada")) for app in ("5", "05", "a/b")]
    )
    assert len(list((tmp_path / "out").glob("application_id=*"))) == 3
    assert "Ada" not in read_parquet_as_text(tmp_path)


def job(**overrides):
    defaults = {
        "storage_type": "text",
        "db_type": "",
        "application_id": "7",
        "table_label": "people",
    }
    return (
        defaults
        | {
            "target_database": "db",
            "target_table": "t",
            "encrypt_column_names": "name",
        }
        | overrides
    )


@pytest.fixture
def settings_file(tmp_path):
    """Create a sample CSV and return a function that writes job settings and returns their path."""
    csv_lines = ["id,Name,note", "1,Ada,", "2,,\\N", '3,"Bob",x,surplus', "4,short"]
    (tmp_path / "export.csv").write_text("\n".join(csv_lines))

    def write_settings(*extra_lines):
        base_lines = [
            "# A comment.",
            f"hdfs.path={tmp_path}/lake/",
            f"text.filepath = {tmp_path}/export.csv",
            "storage.type=Text",
            "ApplicationID=7",
            "Migration.Tablename=people",
            "JDBC.target.databasename=db",
            "JDBC.target.tablename=t",
            "EncryptColumnNames=Name,",
        ]
        (tmp_path / "job.properties").write_text("\n".join([*base_lines, *extra_lines]))
        return str(tmp_path / "job.properties")

    return write_settings


def parse_last_outcome(capsys):
    return json.loads(capsys.readouterr().out.splitlines()[-1])


def test_preview_and_invalid_settings_write_nothing(
    spark, settings_file, tmp_path, capsys
):
    assert main([settings_file(), "--stand-in"]) == 0
    stdout = capsys.readouterr().out
    assert (
        answer("name", "Ada")[:15] in stdout
        and "Ada" not in stdout
        and "previewed" in stdout
    )
    assert main([settings_file("EncryptColumnNames=nmae"), "--stand-in"]) == 2
    expected_errors = {
        "": "APIJarIP",
        "a=\\u12": "Line 10",
        "service.max_records: 0": "above 0",
    }
    for line, message in expected_errors.items():
        with pytest.raises(SystemExit):
            main([settings_file(line)])
        assert message in capsys.readouterr().err
    assert not (tmp_path / "lake").exists()
