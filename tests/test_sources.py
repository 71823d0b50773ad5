"""Tests for reading databases, CSV files and export files with custom headers."""

import gzip
import uuid
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from lakeveil.sources.csv import CsvSource
from tests.support import EDGE_CASE_TEXTS, to_multiset


@pytest.fixture(scope="module")
def people(spark):
    ids = [None, *range(900), *range(10**15, 10**15 + 100)]
    rows = [
        (person_id, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)], date(9999, 12, 31))
        for i, person_id in enumerate(ids)
    ]
    return spark.createDataFrame(rows, "id long, name string, born date")


def test_csv_columns_are_read_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,name\r\n1,"Reed, ""Bo"""\r\n2,\r\n')
    (tmp_path / "b.csv").write_bytes(b'id,name\n03," two\nlines\\"\n')
    df = CsvSource(str(tmp_path)).read(spark)
    assert to_multiset(df) == to_multiset(
        [("1", 'Reed, "Bo"'), ("2", ""), ("03", " two\nlines\\")]
    )
    assert df.count() == 3 and to_multiset(df.select("id")) == to_multiset(
        zip(["1", "2", "03"])
    )


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("record", ["Reed, Ada,Oslo", "Ada"])
def test_malformed_csv_record_fails_without_leaking_data(
    spark, tmp_path, record, multiline
):
    (tmp_path / "a.csv").write_text(f"name,city\n{record}\n")
    with pytest.raises(SparkRuntimeException, match="a.csv") as exc_info:
        CsvSource(str(tmp_path), multiline).read(spark).select("city").collect()
    assert "Ada" not in str(exc_info.value)


def test_csv_files_with_different_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,city\nAda,Oslo\n")
    (tmp_path / "b.csv").write_text("city,name\nOslo,Ada\n")
    with pytest.raises(Exception, match="header does not conform"):
        CsvSource(str(tmp_path)).read(spark).collect()


def with_file_basename(df):
    return df.withColumn("file_id", F.substring_index("file_id", "/", -1))
