"""Tests for reading multiline CSV files across arbitrary split boundaries."""

import csv
import gzip
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import settings
from pyspark.errors import PythonException

from lakeveil.errors import SourceError
from lakeveil.plans.copy import copy_table
from lakeveil.sinks.target import Target
from lakeveil.sources.csv import CsvSource
from tests.support import (
    TOKENIZER,
    to_multiset,
    get_max_partition_fraction,
    session_settings,
    read_parquet_as_text,
)


def reference_parse_csv(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def to_csv_text(rows, line_terminator="\r\n"):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def override_split_size(spark, split_bytes):
    file_options = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": 0,
        "maxPartitionNum": 8,
    }
    conf = {
        f"spark.sql.files.{name}": str(value) for name, value in file_options.items()
    }
    return session_settings(
        spark, conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )


def test_reads_one_file_in_parallel_without_storing_plaintext(
    spark, as_on_a_cluster, tmp_path
):
    rows = [(str(n), f'Ada\n"{n}"\r\n' * (n % 4)) for n in range(4000)]
    (tmp_path / "large.csv").write_text(
        to_csv_text([("id", "note"), *rows]), newline=""
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'ID,Note\n-1,"a\nb"\n'))
    (tmp_path / "void.csv").write_text("")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = CsvSource(str(tmp_path)).read(spark)
        assert (
            to_multiset(df) == to_multiset([*rows, ("-1", "a\nb")])
            and get_max_partition_fraction(df) < 0.12
        )
    (scratch_dir,) = set(checkpoint_dir.glob("*")) - paths_before
    assert "Ada" not in read_parquet_as_text(
        scratch_dir
    ) and b"Ada\n".hex() not in read_parquet_as_text(scratch_dir)
    with pytest.raises(PythonException, match="split anew"):
        df.select("id").collect()


@pytest.mark.parametrize("split_bytes", [20, 10_000])
def test_unterminated_quote_fails_without_publishing(spark, tmp_path, split_bytes):
    (tmp_path / "a.csv").write_text('id,name\n1,"Ada\n' + "2,Bo\n" * 50)
    source = CsvSource(f"{tmp_path}/a.csv")
    target = Target(f"{tmp_path}/out")
    with override_split_size(spark, split_bytes), pytest.raises(
        SourceError, match="never closes"
    ) as exc_info:
        copy_table(spark, source, "name", TOKENIZER, target)
    assert "Ada" not in str(exc_info.value) and not target.exists(spark)


@pytest.mark.parametrize("split_bytes", [20, 150, 10_000])
def test_oversized_record_fails_for_any_split_size(spark, tmp_path, split_bytes):
    (tmp_path / "a.csv").write_text('id,name\n1,"' + "Ada\n" * 50 + '"\n')
    with override_split_size(spark, split_bytes), pytest.raises(
        Exception, match="over 100 bytes"
    ) as exc_info:
        CsvSource(str(tmp_path), max_record_bytes=100).read(spark).collect()
    assert "Ada\n" not in str(exc_info.value)


def test_requires_header_and_renames_blank_or_duplicate_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(SourceError, match="header"):
        CsvSource(str(tmp_path)).read(spark)
    (tmp_path / "a.csv").write_text("cells,,name,NAME")
    df = CsvSource(str(tmp_path)).read(spark)
    assert df.columns == ["cells", "_c1", "name2", "NAME3"] and df.isEmpty()
