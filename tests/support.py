"""Shared helpers for building test data and comparing results."""

import hashlib
import hmac
import itertools
import json
import tempfile
from collections import Counter
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakeveil.functions.secret import Secret
from lakeveil.operators.protect import Tokenizer
from lakeveil.service.client import RetryPolicy, ServiceClient
from lakeveil.service.protector import ServiceProtector
from lakeveil.service.standin import digest_service
from lakeveil.sinks import formats
from lakeveil.storage import Storage

TEST_KEY = "made-up-key"
SECRET = Secret(TEST_KEY)
TOKENIZER = Tokenizer(SECRET)
NO_BACKOFF_RETRY = RetryPolicy(attempts=3, first_pause_seconds=0)

# Synthetic values that expose bugs in quoting, trimming, escaping or null handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "ends with a break\n",
    "back\\slash",
    "ends with a backslash\\",
    "\\N",
    "null",
    "#no comment",
    "﻿byte order mark",
    'nul\x00"after',
    "tab\tstop",
    "Zoë",
    "Zoë",
    "İSTANBUL",
    "日本語😀",
    "next line\x85",
]


def token(text):
    """Compute the expected HMAC-SHA256 token for a string without using Spark."""
    return (
        None
        if text is None
        else hmac.new(TEST_KEY.encode(), text.encode(), "sha256").hexdigest()
    )


def answer(column, text):
    """Compute the digest that the stub behind :func:`service` would return, without calling it."""
    return (
        None
        if text is None
        else hashlib.sha256(f"7:people:{column}:{text}".encode()).hexdigest()
    )


def service(transport=digest_service, **limits):
    """Build a ``ServiceProtector`` that calls ``transport`` with no retry backoff."""
    return ServiceProtector(
        ServiceClient(transport, "7", "people", retries=NO_BACKOFF_RETRY, **limits)
    )


class RecordingService:
    """Stub service that records every request in a directory shared by all Spark tasks."""

    def __init__(self, directory):
        self.folder = str(directory)
        Path(directory).mkdir()

    def __call__(self, body):
        with tempfile.NamedTemporaryFile("w", dir=self.folder, delete=False) as file:
            file.write(body)
        return digest_service(body)

    def requests(self):
        """Return all requests recorded so far."""
        return [json.loads(path.read_text()) for path in Path(self.folder).iterdir()]

    def cells(self):
        """Count how many times each value has been sent."""
        records = [
            record for request in self.requests() for record in request["RECORDS"]
        ]
        return Counter(value for record in records for value in record.values())


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows):
    """Convert the rows of a DataFrame, Arrow table or list to a multiset of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    return Counter(
        map(_to_hashable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_equals_sql(df, sql, data_dir, json_columns=()):
    """Assert that ``df`` matches the DuckDB query result, ignoring row order and JSON formatting."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert actual.column_names == expected.column_names

    def normalize_rows(table):
        return [
            [
                (
                    json.dumps(json.loads(value), sort_keys=True)
                    if name in json_columns and value
                    else value
                )
                for name, value in row.items()
            ]
            for row in table.to_pylist()
        ]

    assert to_multiset(normalize_rows(actual)) == to_multiset(normalize_rows(expected))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def read_all_bytes(directory):
    """Concatenate the contents of all files under a directory, to check for leaked values."""
    return b"".join(
        path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    )


def get_data_file_mtimes(directory):
    """Map each data file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def read_parquet_as_text(directory):
    """Read all Parquet files under a directory, including hidden ones, into a single string."""
    files = Path(directory).rglob("*.parquet")
    return " ".join(
        str(pq.read_table(path, partitioning=None).to_pylist()) for path in files
    )


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session configs, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


class SimulatedCrash(BaseException):
    """Simulates a driver crash. Extends ``BaseException`` to bypass ``except Exception`` handlers."""


@contextmanager
def after_each_step(action):
    """Call ``action`` after every write, rename and catalog change within the context."""

    def with_hook(func, should_trigger=lambda *args: True):
        def wrapper(*args, **kwargs):
            result = func(*args, **kwargs)
            if should_trigger(*args):
                action()
            return result

        return wrapper

    def is_ddl(_, statement):
        return statement.startswith(("CREATE", "ALTER", "DROP"))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Storage, "move", with_hook(Storage.move))
        patch.setattr(
            formats.FileFormat, "append", with_hook(formats.FileFormat.append)
        )
        patch.setattr(formats, "take_definition", with_hook(formats.take_definition))
        patch.setattr(SparkSession, "sql", with_hook(SparkSession.sql, is_ddl))
        yield


def run_with_crash_after(num_steps, job):
    """Run ``job``, injecting a crash after ``num_steps`` steps, and return whether it crashed."""
    step_counter = itertools.count(1)

    def maybe_crash():
        if next(step_counter) >= num_steps:
            raise SimulatedCrash

    with suppress(SimulatedCrash), after_each_step(maybe_crash):
        job()
        return False
    return True
