"""Tests for replacing a table's files: visibility to other sessions at each step, and retries."""

import itertools
import uuid
from pathlib import Path

import pytest
from pyspark.sql.types import IntegerType
from lakeveil.plans import repair
from lakeveil.plans.compaction import compact_target
from lakeveil.plans.copy import copy_rows
from lakeveil.sinks.catalog import TableName
from lakeveil.sinks.formats import Parquet, PlainDelimited, QuotedCsv
from lakeveil.sinks.target import Target
from tests.support import (
    TOKENIZER,
    after_each_step,
    to_multiset,
    token,
)


def make_target(base_dir, file_format=PlainDelimited()):
    table_name = TableName(f"Lake_{uuid.uuid4().hex}", "People")
    return Target(
        f"{base_dir}/{table_name.database} 100%/people", table_name, file_format
    )


def make_source_df(spark, run_id, extra_columns_sql=""):
    values = f"('{run_id}', 'Oslo', 'Ada'), ('{run_id}', 'a,b', 'Bo')"
    return spark.sql(
        f"SELECT * {extra_columns_sql} FROM VALUES {values} AS people(run, city, name)"
    )


def read_from_catalog(spark, target):
    """Return the table's columns and rows as read by a new, independent session."""
    df = spark.newSession().table(str(target.table))
    return tuple(df.columns), frozenset(to_multiset(df.collect()).items())


def get_visible_runs(spark, target):
    """Return the run IDs that a new session sees in the table and in its quarantine."""
    reader_session = spark.newSession()
    if not reader_session.catalog.tableExists(str(target.table)):
        return [], list(target.current(reader_session).quarantines)
    dfs = (
        reader_session.table(str(target.table)),
        target.read_with_quarantines(reader_session)[1]["rows"],
    )
    return tuple([row.run for row in df.collect()] for df in dfs)


@pytest.mark.parametrize("file_format", [QuotedCsv(), PlainDelimited(), Parquet()])
def test_compaction_and_schema_evolution_are_atomic_for_readers(
    spark, tmp_path, file_format
):
    target = make_target(tmp_path, file_format)
    retired_path = f"{tmp_path}/retired"
    df = spark.sql("SELECT '1' AS id, explode(array('8', '9')) AS run, 'Ada' AS name")
    copy_rows(df, "name", TOKENIZER, target)
    quarantine = Target(f"{tmp_path}/quarantine", None, Parquet())

    def evolve_schema(*columns):
        repair.evolve_target_schema(
            spark, target, columns, "name,id", TOKENIZER, retired_path
        )

    jobs = [
        lambda: compact_target(
            spark, target, "id", "run", IntegerType(), quarantine, retired_path
        ),
        lambda: evolve_schema("id", "zip", "run", "name"),
        lambda: evolve_schema("id", "zip", "city", "run", "name"),
    ]
    for job in jobs:
        snapshots = [read_from_catalog(spark, target)]
        with after_each_step(
            lambda: snapshots.append(read_from_catalog(spark, target))
        ):
            job()
        assert [state for state, _ in itertools.groupby(snapshots)] == [
            snapshots[0],
            read_from_catalog(spark, target),
        ]
    expected = to_multiset([(None, None, "9", token("Ada"), token("1"))])
    assert (
        to_multiset(spark.table(str(target.table)))
        == to_multiset(target.read(spark))
        == expected
    )
    tables_df = spark.sql(f"SHOW TABLES IN {target.table.database}").filter(
        "NOT isTemporary"
    )
    assert tables_df.count() == len(file_format.catalog_entries(spark, target.table))
