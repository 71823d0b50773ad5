"""Check that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import importlib
import pkgutil

import pytest

import lakeveil.queries
from tests.support import assert_equals_sql, get_physical_plan

JSON_COLUMNS = {
    "migrate_catalog_table": ["device", "relay_ips"],
    "stringify_columns": ["device", "relay_ips"],
    "encode_ordinal_records": ["record_json"],
    "build_request_envelopes": ["body"],
}


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(lakeveil.queries.__path__):
        members = vars(importlib.import_module(f"lakeveil.queries.{module_info.name}"))
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


QUERIES_WITH_SQL = list(discover_queries_with_sql())


def check(spark, query, statement, input_dir):
    result_df = query(spark, input_dir)
    assert_equals_sql(
        result_df, statement, input_dir, JSON_COLUMNS.get(query.__name__, ())
    )
    return result_df


@pytest.mark.parametrize("query, statement", QUERIES_WITH_SQL)
def test_matches_sql_on_dataset(spark, data_dir, query, statement):
    check(spark, query, statement, data_dir)


@pytest.mark.parametrize("query, statement", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(
    spark, as_on_a_cluster, awkward_dir, query, statement
):
    plan = get_physical_plan(check(spark, query, statement, awkward_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("query, statement", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    check(spark, query, statement, empty_dir)
