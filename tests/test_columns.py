"""Test column list resolution and the operators that select and transform columns."""

import pytest

from lakeveil.errors import ColumnListError
from lakeveil.operators import columns
from lakeveil.operators.protect import protect_rows
from tests.support import TOKENIZER, to_multiset, get_physical_plan, service, token

COLUMN_NAMES = ["id", "First_Name", "city"]


@pytest.mark.parametrize(
    "listed", ["CITY,first_name", " city , FIRST_NAME, ", ["city", "first_name"]]
)
def test_resolves_column_names_case_insensitively(listed):
    assert columns.resolve_columns(COLUMN_NAMES, listed) == ["city", "First_Name"]


@pytest.mark.parametrize(
    "listed", ["", " ", ",", [], "city,,id", "city,,", "city,CITY", "cty", "cİty"]
)
def test_invalid_column_list_raises(listed):
    with pytest.raises(ColumnListError):
        columns.resolve_columns(COLUMN_NAMES, listed)


def test_ambiguous_column_name_raises():
    with pytest.raises(ColumnListError, match="several"):
        columns.resolve_columns(["name", "NAME"], "name")


@pytest.fixture
def odd_names(spark):
    return spark.createDataFrame(
        [(None, "x", "y", 1)],
        "`first name` string, `a.b` string, `c``d` string, `select` int",
    )


def test_handles_column_names_that_need_quoting(spark, odd_names):
    assert columns.select_passthrough(odd_names, ["A.B", "c`d"]).columns == [
        "first name",
        "select",
    ]
    assert to_multiset(
        columns.stringify(columns.fill_null_strings(odd_names, ["first name"]))
    ) == to_multiset([("", "x", "y", "1")])
    columns.sql_projection(odd_names, ["a.b", "SELECT"], "odd_names")
    assert to_multiset(spark.sql("SELECT * FROM odd_names")) == to_multiset([("x", 1)])


@pytest.mark.parametrize("protector", [TOKENIZER, service()])
def test_protected_columns_come_last_in_list_order(odd_names, protector):
    protected_df = protect_rows(odd_names, ["C`D", "a.b"], protector)
    assert protected_df.columns == ["first name", "select", "c`d", "a.b"]
    assert not {"x", "y"} & set(protected_df.first())


def test_all_columns_can_be_protected(odd_names):
    protected_df = protect_rows(odd_names, odd_names.columns, TOKENIZER)
    assert to_multiset(protected_df) == to_multiset(
        [(None, token("x"), token("y"), token("1"))]
    )


def test_tokenization_allows_pushdown_without_shuffle_or_python_udf(spark, data_dir):
    profiles_df = spark.read.parquet(f"{data_dir}/person_profiles.parquet")
    plan = get_physical_plan(
        protect_rows(profiles_df, "gender", TOKENIZER).filter("id = 2").select("gender")
    )
    assert (
        "ReadSchema: struct<id:bigint,gender:string>" in plan
        and "EqualTo(id,2)" in plan
    )
    assert "Exchange" not in plan and "Python" not in plan
