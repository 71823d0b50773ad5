"""Tests that joins, row numbering and SCD2 history stay correct and balanced under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeveil.operators import skew
from lakeveil.operators.changes import get_latest_per_key, build_scd2_history
from lakeveil.operators.ranking import (
    add_row_number,
    assign_range_partitions,
    zip_by_rank,
)
from lakeveil.operators.sizing import ensure_parallelism
from tests.support import to_multiset, get_max_partition_fraction, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def many(spark):
    """Return a skewed DataFrame: a third of the rows are identical and a sixth have a null key."""
    return spark.range(0, 12_000, numPartitions=12).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 500 END AS key",
        "IF(id % 3 = 0, 0, id) AS detail",
    )


@pytest.fixture
def one(spark):
    return spark.range(5, 900).selectExpr("nullif(id, 899) AS key", "-id AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_skew_join_matches_regular_join(many, one, how):
    actual_df = skew.skew_join(many, one, "key", how)
    expected_df = many.join(one, "key", how)
    assert actual_df.columns == expected_df.columns and to_multiset(
        actual_df
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("how", ["left", "full"])
def test_skew_join_distributes_hot_keys_across_partitions(many, one, how):
    assert get_max_partition_fraction(many.join(one, "key", how)) > 0.33
    assert get_max_partition_fraction(skew.skew_join(many, one, "key", how)) < 0.25


def test_skew_join_handles_unmatched_hot_key(many, one):
    one = one.filter("key <> 7")
    assert to_multiset(skew.skew_join(many, one, "key", "full")) == to_multiset(
        many.join(one, "key", "full")
    )


def test_skew_join_matches_struct_keys_with_null_fields(many):
    struct_key_df = many.select(F.struct("key", F.lit(1)).alias("group"))
    assert (
        skew.skew_join(struct_key_df, struct_key_df.distinct(), "group").count()
        == many.count()
    )


def test_two_sided_skew_join_matches_regular_join(spark, many):
    right_df = spark.range(1500).selectExpr(
        "IF(id % 3 = 0, 8, id % 600) AS key", "id AS ticket"
    )
    assert to_multiset(skew.two_sided_skew_join(many, right_df, "key")) == to_multiset(
        many.join(right_df, "key")
    )


def test_find_hot_keys_returns_none_without_skew(spark):
    assert skew.find_hot_keys(spark.range(10_000), "id") is None
    assert skew.find_hot_keys(spark.range(0), "id") is None


def test_repartition_salts_only_hot_keys(many):
    salted_df = skew.repartition_with_salt(many, "key", ["detail"])
    assert (
        to_multiset(salted_df) == to_multiset(many)
        and get_max_partition_fraction(salted_df) < 0.25
    )
    key_partitions_df = salted_df.select("key", F.spark_partition_id()).distinct()
    assert key_partitions_df.filter("key = 8").count() == 1


def test_ensure_parallelism_repartitions_only_large_scans_with_few_splits(spark):
    num_cores = spark.sparkContext.defaultParallelism
    for df in (
        spark.range(0, 10, numPartitions=1),
        spark.range(0, 10**6, numPartitions=num_cores),
    ):
        assert ensure_parallelism(df) is df
    assert (
        get_max_partition_fraction(
            ensure_parallelism(spark.range(0, 10**6, numPartitions=1))
        )
        < 1.1 / num_cores
    )


def test_row_numbers_match_global_window(many):
    numbered_df = add_row_number(many, ["key", "detail"])
    expected_df = many.select(F.row_number().over(Window.orderBy("key", "detail")), "*")
    assert to_multiset(numbered_df) == to_multiset(expected_df)
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_duplicate_rows_are_split_across_range_partitions(many):
    assert (
        get_max_partition_fraction(
            assign_range_partitions(many, ["key", "detail"], "slice")
        )
        < 0.25
    )


def test_zip_by_rank_pads_shorter_side_with_nulls(spark):
    left_df = spark.createDataFrame([("😀",), (None,), ("￮",)], "a string")
    right_df = spark.createDataFrame([("y",), ("y",)], "b string")
    expected = [(1, None, "y"), (2, "￮", "y"), (3, "😀", None)]
    assert to_multiset(zip_by_rank(left_df, right_df, ["a"], ["b"])) == to_multiset(
        expected
    )


def test_latest_per_key_treats_null_order_values_as_oldest(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("b", 2, 1), (None, 3, 1), ("c", None, 2)],
        "v string, at int, k int",
    )
    assert to_multiset(get_latest_per_key(df, ["k"], ["at"])) == to_multiset(
        [(None, 3, 1), ("c", None, 2)]
    )


@pytest.mark.parametrize("stretch", [1, 7, 400, 100_000])
def test_scd2_history_with_hot_key_matches_sequential_replay(spark, stretch):
    states = ["a", "b", None, "deleted", "a", "a", "deleted", "deleted"]
    change_log = [
        (n % 2 * n % 50, n // 3, n, states[n // stretch * 5 % len(states)])
        for n in range(6000)
    ]
    changes_df = spark.createDataFrame(
        change_log + change_log[::5], "key int, at int, n int, value string"
    )

    expected, open_versions = [], {}
    for key, changed_at, seq, value in change_log:
        current = open_versions.get(key)
        if current and current[3] != value:
            open_versions.pop(key)[4] = changed_at
        if key not in open_versions and value != "deleted":
            open_versions[key] = [key, changed_at, seq, value, None]
            expected.append(open_versions[key])

    is_deleted = F.col("value").eqNullSafe("deleted")
    assert to_multiset(
        build_scd2_history(changes_df, "key", ["at", "n"], ["value"], is_deleted)
    ) == to_multiset(expected)
