"""Check that approximate aggregations stay within their error bounds."""

from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeveil.operators.ranges import plan_ranges, build_range_filters
from lakeveil.operators.sketches import estimate_distinct, find_frequent_values
from tests.support import to_multiset


@pytest.mark.parametrize(
    "ids",
    [
        [5],
        [3, -9, 2**40],
        [2**62 + i for i in range(1000)],
        [i if i % 10 else i * 10**9 for i in range(60_000)],
    ],
    ids=["one", "fewer than ranges", "beyond doubles", "gaps"],
)
def test_ranges_are_balanced_and_cover_every_id(spark, ids):
    ids, num_ranges = sorted(ids), 16
    ranges = sorted(
        plan_ranges(
            spark.createDataFrame(zip(ids), "id long"), "id", num_ranges
        ).collect()
    )
    assert [row.range_no for row in ranges] == list(range(1, num_ranges + 1))
    assert {row.upper_id for row in ranges} <= set(ids) and ranges[-1].upper_id == ids[
        -1
    ]
    cumulative_count = 0
    for row in ranges:
        cumulative_count += row.row_count
        assert cumulative_count == bisect_right(ids, row.upper_id)
        assert (
            abs(cumulative_count - row.range_no * len(ids) / num_ranges)
            <= 0.005 * len(ids) + 1
        )


def test_empty_input_produces_no_ranges(spark):
    assert plan_ranges(spark.range(0), "id", 16).isEmpty()


@pytest.mark.parametrize("bounds", [[], [3], [3, 3, 3], [1, 3, 3, 6]])
def test_range_filters_match_each_row_exactly_once(spark, bounds):
    df = spark.createDataFrame(zip([None, *range(9)]), "id int")
    match_count = sum(
        F.when(condition, 1).otherwise(0)
        for condition in build_range_filters("id", bounds)
    )
    assert set(to_multiset(df.select(match_count))) == {(1,)}


def test_estimates_distinct_counts_per_group_and_overall(spark):
    df = spark.range(300_000).selectExpr(
        "string(id % 2) AS month",
        "id div 3 AS many",
        "IF(id < 5, '', NULL) AS blank",
        "string(NULL) AS absent",
    )
    estimates = {
        (row[0], row[1]): row[2:]
        for row in estimate_distinct(df, "month", df.columns[1:]).collect()
    }
    assert len(estimates) == 9
    assert estimates["all", "blank"] == (5, 1) and estimates["0", "absent"] == (0, 0)
    for month, non_null_count in (("0", 150_000), ("1", 150_000), ("all", 300_000)):
        assert estimates[month, "many"] == (
            non_null_count,
            pytest.approx(100_000, rel=0.03),
        )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    df = spark.range(300_000).selectExpr("""CASE WHEN id % 3 = 0 THEN ''
                WHEN id % 1000 < 8 THEN 'often'
                WHEN id % 1000 < 13 THEN 'not often enough'
                WHEN id % 1000 > 13 THEN string(id) END AS cell""")
    exact_counts = Counter(value for (value,) in df.dropna().collect())
    frequent_values = find_frequent_values(
        df, ["cell"], min_share=0.005, error=0.001
    ).collect()
    assert {row.value for row in frequent_values} == {"", "often"}
    for row in frequent_values:
        assert row.cell_count == exact_counts.total()
        assert (
            abs(row.count_estimate - exact_counts[row.value])
            <= 0.001 * exact_counts.total()
        )
