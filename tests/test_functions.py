"""Tests for column expressions: text conversion, timestamps, delimited fields and JSON parsing."""

import csv
import itertools
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeveil.functions import envelopes, fields, text, times
from lakeveil.service.client import parse_document
from lakeveil.service.documents import find_malformed_bodies, with_parsed_body
from tests.support import EDGE_CASE_TEXTS, to_multiset


def evaluate_expression(spark, values, expression):
    df = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    results = df.select("n", expression(F.col("value")).alias("result")).collect()
    return [row.result for row in sorted(results)]


@pytest.mark.parametrize(
    "literal, spelling",
    [
        ("-9223372036854775808L", "-9223372036854775808"),
        ("CAST(5 AS DECIMAL(12, 2))", "5.00"),
        ("true", "true"),
        ("DATE '0001-01-01'", "0001-01-01"),
        ("TIMESTAMP_NTZ '2024-03-10 02:30:00.120'", "2024-03-10 02:30:00.12"),
        ("TIMESTAMP '2024-11-03 06:30:00 UTC'", "2024-11-03 06:30:00"),
        ("X'00ff'", "00ff"),
        ("array('a', NULL)", '["a",null]'),
        ("map('k', 1)", '{"k":1}'),
        (
            "named_struct('at', TIMESTAMP '2024-01-01 00:00:00.000001 UTC')",
            '{"at":"2024-01-01T00:00:00.000001Z"}',
        ),
        ("CAST(NULL AS ARRAY<INT>)", None),
    ],
)
def test_text_conversion_round_trips(spark, literal, spelling):
    df = spark.sql(f"SELECT {literal} AS value")
    data_type = df.schema["value"].dataType
    text_column = text.to_text(F.col("value"), data_type)
    assert df.select(text_column).first()[0] == spelling
    assert to_multiset(
        df.select(text.from_text(text_column, data_type))
    ) == to_multiset(df)


def test_ascii_lower_leaves_non_ascii_unchanged(spark):
    assert evaluate_expression(spark, ["ABC", "İÉ ABC", None], text.ascii_lower) == [
        "abc",
        "İÉ abc",
        None,
    ]


def test_normalizes_emails_and_phone_numbers(spark):
    emails = [" Ada@Example.org ", "  ", "\tA", None]
    assert evaluate_expression(spark, emails, text.normal_email) == [
        "ada@example.org",
        None,
        "\ta",
        None,
    ]
    assert evaluate_expression(spark, ["+1 (55) 0", "n/a", "٣"], text.normal_phone) == [
        "1550",
        None,
        None,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS at")
    timestamp = F.col("at")
    result = df.select(
        times.hour_start(timestamp), times.epoch_micros(timestamp)
    ).first()
    assert tuple(result) == (datetime(2024, 3, 10, 2), 1_710_037_800_000_001)


def reference_split_line(line):
    """Parse a CSV line into fields, or return None if they cannot be serialized back to it."""
    try:
        parsed = next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None
    serialized_forms = [
        ['"' + field.replace('"', '""') + '"']
        + ([] if set(field) & set('",') else [field])
        for field in parsed
    ]
    return (
        parsed if line in map(",".join, itertools.product(*serialized_forms)) else None
    )


def test_split_quoted_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"', repeat=length)
    ]
    assert evaluate_expression(spark, lines, fields.split_quoted) == [
        reference_split_line(line) for line in lines
    ]


def test_split_quoted_handles_long_line_without_stack_overflow(spark):
    line = '"' + 'x""' * 100_000 + '"' + ',""' * 100_000
    assert evaluate_expression(
        spark, [line], lambda value: F.size(fields.split_quoted(value))
    ) == [100_001]


def test_join_quoted_and_split_quoted_round_trip(spark):
    cells = [cell for cell in EDGE_CASE_TEXTS if cell is not None]
    round_tripped = evaluate_expression(
        spark,
        cells,
        lambda value: fields.split_quoted(fields.join_quoted([value, value])),
    )
    assert round_tripped == [[cell, cell] for cell in cells]


def documents(spark, *bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    return [row.document for row in with_parsed_body(df).orderBy("n").collect()]


def test_json_numbers_are_preserved_verbatim(spark):
    body = '{"COLUMNS":[],"RECORDS":[{"0":1.50,"1": -0,"2":1E5 ,"3":"x\\":2.0","4":7,"5":false}]}'
    (document,) = documents(spark, body)
    assert document.RECORDS == [
        {"0": "1.50", "1": "-0", "2": "1E5", "3": 'x":2.0', "4": "7", "5": "false"}
    ]


def test_nested_json_is_preserved_verbatim_regardless_of_sibling_fields(spark):
    cells = ["[1,2]", '{"k": 1}', '[ {"]": [1.50, null]} ]', "[]"]
    records = [
        f'{{"0":{cell}{sibling}}}' for cell in cells for sibling in ("", ',"1":1.5')
    ]
    bodies = [f'{{"COLUMNS":[],"RECORDS":[{record}]}}' for record in records]
    expected = [cell for cell in cells for _ in range(2)]
    assert [
        document.RECORDS[0]["0"] for document in documents(spark, *bodies)
    ] == expected
    assert [parse_document(body)["RECORDS"][0]["0"] for body in bodies] == expected


def test_body_must_be_a_single_json_object_without_trailing_content(spark):
    body = '{"COLUMNS":[],"RECORDS":[]}'
    malformed_bodies = [
        f'{body}],"z":[1',
        body + body,
        f"[{body}]",
        f"{body} x",
        "[" * 100_000,
        None,
    ]
    assert documents(spark, *malformed_bodies) == [None] * len(malformed_bodies)
    df = spark.createDataFrame(
        list(enumerate([f" {body}\n", *malformed_bodies])), "n int, body string"
    )
    assert sorted(row.n for row in find_malformed_bodies(df, "n").collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    "record", ['{"0":01.5}', '{"0":1.5,2:3}', '{"0":1.5.2}', '{"0":NaN}']
)
def test_quoting_numbers_does_not_make_malformed_json_valid(spark, record):
    assert documents(spark, '{"COLUMNS":[],"RECORDS":[' + record + "]}") == [None]


def test_get_ordered_values_sorts_by_numeric_key(spark):
    record = '{"10":"c","2":"b","0":null,"02":"no","-1":"no","1\\n":"no"}'
    ordered_values = evaluate_expression(
        spark,
        [record],
        lambda value: envelopes.get_ordered_values(
            F.from_json(value, "map<string,string>")
        ),
    )
    assert ordered_values == [[None, "b", "c"]]
