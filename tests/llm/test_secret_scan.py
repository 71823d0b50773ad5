"""Test secret candidate extraction and random forest holdout accuracy. All credentials are fake."""

import random
import string

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakeveil.llm import secret_scan
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

DICTIONARY_WORDS = [
    "user",
    "account",
    "manager",
    "factory",
    "service",
    "request",
    "handler",
    "your",
]
# Not a real key; used only for testing.
FAKE_API_KEY = "q7Zp0LmX4vB9sT2kR8wYc1Nd"


def generate_labelled_findings(spark, seed, count):
    rng = random.Random(seed)

    def random_text(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(20, 44)))

    def generate_example():
        key = random_text(string.ascii_letters + string.digits)
        digest = random_text("0123456789abcdef")
        identifier = "".join(
            word.title() for word in rng.choices(DICTIONARY_WORDS, k=5)
        )
        return rng.choice(
            [
                (f'api_key = "{key}"', "deploy/app.env", True),
                (f"token: {digest}", "src/client.py", True),
                (f"sent with {key}", "notes.txt", True),
                (f'api_key = "{key}"', "tests/fixtures.py", False),
                (f"commit {digest}", "src/client.py", False),
                (f'api_key = "{identifier}"', "deploy/app.env", False),
                (f"new {identifier}", "notes.txt", False),
                (rng.choice("x0-") * rng.randint(16, 60), "notes.txt", False),
            ]
        )

    examples = [generate_example() for _ in range(count)]
    rows = [
        (int(label), f"{generate_text(n, 4)} {text} ok", path)
        for n, (text, path, label) in enumerate(examples)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, path string")
    return secret_scan.find_candidates(docs_df, "path").withColumn(
        "label", F.col("doc_id") == 1
    )


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.train_secret_model(
        generate_labelled_findings(spark, 1, 1500), DICTIONARY_WORDS, 1000
    )


def test_classifier_meets_holdout_accuracy_and_drops_plaintext(spark, model):
    classified_df = secret_scan.classify_candidates(
        generate_labelled_findings(spark, 2, 600), model
    )
    assert not {"value", "before", "after"} & set(classified_df.columns)
    assert (
        classified_df.count() == 600
        and classified_df.filter("is_secret = label").count() >= 585
    )


def test_scoring_works_after_session_uses_observation(spark, model):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        len(
            secret_scan.classify_candidates(
                generate_labelled_findings(spark, 3, 5), model
            ).collect()
        )
        == 5
    )


def test_edge_case_rows_are_fully_scanned_and_redacted(spark, model):
    leak = f'日本語😀 api_key = "{FAKE_API_KEY}" and commit {"3f9a1c7e" * 4}'
    rows = [
        (1, f"{generate_text(1, 30_000)} {leak}"),
        (None, leak),
        (None, leak),
        (2, "pwd=s3cr3t!x"),
    ]
    docs_df = documents(spark, [*rows, *make_edge_case_rows()], ["value", "n_secrets"])
    candidates_df = secret_scan.find_candidates(
        docs_df.withColumn("path", F.lit(None)), "path"
    )
    matches = [(row.doc_id, row.value) for row in candidates_df.collect()]
    assert matches.count((None, FAKE_API_KEY)) == 2 and (1, FAKE_API_KEY) in matches
    assert (
        (2, "s3cr3t!x") in matches
        and (1008, "x" * 30_000) in matches
        and len(matches) == 8
    )

    classified_df = secret_scan.classify_candidates(candidates_df, model)
    redacted_rows = (
        secret_scan.redact_secrets(docs_df, classified_df)
        .filter("NOT doc_id <=> 2")
        .collect()
    )
    assert_extra_columns_preserved(redacted_rows)
    for row in redacted_rows:
        assert row.redacted_text == (row.text or "").replace(FAKE_API_KEY, "[SECRET]")
        assert row.n_secrets == (row.text or "").count(FAKE_API_KEY)


def test_passwords_in_urls_are_candidates(spark):
    # Both passwords are fake.
    text = "postgres://app:t1ger!@db.invalid:5432/x redis://:pw@c.invalid http://d.invalid:80/a@b"
    candidates = secret_scan.find_candidates(documents(spark, [(1, text)])).collect()
    assert [row.value for row in candidates] == ["t1ger!", "pw"]


def test_dictionary_counts_words_across_all_documents(spark):
    rows = [
        (1, "Beta beta gamma a 123 overlongword"),
        (None, "alpha BETA gamma"),
        (2, None),
    ]
    assert secret_scan.build_dictionary(documents(spark, rows), 3) == [
        "beta",
        "gamma",
        "alpha",
    ]


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = secret_scan.find_candidates(documents(spark, []))
    assert secret_scan.classify_candidates(empty_df, model).count() == 0
    untrained_model = secret_scan.train_secret_model(
        empty_df.withColumn("label", F.lit(True)), []
    )
    candidates_df = secret_scan.find_candidates(documents(spark, [(1, FAKE_API_KEY)]))
    assert (
        secret_scan.classify_candidates(candidates_df, untrained_model)
        .first()
        .is_secret
    )
