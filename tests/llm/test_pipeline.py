"""Tests for the corpus pipeline, using synthetic documents with one test case per stage."""

import pytest

import corpus_pipeline
from lakeveil.llm import bpe
from tests.llm.support import EDGE_CASE_TEXTS, edited, generate_text, get_tokenizer_path

SCHEMA = "doc_id long, text string, lang string, n_chars long, document string, class_id string"
FOOTER = generate_text("footer", 12)
ITEM = generate_text("item", 30)
TEXTS = [
    *((n, f"{generate_text(n, 80)}\n{FOOTER}") for n in range(1, 7)),
    (10, generate_text("copied", 200)),
    (10, generate_text("copied", 200)),
    (11, generate_text("copied", 200)),
    (12, edited(generate_text("copied", 200), 1, 2)),
    (20, f"{generate_text(20, 80)} {ITEM}"),
    (21, generate_text("long", 40_000)),
    (None, generate_text("nameless", 80)),
    *enumerate(EDGE_CASE_TEXTS, 30),
]


def documents(spark, texts):
    rows = [
        (doc_id, text, None, len(text or "") or None, "mine", "mine")
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    vocab = bpe.read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    result = corpus_pipeline.run(spark, folder).collect()
    decoded_texts = {
        row.doc_id: b"".join(vocab[token_id] for token_id in row.token_ids).decode()
        for row in result
    }
    expected = {n: generate_text(n, 80) for n in range(1, 6)}
    expected |= {doc_id: text for doc_id, text in TEXTS if doc_id in (6, 10, 21, None)}
    assert len(result) == len(expected) and decoded_texts == expected


@pytest.mark.parametrize(
    "place, rows_left",
    list(enumerate([13, len(TEXTS), len(TEXTS) - 4, len(TEXTS) - 1, len(TEXTS)])),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, place, rows_left
):
    stage = corpus_pipeline.STAGES[place][1]
    docs_df = documents(spark, TEXTS)
    result_df = stage(spark, docs_df, folder)
    rows = result_df.collect()
    assert len(rows) == rows_left
    assert stage(spark, documents(spark, []), folder).count() == 0
    if place < 4:
        assert result_df.dtypes == docs_df.dtypes
        assert all(row.document == row.class_id == "mine" for row in rows)
        assert all((row.n_chars or 0) == len(row.text or "") for row in rows)
