"""Test substring deduplication against a reference implementation that indexes every n-gram."""

import pickle
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from lakeveil.llm import queries, substrings, words
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_equals_sql


def reference_deduplicate_substrings(rows, width):
    def get_ngrams(text):
        tokens = split_words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None and row[1]):
        for ngram in get_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    expected = {}
    for doc_id, text in rows:
        removed_positions = {
            position
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
            for position in range(start, start + width)
        }
        kept_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        expected[doc_id, text] = (
            len(split_words(text)),
            len(removed_positions),
            " ".join(kept_words),
        )
    return expected


def check(spark, rows, width=13, **options):
    docs_df = documents(spark, rows, ["spans", "kept_text", "n_words"])
    result = substrings.remove_repeated_passages(docs_df, width, **options).collect()
    expected = reference_deduplicate_substrings(rows, width)
    assert len(result) == len(rows)
    assert {
        (r.doc_id, r.text): (r.n_words, r.n_removed, r.kept_text) for r in result
    } == expected
    assert_extra_columns_preserved(result)


def test_matches_reference_on_shared_passages_and_edge_cases(spark):
    passage = generate_text("passage", 60)
    twelve_words, thirteen_words = (
        " ".join(passage.split()[5 : 5 + count]) for count in (12, 13)
    )
    rows = [
        (5, f"{generate_text(1, 30)} {passage}\n{passage}"),
        (-2, f"{passage} {generate_text(2, 9)} {passage}"),
        (6, f"{generate_text(3, 20)} {twelve_words} {generate_text(4, 20)}"),
        (7, thirteen_words.replace(" ", "\t\n")),
        (8, thirteen_words.upper()),
        (2000, "a " * 20),
        (1051, f"{generate_text('a', 60)} {passage}"),
        (2001, generate_text("long", 40_000)[1000:200_000]),
        *make_edge_case_rows(),
    ]
    check(spark, rows)


@pytest.mark.parametrize("width", [2, 13])
def test_matches_reference_with_small_vocabulary_and_hot_minimisers(
    spark, monkeypatch, width
):
    monkeypatch.setattr(substrings, "_SAMPLE_FRACTION", 1.0)
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(150)]
    check(spark, rows, width, bucket_words=500)


@pytest.mark.parametrize("bitmap_words", [2, 1 << 20])
def test_hot_minimiser_bitmap_is_bounded_and_has_no_false_negatives(
    spark, monkeypatch, bitmap_words
):
    overrides = {"_HOT_WORDS": bitmap_words, "_SAMPLE_FRACTION": 1.0}
    for name, value in overrides.items():
        monkeypatch.setattr(substrings, name, value)
    text = generate_text("hot", 300)
    texts_df = documents(spark, [(n, text) for n in range(30)]).select("text")
    _, hot_bitmap = substrings._plan_buckets(texts_df, 13, bucket_words=100)
    keys = substrings._build_super_kmers(words.split_words(pa.array([text])), 13).keys
    assert 0 < len(hot_bitmap.places) <= bitmap_words and hot_bitmap.holds(keys).all()
    assert not hot_bitmap.holds(keys + np.uint64(1)).all()


def test_hot_minimiser_broadcast_does_not_require_package_on_workers(
    spark, monkeypatch
):
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda v: broadcast_values.append(v) or broadcast(v),
    )
    substrings.find_repeated_spans(documents(spark, [(1, generate_text(1, 20))]))
    assert broadcast_values and b"lakeveil" not in pickle.dumps(broadcast_values)


def test_shared_passage_is_shuffled_once_per_batch():
    batch = pa.record_batch(
        {
            "doc_id": np.arange(500),
            "checksum": np.zeros(500, "i4"),
            "text": [generate_text(1, 50)] * 500,
        }
    )
    empty_hot_broadcast = SimpleNamespace(value=([], []))
    packed = pa.Table.from_batches(
        substrings._pack_super_kmers(13, 8, empty_hot_broadcast, [batch])
    )
    metadata, unpacked_words = substrings._unpack_super_kmers(packed)
    assert set(metadata["doc_id"][np.diff(unpacked_words.offsets) > 0]) == {0}
    assert max(packed["size"].to_pylist()) < 0.25 * len(metadata["doc_id"])


def test_hash_collisions_do_not_produce_false_duplicates(monkeypatch):
    monkeypatch.setattr(words, "mix", lambda values: np.zeros(len(values), np.uint64))
    duplicates, groups = words.find_duplicate_windows(
        np.int32([1, 2, 3, 1, 2, 4]), np.arange(5), 2
    )
    assert sorted(duplicates) == [0, 3] and groups[0] == groups[1]


def test_handles_empty_input(spark):
    assert substrings.remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.dedup_substrings(spark, data_dir)
    assert_equals_sql(result_df, queries.DEDUP_SUBSTRINGS_SQL, data_dir)
