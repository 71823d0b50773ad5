"""Test ranked search against brute-force scoring on synthetic texts."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lakeveil.llm.maxscore import Intersection, Postings, Segment, find_top_k_documents
from lakeveil.llm.queries import SEARCH_DOCUMENTS_SQL, load, search_documents
from lakeveil.llm.search import SearchIndex
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_equals_sql, to_multiset

QUERIES_SCHEMA = "item_id long, text string"


def extract_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in terms]


def brute_force_search(rows, queries, k):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    docs = [(doc_id, counts) for doc_id, counts in docs if counts]
    total_terms = sum(c.total() for _, c in docs)
    doc_freqs = Counter(t for _, c in docs for t in c)

    def bm25_score(counts, query_terms):
        length_norm = 75 + 25 * counts.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            * query_freq
            for term, query_freq in query_terms.items()
            if term in counts
        )

    for item_id, text in queries:
        query_terms = Counter(extract_terms(text))
        ranked = sorted(
            (-bm25_score(counts, query_terms), doc_id) for doc_id, counts in docs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        )


def generate_zipf_text(rng, num_words):
    return " ".join(f"w{int(300 ** rng.random())}" for _ in range(num_words))


def generate_segment(seed, size=2000):
    rng, postings = np.random.default_rng(seed), {}
    for term_id, doc_fraction in enumerate([0.9, 0.7, *np.geomspace(0.2, 0.002, 18)]):
        docs = np.sort(rng.choice(size, math.ceil(doc_fraction * size), replace=False))
        impacts = rng.integers(1, 6, len(docs)).astype(np.int32) * 100_000
        postings[f"t{term_id:02}"] = Postings(
            docs.astype(np.uint16), impacts, int(impacts.max())
        )
    pairs = {
        pair: Intersection.of(*map(postings.get, pair), size)
        for pair in combinations(postings, 2)
    }
    return Segment(np.arange(size), postings, pairs)


@settings(max_examples=500, deadline=None)
@given(st.data())
def test_top_k_is_exact_for_any_subset_of_term_pairs(data):
    impact_values = st.sampled_from([0, 0, 0, 0, 1, 2, 5, 9])
    impacts = data.draw(
        arrays(np.int32, (6, 12), elements=impact_values, fill=st.nothing())
    )
    weights = data.draw(arrays(np.int64, 6, elements=st.integers(1, 4)))
    postings = {
        term: Postings(
            np.flatnonzero(row).astype(np.uint16), row[row > 0], int(row.max())
        )
        for term, row in zip("abcdef", impacts)
        if row.any()
    }
    indexed_pairs = [
        pair for pair in combinations(postings, 2) if data.draw(st.integers(0, 9))
    ]
    pairs = {
        pair: Intersection.of(*map(postings.get, pair), 12) for pair in indexed_pairs
    }
    segment = Segment(np.arange(12), postings, pairs)
    scores = weights @ impacts
    min_score = data.draw(st.integers(1, max(scores.max(), 1)))
    hits = find_top_k_documents(
        segment, dict(zip("abcdef", weights.tolist())), 2, min_score
    )
    top_docs = np.flatnonzero(scores >= max(min_score, np.sort(scores)[-2]))
    assert (
        hits.docs.tolist() == top_docs.tolist()
        and (hits.scores == scores[top_docs]).all()
    )


def test_pair_bounds_prune_more_than_term_bounds_with_same_results():
    postings_read = Counter()
    for seed in range(30):
        segment, scores = generate_segment(seed), np.zeros(2000, np.int64)
        weights = {
            term: int(1000 * math.log(2001 / len(postings.docs)))
            * (1 + (seed + n) % 5 // 4)
            for n, (term, postings) in enumerate(segment.postings.items())
        }
        for term, (docs, impacts, _) in segment.postings.items():
            scores[docs] += weights[term] * impacts.astype(np.int64)
        top_docs = np.flatnonzero(scores >= np.sort(scores)[-5])
        for variant, pairs in [("with", segment.pairs), ("without", {})]:
            hits = find_top_k_documents(
                segment._replace(pairs=pairs), weights | {"absent": 9}, 5
            )
            assert (
                hits.docs.tolist() == top_docs.tolist()
                and (hits.scores == scores[top_docs]).all()
            )
            postings_read[variant] += hits.postings_read
    assert postings_read["with"] < 0.75 * postings_read["without"]


@pytest.mark.parametrize("segment_bytes, block_terms", [(8 << 20, 10**6), (3000, 150)])
def test_ranking_matches_brute_force_search(
    spark, as_on_a_cluster, tmp_path, segment_bytes, block_terms
):
    rng = random.Random(3)
    rows = [(n, generate_zipf_text(rng, rng.randint(1, 120))) for n in range(400)]
    rows += [(900 - n, rows[0][1]) for n in range(200)] + make_edge_case_rows()
    texts = [
        *(generate_zipf_text(rng, n) for n in range(1, 25)),
        rows[0][1].upper(),
        *EDGE_CASE_TEXTS,
    ]
    queries = list(
        enumerate(
            [*texts, "unheard", generate_text("twice", 60), generate_text("long", 5000)]
        )
    )

    index = SearchIndex(spark, str(tmp_path), block_terms)
    index.build(
        documents(spark, rows, ["term", "segment", "score"]),
        segment_bytes=segment_bytes,
    )
    queries_df = spark.createDataFrame(
        [*queries, queries[5], (None, "w1")], QUERIES_SCHEMA
    )
    expected = to_multiset(brute_force_search(rows, queries, 7))
    assert to_multiset(index.search(queries_df, 7)) == expected
    index.add_pairs(queries_df.filter("item_id % 2 = 0"))
    assert (
        to_multiset(SearchIndex(spark, str(tmp_path)).search(queries_df, 7)) == expected
    )


def test_add_pairs_deduplicates_term_pairs(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    rows = [(1, "a b"), *enumerate("aabcde", 2)]
    index.build(spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1))
    for text in ("a b", "B, A"):
        index.add_pairs(spark.createDataFrame([(1, text)], QUERIES_SCHEMA))
    (pair,) = spark.read.parquet(f"{tmp_path}/pairs").collect()
    assert (pair.term, pair.partner, pair.df) == ("a", "b", 1)
    assert pair.peaks[2] == pair.peaks[0] + pair.peaks[1]


@pytest.mark.parametrize(
    "rows, queries", [([], ["a"]), ([None, "?"], ["a"]), (["a"], [])]
)
def test_returns_no_results_without_indexed_terms_or_queries(
    spark, tmp_path, rows, queries
):
    for name, texts, schema in [
        ("documents", rows, DOCUMENT_SCHEMA),
        ("benchmark", queries, QUERIES_SCHEMA),
    ]:
        df = spark.createDataFrame(list(enumerate(texts)), schema)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = search_documents(spark, str(tmp_path))
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_equals_sql(search_documents(spark, data_dir), SEARCH_DOCUMENTS_SQL, data_dir)


def test_pair_pruning_savings_grow_with_corpus_size(spark, data_dir, tmp_path):
    savings = []
    for scale in ("sf0.01", "sf0.1"):
        scale_dir = str(Path(data_dir).with_name(scale))
        index = SearchIndex(spark, f"{tmp_path}/{scale}")
        queries_df = load(spark, scale_dir, "benchmark")
        index.build(load(spark, scale_dir, "documents"))
        index.add_pairs(queries_df)
        stats_df = index.skipping(queries_df, 20)
        total_postings, read_without_pairs, read_with_pairs = (
            stats_df.drop("item_id").groupBy().sum().first()
        )
        assert (
            stats_df.count() == queries_df.count()
            and 0 < read_with_pairs < read_without_pairs < total_postings
        )
        savings.append(1 - read_with_pairs / read_without_pairs)
    assert savings[1] > max(savings[0], 0.05)
