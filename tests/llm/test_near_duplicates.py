"""Tests for DartMinHash signatures and near-duplicate clustering against an all-pairs baseline."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeveil.llm import near_duplicates
from lakeveil.llm.darts import hash_weighted_shingles, compute_signatures
from lakeveil.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lakeveil.llm.queries import SIMILAR_PAIRS_SQL, classify_near_duplicates
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    weighted_jaccard,
    split_words,
)
from tests.support import run_duckdb_sql


def compute_minhash_signatures(texts, num_hashes):
    return compute_signatures(*hash_weighted_shingles(pa.array(texts), 5), num_hashes)


def reference_duplicate_clusters(rows):
    rows_with_id = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    labels = {doc_id: doc_id for doc_id, _ in rows_with_id}
    for (left_id, left_text), (right_id, right_text) in combinations(rows_with_id, 2):
        comparable = (
            split_words(left_text)
            and split_words(right_text)
            and len(left_text) < 2 * len(right_text) < 4 * len(left_text)
        )
        if (
            left_text == right_text
            or comparable
            and weighted_jaccard(left_text, right_text) >= 0.8
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels | {None: None}


@pytest.mark.parametrize(
    "one, other",
    [
        (generate_text(1, 200), edited(generate_text(1, 200), 1, 4)),
        (generate_text(2, 5000), edited(generate_text(2, 5000), 2, 400)),
        (generate_text(3, 200), generate_text(4, 200)),
        ("a b c d e " * 10, "a b c d e " * 30),
        ("one two", "ONE   two"),
    ],
    ids=["near", "long", "unrelated", "weighted", "short"],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = compute_minhash_signatures([one, other], 4000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(one, other), abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(seed, 3 + 40 * seed) for seed in range(30)]
    assert np.array_equal(
        compute_minhash_signatures(texts, 280),
        np.vstack([compute_minhash_signatures([text], 280) for text in texts]),
    )


def test_clusters_edge_cases_exact_duplicates_chains_and_threshold_pairs(spark):
    chain = [generate_text("chain", 200)]
    for step in range(8):
        chain.append(edited(chain[-1], step, 3))
    base_words = generate_text("edge", 94).split()
    at_threshold, below_threshold = (
        " ".join(base_words + generate_text(n, n).split()) for n in (22, 23)
    )
    texts = [
        *chain,
        chain[0].upper(),
        " ".join(base_words),
        at_threshold,
        generate_text("lone", 94),
        below_threshold,
    ]
    rows = [
        *enumerate(texts, -3),
        *((500 + n, "one") for n in range(5)),
        *make_edge_case_rows(),
    ]
    result = cluster_near_duplicates(
        documents(spark, rows, ["class_id", "group"])
    ).collect()
    expected = reference_duplicate_clusters(rows)
    assert len(result) == len(rows)
    assert {row.doc_id: row.class_id for row in result} == expected
    assert expected[5] == -3 and expected[8] == 7 and expected[10] == 10
    assert_extra_columns_preserved(result)


def test_large_groups_preserve_matches_across_blocks(spark, as_on_a_cluster):
    base_text = generate_text("cloud", 150)
    boilerplate = generate_text("boilerplate", 100)
    variants = [edited(base_text, seed, 1 + seed % 6) for seed in range(60)]
    near_copies = [edited(variants[seed], 100 + seed, 1) for seed in range(5, 60, 6)]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed, 30)}" for seed in range(25)
    ]
    rows = list(enumerate([*variants, *near_copies, *boilerplate_texts]))
    small_block_config = SimilarityConfig(block_chars=20_000)
    result = cluster_near_duplicates(
        documents(spark, rows), small_block_config
    ).collect()
    expected = reference_duplicate_clusters(rows)
    assert {row.doc_id: row.class_id for row in result} | {None: None} == expected
    assert 20 < len(set(expected.values())) < 80


def test_prunes_clusters_that_share_only_a_template(spark):
    template = generate_text("template", 140)
    cluster_texts = [
        f"{template} {generate_text(cluster_id, 60)}" for cluster_id in range(3)
    ]
    rows = [(n, f"{cluster_texts[n % 3]} {n}", n % 3) for n in range(30)]
    members_df = spark.createDataFrame(
        [*rows, (30, cluster_texts[0], 30)], ["doc_id", "text", "class_id"]
    )
    clustered_df = members_df.withColumns(
        {"group": F.lit(0).cast("long"), "checksum": F.lit(0)}
    )
    candidates = near_duplicates._prune_candidates(
        clustered_df, SimilarityConfig()
    ).rows.collect()
    assert {row.doc_id for row in candidates} == set(range(0, 31, 3))


def test_shuffled_rows_scale_linearly_for_templated_pages(spark, monkeypatch):
    template = generate_text("template", 140)
    shuffled_row_counts = []
    original_compare = near_duplicates._linked_in_tiles

    def count_and_compare(members, similarity):
        shuffled_row_counts[-1] += members.count()
        return original_compare(members, similarity)

    monkeypatch.setattr(near_duplicates, "_linked_in_tiles", count_and_compare)
    for num_pages in (1000, 4000):
        pages = [f"{template} {generate_text(n, 60)}" for n in range(num_pages)]
        rows = enumerate(
            [*pages, *(edited(page, n, 2) for n, page in enumerate(pages))]
        )
        shuffled_row_counts.append(0)
        clustered_df = cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_chars=500_000)
        )
        assert (
            clustered_df.filter(f"class_id = doc_id % {num_pages}").count()
            == 2 * num_pages
        )
    assert shuffled_row_counts[1] < 4.8 * shuffled_row_counts[0]


def test_all_pairs_meeting_threshold_share_a_cluster(spark, data_dir):
    cluster_by_doc_id = dict(classify_near_duplicates(spark, data_dir).collect())
    pairs = run_duckdb_sql(SIMILAR_PAIRS_SQL, data_dir).to_pylist()
    assert len(pairs) > 50 and all(
        cluster_by_doc_id[pair["one"]] == cluster_by_doc_id[pair["other"]]
        for pair in pairs
    )
    paired_ids = {doc_id for pair in pairs for doc_id in pair.values()}
    assert all(
        doc_id in paired_ids
        for doc_id, cluster_id in cluster_by_doc_id.items()
        if doc_id != cluster_id
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text("kept", 100)
    rows = [
        (7, text),
        (7, text),
        (9, edited(text, 1, 1)),
        (3, None),
        (4, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows, ["class_id", "place"])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id or 0, row.class_id) for row in deduplicated_df.collect()
    ) == [(doc_id, "class_id") for doc_id in (0, 3, 7)]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).select("class_id").count() == 0
