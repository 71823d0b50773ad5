"""Tests for record linkage: clustering accounts by shared tokens and fuzzy matching of people."""

import random
import re
import string
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from lakeveil.operators.components import connected_components
from lakeveil.operators.linkage import cluster_by_tokens
from lakeveil.queries.dataset import load
from tests.support import to_multiset


def reference_clusters(rows):
    """Cluster (key, *tokens) rows with union-find into (key, min cluster key, cluster size)."""
    parent = {key: key for key, *_ in rows}
    first_key_by_token = {}

    def find_root(key):
        while parent[key] != key:
            parent[key] = key = parent[parent[key]]
        return key

    for key, *tokens in rows:
        for indexed_token in enumerate(tokens):
            if indexed_token[1]:
                roots = find_root(key), find_root(
                    first_key_by_token.setdefault(indexed_token, key)
                )
                parent[max(roots)] = min(roots)
    cluster_sizes = Counter(map(find_root, parent))
    return [(key, find_root(key), cluster_sizes[find_root(key)]) for key in parent]


def test_long_shuffled_chain_forms_one_component(spark, as_on_a_cluster):
    nodes = random.Random(3).sample(range(-(10**12), 10**12), 2000)
    edges_df = spark.createDataFrame(zip(nodes, nodes[1:]), "node long, parent long")
    expected = [(node, min(nodes)) for node in nodes if node != min(nodes)]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)
    assert to_multiset(connected_components(edges_df, chunk_edges=250)) == to_multiset(
        expected
    )


def test_handles_node_degree_above_chunk_size_and_cleans_up_checkpoints(spark):
    edges = [*((50, neighbor) for neighbor in range(20)), (20, 19), (61, 60), (60, 60)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("lakeveil-scratch*"))
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long"), 4
    )
    assert to_multiset(components_df) == to_multiset(
        [*((node, 0) for node in [*range(1, 21), 50]), (61, 60)]
    )
    dirs_in_use = {
        Path(file.removeprefix("file://")).parent for file in components_df.inputFiles()
    }
    assert set(checkpoint_dir.glob("lakeveil-scratch*")) - existing_dirs == dirs_in_use


def test_clustering_handles_hot_token_nulls_and_same_token_across_columns(
    spark, as_on_a_cluster
):
    rng = random.Random(5)

    def random_token():
        return rng.choice([None, f"t{rng.randrange(900)}"])

    rows = [
        (key, "placeholder" if key % 3 == 0 else random_token(), random_token())
        for key in range(1500)
    ]
    df = spark.createDataFrame(rows, "id long, email string, phone string")
    assert to_multiset(cluster_by_tokens(df, "id", ["email", "phone"])) == to_multiset(
        reference_clusters(rows)
    )
