"""Cluster near-duplicate documents using DartMinHash LSH banding and exact verification.

Two texts match if they share a band and the weighted Jaccard similarity of their shingles reaches
the threshold. A cluster is a connected component of matches. Candidate pairs are never materialized:

1. Exact duplicates are collapsed, and each LSH bucket's members get an edge to its minimum id. The
   connected components of those edges are the *candidate groups*; matches only occur within one.
2. Each group is verified in one task, which compares pairs that share a band and aren't connected
   yet. A group too large for one task is split into blocks, each compared with the first block.
3. Each text in a large group is also compared with its strongest candidate, favoring small buckets.
   This finds its near duplicate among many texts that only share a template.
4. A text in a large group is pruned if too few of its shingles occur outside its cluster for another
   match. Of the rest, only blocks outside the largest cluster are compared with all other blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeveil.functions.names import fold_name, quote_name
from lakeveil.llm.darts import (
    compute_band_hashes,
    hash_weighted_shingles,
    compute_signatures,
)
from lakeveil.llm.documents import ROW_KEY, select_keyed_texts, store
from lakeveil.llm.words import (
    as_lists,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    segment_sums,
)
from lakeveil.operators.checkpoints import ScratchTable
from lakeveil.operators.components import connected_components
from lakeveil.operators.skew import skew_join

# Fixed overhead added to each text's length, so the block size also limits the number of texts.
_CHARS_PER_TEXT = 2_000
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 8 in 100,000 at a similarity of 0.8, and
    5 in 10**12 at 0.9. ``block_chars`` limits memory per task and doesn't affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 7
    block_chars: int = 3_000_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in each document's cluster.

    Matching ignores case and whitespace. Texts without words only match exact duplicates, with null
    treated as empty. An id with multiple texts merges their clusters. A row with a null id matches
    nothing and gets a null ``class_id``.
    """
    passthrough_cols = [
        quote_name(name) for name in docs.columns if fold_name(name) != "class_id"
    ]
    clustered = docs.select(*passthrough_cols).join(
        _find_duplicate_ids(docs, similarity), "doc_id", "left"
    )
    return clustered.select(
        *passthrough_cols, F.coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster: the one with the minimum id, breaking ties by text.

    All rows with a null id are kept.
    """
    has_id = F.col("doc_id").isNotNull()
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("document.text")
    )
    rows = docs.filter(has_id).select("doc_id", F.struct("*").alias("document"))
    one_per_id = rows.withColumn("place", row_number).filter("place = 1")
    deduplicated = one_per_id.join(
        _find_duplicate_ids(docs, similarity), "doc_id", "left_anti"
    )
    return deduplicated.select("document.*").unionByName(docs.filter(~has_id))


def _find_duplicate_ids(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` that isn't its cluster's minimum, with that minimum as ``class_id``."""
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    sketches = store(
        texts.select(*ROW_KEY, digest, _compute_lsh_bands(similarity).alias("bands"))
    )
    first_row = F.min_by(F.struct(*ROW_KEY, "bands"), "doc_id").alias("first")
    unique_sketches = store(
        sketches.rows.groupBy("digest").agg(first_row).select("digest", "first.*")
    )

    near_edges = _find_duplicate_edges(texts, unique_sketches.rows, similarity)
    canonical_ids = unique_sketches.rows.select(
        "digest", F.col("doc_id").alias("parent")
    )
    exact_matches = skew_join(
        sketches.rows.select("digest", "doc_id"), canonical_ids, "digest"
    )
    exact_edges = exact_matches.select(F.col("doc_id").alias("node"), "parent").filter(
        "node != parent"
    )
    duplicate_ids = _select_component_labels(
        connected_components(exact_edges.unionByName(near_edges)), "class_id"
    )
    sketches.discard()
    unique_sketches.discard()
    return duplicate_ids


def _compute_lsh_bands(similarity: SimilarityConfig) -> Column:
    @F.arrow_udf("array<long>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        shingles, offsets = hash_weighted_shingles(texts, similarity.shingle_words)
        has_words = np.diff(offsets) > 0
        signatures = compute_signatures(
            shingles, offsets, similarity.bands * similarity.band_rows
        )
        hashes = compute_band_hashes(signatures[has_words], similarity.bands)
        return as_lists(
            hashes.ravel(), lengths_to_offsets(has_words * similarity.bands)
        )

    return hash_bands("text")


def _select_component_labels(components: DataFrame, name: str) -> DataFrame:
    return components.select(F.col("node").alias("doc_id"), F.col("parent").alias(name))


def _build_bucket_edges(sketches: DataFrame) -> ScratchTable:
    """Link each ``node`` to the minimum id of each of its buckets; small buckets add more ``strength``."""
    entries = sketches.select(
        F.explode("bands").alias("band"), F.col("doc_id").alias("node")
    )
    buckets = entries.groupBy("band").agg(
        F.min("node").alias("parent"), F.count("*").alias("size")
    )
    shared_buckets = store(buckets.filter("size > 1"))
    collisions = skew_join(entries, shared_buckets.rows, "band").filter(
        "node != parent"
    )
    bucket_edges = store(
        collisions.groupBy("node", "parent").agg(
            F.sum(1 / F.col("size")).alias("strength")
        )
    )
    shared_buckets.discard()
    return bucket_edges


def _find_candidate_groups(bucket_edges: DataFrame) -> DataFrame:
    """Return the candidate ``group`` of each ``doc_id`` that shares a band with another."""
    non_roots = _select_component_labels(connected_components(bucket_edges), "group")
    roots = non_roots.select(F.col("group").alias("doc_id"), "group").distinct()
    return non_roots.unionByName(roots)


def _find_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges with the same connected components as all matches between distinct texts."""
    bucket_edges = _build_bucket_edges(sketches)
    grouped = store(
        sketches.drop("digest").join(
            _find_candidate_groups(bucket_edges.rows), "doc_id"
        )
    )
    cost = (F.length("text") + _CHARS_PER_TEXT).alias("cost")
    with_texts = texts.join(grouped.rows, ROW_KEY).dropDuplicates(ROW_KEY)
    members = store(with_texts.select("*", cost, F.col("doc_id").alias("class_id")))
    grouped.discard()

    block_counts = store(
        members.rows.groupBy("group").agg(_blocks(F.sum("cost"), similarity, "blocks"))
    )
    with_block_counts = skew_join(members.rows, block_counts.rows, "group")
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    tile_ids = F.when(block == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(block)
    )
    edges = _linked_in_tiles(
        with_block_counts.withColumn("tile", F.explode(tile_ids)), similarity
    )

    large_groups = block_counts.rows.filter("blocks > 1")
    if not large_groups.isEmpty():
        large_group_members = skew_join(
            members.rows, large_groups, "group", "left_semi"
        )
        edges = edges.unionByName(
            _verify_strongest_candidates(
                _assign_clusters(large_group_members, edges),
                bucket_edges.rows,
                similarity,
            )
        )
        edges = edges.unionByName(
            _verify_remaining_candidates(
                _assign_clusters(large_group_members, edges), similarity
            )
        )
    for table in (bucket_edges, members, block_counts):
        table.discard()
    return edges


def _assign_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Update each member's ``class_id`` from the edges found so far."""
    labels = _select_component_labels(connected_components(edges), "class_id")
    clustered = members.drop("class_id").join(labels, "doc_id", "left")
    return clustered.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _verify_strongest_candidates(
    clustered: DataFrame, bucket_edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each text with its strongest candidate, if in a different cluster, and return new edges.

    Texts with the same parent are split into blocks, and only the parent is replicated to each block.
    """
    strongest = bucket_edges.groupBy("node").agg(
        F.max(F.struct("strength", "parent")).parent
    )
    assignments = clustered.select("doc_id", "class_id", "cost")
    parents = assignments.selectExpr(
        "doc_id AS parent", "class_id AS parent_class"
    ).distinct()
    candidates = store(assignments.join(strongest.toDF("doc_id", "parent"), "doc_id"))
    cross_cluster = store(
        skew_join(candidates.rows, parents, "parent").filter("class_id != parent_class")
    )
    block_counts = store(
        cross_cluster.rows.groupBy("parent").agg(
            _blocks(F.sum("cost"), similarity, "blocks")
        )
    )
    block = F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")
    child_blocks = skew_join(cross_cluster.rows, block_counts.rows, "parent").select(
        "doc_id", "parent", block
    )
    parent_blocks = block_counts.rows.selectExpr(
        "parent AS doc_id", "parent", "explode(sequence(0, blocks - 1))"
    )
    tile_assignments = child_blocks.union(parent_blocks).select(
        "doc_id", F.struct("parent", "block").alias("tile")
    )
    edges = _linked_in_tiles(
        clustered.join(tile_assignments.distinct(), "doc_id"), similarity
    )
    for table in (candidates, cross_cluster, block_counts):
        table.discard()
    return edges


def _verify_remaining_candidates(
    clustered: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the blocks of large groups that could still merge two clusters, and return new edges."""
    members = _prune_candidates(clustered, similarity)
    cluster_costs = members.rows.groupBy("group", "class_id").agg(
        F.sum("cost").alias("cost")
    )
    block_plans = store(
        cluster_costs.groupBy("group").agg(
            F.max_by("class_id", F.struct("cost", "class_id")).alias("main_class"),
            _blocks(F.sum("cost") - F.max("cost"), similarity, "open_blocks"),
            _blocks(F.max("cost"), similarity, "main_blocks"),
        )
    )
    with_plans = skew_join(
        members.rows, block_plans.rows.filter("open_blocks > 0"), "group"
    )
    in_main_cluster = F.col("class_id") == F.col("main_class")
    id_hash = F.xxhash64("doc_id")
    main_block = F.col("open_blocks") + F.pmod(id_hash, "main_blocks")
    block = F.when(in_main_cluster, main_block).otherwise(
        F.pmod(id_hash, "open_blocks")
    )
    num_comparisons = F.col("open_blocks") + F.when(in_main_cluster, 0).otherwise(
        F.col("main_blocks")
    )
    replicated = with_plans.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_comparisons - 1))
    )
    tile = F.struct(
        F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high")
    )
    edges = _linked_in_tiles(replicated.withColumn("tile", tile), similarity)
    members.discard()
    block_plans.discard()
    return edges


def _prune_candidates(members: DataFrame, similarity: SimilarityConfig) -> ScratchTable:
    """Keep rows that share enough shingles with other clusters in their group to possibly match."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = hash_weighted_shingles(
                batch["text"], similarity.shingle_words
            )
            per_text = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            yield per_text.take(list_parent_indices(offsets)).append_column(
                "cell", pa.array(shingles.view("i8"))
            )

    exploded = members.select("group", "class_id", *ROW_KEY, "text").mapInArrow(
        explode_shingles,
        "group long, class_id long, doc_id long, checksum int, size long, cell long",
    )
    shingles = exploded.withColumn("cell", F.xxhash64("group", "cell"))
    is_shared = (F.min("class_id") < F.max("class_id")).alias("is_shared")
    shared_shingles = store(
        shingles.groupBy("cell").agg(is_shared).filter("is_shared").drop("is_shared")
    )
    shared_counts = (
        skew_join(shingles, shared_shingles.rows, "cell", "left_semi")
        .groupBy(*ROW_KEY, "size")
        .count()
    )
    eligible = shared_counts.filter(
        F.col("count") / F.col("size") >= similarity.threshold - _ROUNDING_TOLERANCE
    )
    candidates = store(members.join(eligible.select(*ROW_KEY), ROW_KEY, "left_semi"))
    shared_shingles.discard()
    return candidates


def _blocks(cost: Column, similarity: SimilarityConfig, name: str) -> Column:
    return F.ceil(cost / similarity.block_chars).alias(name)


def _linked_in_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    tiles = members.select("group", "tile", "class_id", "bands", "text").groupBy(
        "group", "tile"
    )
    edges = tiles.applyInArrow(
        lambda tile: _merge_tile_clusters(tile, similarity), "node long, parent long"
    )
    return store(edges).rows


def _merge_tile_clusters(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge the clusters of matching texts in one tile, returning edges from old to new cluster ids."""
    initial_labels = tile["class_id"].to_numpy()
    band_lists = tile["bands"].combine_chunks()
    shingles, offsets = hash_weighted_shingles(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.diff(offsets)
    rows = np.flatnonzero(sizes)
    bands = band_lists.flatten().to_numpy().reshape(len(rows), similarity.bands)
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    in_current_row = np.zeros(len(unique_shingles), bool)
    labels = initial_labels.copy()

    for i, row in enumerate(rows):
        candidates = rows[:i][(bands[:i] == bands[i]).any(axis=1)]
        row_codes = codes[offsets[row] : offsets[row + 1]]
        in_current_row[row_codes] = True
        # Start with a small batch, since one match lets us skip the rest of that cluster.
        batch_size = 4
        while len(candidates := candidates[labels[candidates] != labels[row]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            batch_codes = codes[concat_ranges(offsets[batch], sizes[batch])]
            intersection = segment_sums(
                in_current_row[batch_codes], lengths_to_offsets(sizes[batch])
            )
            jaccard = intersection / (sizes[batch] + sizes[row] - intersection)
            matched_labels = labels[
                batch[jaccard >= similarity.threshold - _ROUNDING_TOLERANCE]
            ]
            if len(matched_labels):
                merged_labels = np.append(matched_labels, labels[row])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        in_current_row[row_codes] = False

    old_labels, first_rows = np.unique(initial_labels, return_index=True)
    changed = labels[first_rows] != old_labels
    return pa.table(
        {"node": old_labels[changed], "parent": labels[first_rows][changed]}
    )
