"""Detect benchmark contamination in documents, even when parts of an item are reordered.

Tokens are lowercased runs of letters and digits. A *seed* is an n-gram of ``min_match`` tokens.
Benchmark seeds are matched to document seeds with a map-side join, so the corpus isn't shuffled.
Candidate pairs whose seeds could cover enough of an item are verified with greedy string tiling.

Text shared by many items, such as a question template, would pair each of those items with every
document that contains it. Each item is therefore joined only on its rarer seeds, at least one of
which must match in any leak. Common seeds still count towards its coverage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    store,
    whole_text,
    without,
)
from lakeveil.llm.tiling import Tile, greedy_string_tiling
from lakeveil.llm.words import (
    list_parent_indices,
    concat_ranges,
    split_words,
    rolling_hashes,
    window_starts,
)

_MATCHES_SCHEMA = """
    doc_id long, checksum int, item_id long, coverage double,
    tiles array<struct<item_start: long, doc_start: long, length: long>>"""
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "coverage": pa.float64(),
    "tiles": pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields])),
}
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item has leaked if its tiles cover at least ``min_coverage`` of it and at least
    ``min_tokens`` tokens (or the whole item, if it is shorter).

    Tiles have at least ``min_match`` tokens, so a shorter item never matches. The benchmark is
    broadcast in blocks of about ``block_chars``, and each block costs one scan of the corpus.
    """

    min_coverage: float = 0.5
    min_match: int = 5
    min_tokens: int = 10
    block_chars: int = 16_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document row's leaked ``item_id`` values, with their ``coverage`` and ``tiles``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Its rows are deduplicated, and null texts
    match nothing. Null ids on either side are treated like any other id. Tile positions are
    zero-based token offsets.
    """
    texts = select_keyed_texts(docs)
    items = benchmark.select(
        F.col("item_id").cast("long"), whole_text().alias("text")
    ).distinct()
    total_chars = items.agg(F.sum(F.length("text") + 8)).first()[0] or 0
    num_blocks = max(math.ceil(total_chars / overlap.block_chars), 1)
    matches = []
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        items_bc = docs.sparkSession.sparkContext.broadcast(block_items.toArrow())
        matches.append(
            store(
                texts.mapInArrow(
                    partial(_match_benchmark_items, items_bc, overlap), _MATCHES_SCHEMA
                )
            ).rows
        )
        items_bc.destroy()
    return reduce(DataFrame.unionByName, matches)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``contaminated``, the maximum ``coverage`` of any leaked item (or 0) and ``item_ids``."""
    grouped_leaks = find_leaks(docs, benchmark, overlap).groupBy(*ROW_KEY)
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    leak_summary = store(
        grouped_leaks.agg(F.max("coverage").alias("coverage"), item_ids)
    )
    return join_on_row_key(docs, leak_summary.rows).withColumns(
        {
            "contaminated": F.col("coverage").isNotNull(),
            "coverage": F.coalesce("coverage", F.lit(0.0)),
            "item_ids": F.coalesce("item_ids", F.array().cast("array<long>")),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that contain no leaked item, preserving the input schema."""
    contaminated_keys = store(
        find_leaks(docs, benchmark, overlap).select(*ROW_KEY).distinct()
    )
    return without(docs, contaminated_keys.rows)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and per-text offsets. Each distinct word is tokenized only once."""
    words = split_words(pc.utf8_lower(texts))
    is_alnum = pc.utf8_is_alnum(words.vocabulary)
    normalized = pc.replace_substring_regex(
        words.vocabulary.filter(pc.invert(is_alnum)), r"[^\pL\pN\pM]+", " "
    )
    tokens = words.respelt(
        pc.replace_with_mask(words.vocabulary, pc.invert(is_alnum), normalized)
    )
    return tokens.hashes(), tokens.offsets


class SeedIndex:
    """An index of the seeds in a block of benchmark items, sorted by hash for joining."""

    def __init__(self, items: pa.Table, overlap: OverlapConfig):
        self._width = overlap.min_match
        self._ids = items["item_id"].to_pylist()
        self._tokens, self._offsets = hash_tokens(items["text"].combine_chunks())
        self._item_of, self._sizes = list_parent_indices(self._offsets), np.diff(
            self._offsets
        )
        min_covered = np.ceil(self._sizes * overlap.min_coverage - 1e-9).astype(
            np.int64
        )
        self._needed = np.maximum(
            min_covered, np.minimum(self._sizes, max(overlap.min_tokens, 1))
        )
        self._windows = rolling_hashes(self._tokens, self._width)

        starts, _ = window_starts(self._offsets, self._width)
        starts = starts[np.argsort(self._windows[starts])]
        self._distinct, counts = np.unique(self._windows[starts], return_counts=True)
        rare_starts = starts[self._are_rare(starts, np.repeat(counts, counts))]
        self._rare_hashes, self._rare_items = (
            self._windows[rare_starts],
            self._item_of[rare_starts],
        )
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._slots(self._distinct)] = True

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that match an indexed seed."""
        candidates = np.flatnonzero(self._sieve[self._slots(hashes)])
        left, right = _find_equal_ranges(self._distinct, hashes[candidates])
        return candidates[right > left]

    def joined_items(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the items with a rare seed that matches one of ``seeds``."""
        left, right = _find_equal_ranges(self._rare_hashes, np.unique(seeds))
        return np.unique(self._rare_items[concat_ranges(left, right - left)])

    def leaks(self, tokens: np.ndarray, seeds: np.ndarray) -> Iterator[dict]:
        """Yield the items that have leaked into a document, given its tokens and matching seeds."""
        candidates = self.joined_items(seeds)
        starts = concat_ranges(
            self._offsets[candidates], self._sizes[candidates] - self._width + 1
        )
        matched_starts = starts[np.isin(self._windows[starts], seeds)]
        covered_positions = np.unique(matched_starts[:, None] + np.arange(self._width))
        items, upper_bounds = np.unique(
            self._item_of[covered_positions], return_counts=True
        )
        for item in items[upper_bounds >= self._needed[items]]:
            pattern = self._tokens[self._offsets[item] : self._offsets[item + 1]]
            tiles = greedy_string_tiling(pattern, tokens, self._width)
            num_covered = sum(tile.length for tile in tiles)
            if num_covered >= self._needed[item]:
                coverage = num_covered / len(pattern)
                yield {
                    "item_id": self._ids[item],
                    "coverage": coverage,
                    "tiles": sorted(tiles),
                }

    def _are_rare(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the rare seeds.

        Each item's most frequent seeds are excluded, as long as together they cover too few tokens
        to count as a leak.
        """
        max_counts = np.zeros(len(self._tokens), np.int64)
        for shift in range(self._width):
            max_counts[starts + shift] = np.maximum(max_counts[starts + shift], counts)
        sorted_counts = max_counts[np.lexsort((-max_counts, self._item_of))]
        cutoff_indices = self._offsets[:-1] + np.minimum(self._needed, self._sizes) - 1
        return counts <= sorted_counts[cutoff_indices[self._item_of[starts]]]

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _find_equal_ranges(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return sorted_hashes.searchsorted(hashes), sorted_hashes.searchsorted(
        hashes, side="right"
    )


def _match_benchmark_items(
    items: Broadcast, overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seed_index = SeedIndex(items.value, overlap)
    for batch in batches:
        tokens, offsets = hash_tokens(batch["text"])
        starts, row_indices = window_starts(offsets, overlap.min_match)
        hashes = rolling_hashes(tokens, overlap.min_match)[starts]
        hits = seed_index.known(hashes)
        hit_rows, group_starts = np.unique(row_indices[hits], return_index=True)
        leaks = [
            (row, leak)
            for row, row_seeds in zip(
                hit_rows, np.split(hashes[hits], group_starts[1:])
            )
            for leak in seed_index.leaks(
                tokens[offsets[row] : offsets[row + 1]], row_seeds
            )
        ]
        if leaks:
            matches = batch.select(ROW_KEY).take([row for row, _ in leaks])
            for name, dtype in _LEAK_FIELDS.items():
                matches = matches.append_column(
                    name, pa.array([leak[name] for _, leak in leaks], dtype)
                )
            yield matches
