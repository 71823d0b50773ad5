"""DartMinHash signatures of weighted sets of word shingles (Christiani, 2020).

An element of weight ``w`` defines a region of width ``w`` that is unbounded along the rank axis.
Darts are points of a hash-seeded Poisson process in that region, each assigned to one signature
coordinate. Each coordinate keeps its minimum-rank dart, so two sets collide on it with probability
equal to their weighted Jaccard similarity. Computing ``k`` coordinates takes about ``k log k``
darts in total, rather than ``k`` per element.

A shingle's weight is its occurrence count, so regions are divided into unit-width cells.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeveil.llm.words import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    split_words,
    rolling_hashes,
    window_starts,
)

_NO_DART = np.iinfo(np.uint64).max
# A dart's rank holds its area's depth in the high bits and its position in the area in the low bits.
_POSITION_BITS = np.uint64(44)
_AREAS_PER_BATCH = 1 << 15
# Poisson(1) inverse CDF: maps 16 bits of a unit area's hash to its number of darts.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def hash_weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one hash per occurrence of each lowercased shingle, and the per-text offsets.

    The n-th occurrence of a shingle maps to its n-th cell, so the Jaccard similarity of two texts'
    cells equals the weighted Jaccard similarity of their shingles. A text with fewer than
    ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    )
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    starts, text_indices = window_starts(offsets, shingle_size)
    shingles = mix(rolling_hashes(padded_hashes, shingle_size)[starts])

    group_keys = shingles ^ mix(text_indices)
    order = np.argsort(group_keys)
    run_starts = np.flatnonzero(np.diff(group_keys[order])) + 1
    occurrences = concat_ranges(0, np.diff(run_starts, prepend=0, append=len(order)))
    shingles[order] += occurrences.astype(np.uint64)
    return mix(shingles), lengths_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    )


def compute_signatures(
    cells: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one signature row per set: the minimum dart rank in each of ``num_hashes`` coordinates.

    Darts are generated in layers of increasing rank until every non-empty set has a dart in all
    of its coordinates.
    """
    weights = np.diff(offsets)
    signatures = np.full((len(weights), num_hashes), _NO_DART)
    depths = np.zeros(len(weights), np.int64)
    pending = np.flatnonzero(weights)
    target_darts = num_hashes * math.log(num_hashes) + num_hashes
    while len(pending):
        num_layers = np.ceil(target_darts / weights[pending]).astype(np.int64)
        batch_ids = (
            lengths_to_offsets(num_layers * weights[pending])[:-1] // _AREAS_PER_BATCH
        )
        for batch in np.split(
            np.arange(len(pending)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            set_ids = pending[batch]
            batch_cells = cells[concat_ranges(offsets[set_ids], weights[set_ids])]
            parents = list_parent_indices(lengths_to_offsets(weights[set_ids]))
            _throw_darts(
                signatures,
                set_ids[parents],
                batch_cells,
                depths[set_ids][parents],
                num_layers[batch][parents],
            )
        depths[pending] += num_layers
        pending = pending[(signatures[pending] == _NO_DART).any(axis=1)]
        target_darts = num_hashes
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit hash of each LSH band, seeded with the band index."""
    num_sets, num_hashes = signatures.shape
    by_band = signatures.reshape(num_sets, num_bands, num_hashes // num_bands)
    hashes = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), (num_sets, num_bands)
    )
    for row in range(num_hashes // num_bands):
        hashes = mix(hashes * GOLDEN_GAMMA + by_band[:, :, row])
    return hashes.view(np.int64)


def _throw_darts(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    cells: np.ndarray,
    depths: np.ndarray,
    num_layers: np.ndarray,
) -> None:
    """Generate darts for ``num_layers`` areas of each cell, starting at its current depth.

    Updates ``signatures`` in place, keeping the minimum rank per coordinate.
    """
    num_hashes = signatures.shape[1]
    area_depths = concat_ranges(depths, num_layers).view(np.uint64)
    area_hashes = mix(np.repeat(cells, num_layers) + area_depths * GOLDEN_GAMMA)
    dart_counts = _POISSON_TABLE[area_hashes.astype(np.uint16)]
    area_indices = np.repeat(np.arange(len(area_hashes)), dart_counts)
    darts = mix(
        area_hashes[area_indices] + concat_ranges(1, dart_counts).view(np.uint64)
    )
    positions = darts >> (np.uint64(64) - _POSITION_BITS)
    coordinates = (darts ^ (positions << (np.uint64(64) - _POSITION_BITS))).view(
        np.int64
    ) % num_hashes
    flat_indices = (
        np.repeat(set_ids * num_hashes, num_layers)[area_indices] + coordinates
    )
    np.minimum.at(
        signatures.reshape(-1),
        flat_indices,
        (area_depths << _POSITION_BITS)[area_indices] | positions,
    )
