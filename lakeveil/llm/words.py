"""Vectorized word splitting, hashing and sliding windows over batches of texts.

Variable-length lists are stored as one flat array of values plus ``offsets``, where list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# The odd 64-bit constants of SplitMix64: its increment and the multipliers of its finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``vocabulary``, with one code per distinct word."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of strings, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(is_word)[list_offsets(lists)]
        return cls(codes[is_word], encoded.dictionary, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_texts(self.vocabulary)[self.codes]

    def respelt(self, replacements: pa.Array) -> "Words":
        """Replace each word with the words of its replacement text, given in vocabulary order."""
        parts = split_words(replacements)
        counts = np.diff(parts.offsets)[self.codes]
        codes = parts.codes[concat_ranges(parts.offsets[self.codes], counts)]
        return Words(codes, parts.vocabulary, lengths_to_offsets(counts)[self.offsets])

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Group the words at ``positions`` by ``offsets`` and join each group with single spaces."""
        return pc.binary_join(
            as_lists(self.vocabulary.take(self.codes[positions]), offsets), " "
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and CR."""
    return Words.from_lists(pc.ascii_split_whitespace(texts))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    byte_strings = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def as_packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of ids into a binary value of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans."""
    depth_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth_deltas[:size]) > 0


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and list index of every ``width``-value window within a list."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of each sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[shift : shift + n_windows]
    return window_hashes


def find_duplicate_windows(
    codes: np.ndarray, starts: np.ndarray, width: int, scopes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows by sorting, matching only within a scope if ``scopes`` is given.

    Returns indices into ``starts`` and a group id shared by equal windows. Hashes only filter out
    unique windows; the remaining candidates are compared by their codes, so the result is exact.
    """
    if not len(starts):
        return starts, starts
    hashes = rolling_hashes(mix(codes), width)[starts]
    if scopes is not None:
        hashes ^= mix(scopes)
    order = np.argsort(hashes)
    equals_next = np.diff(hashes[order]) == 0
    candidates = order[np.append(equals_next, False) | np.insert(equals_next, 0, False)]
    windows = sliding_window_view(codes, width)[starts[candidates]]
    if scopes is not None:
        windows = np.column_stack([windows, scopes[candidates].astype(codes.dtype)])
    window_bytes = (
        np.ascontiguousarray(windows)
        .view(f"V{windows.shape[1] * windows.itemsize}")
        .ravel()
    )
    _, group_ids, counts = np.unique(
        window_bytes, return_inverse=True, return_counts=True
    )
    is_duplicate = counts[group_ids] > 1
    return candidates[is_duplicate], group_ids[is_duplicate]
