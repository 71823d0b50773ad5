"""Running Karp-Rabin greedy string tiling (Wise, 1993) of two token sequences."""

from typing import NamedTuple

import numpy as np

from lakeveil.llm.words import lengths_to_offsets, rolling_hashes

_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A token run common to the pattern and the text: its start offset in each, and its length."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length ``min_match``.

    Tiles never overlap and may appear in any order. Ties are broken by the earliest position in the
    pattern, then in the text. Tokens are unsigned 64-bit hashes.
    """
    pattern_marks = np.zeros(len(pattern), bool)
    text_marks = np.zeros(len(text), bool)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        max_length, matches = _find_longest_matches(
            pattern, pattern_marks, text, text_marks, search_length
        )
        if not matches:
            if search_length == min_match:
                return tiles
            search_length = max(search_length // 2, min_match)
        for start, hits in matches.items():
            # New tiles are as long as these matches, so checking both endpoints detects any overlap.
            unmarked_hits = hits[
                ~(text_marks[hits] | text_marks[hits + max_length - 1])
            ]
            if (
                len(unmarked_hits)
                and not pattern_marks[start : start + max_length].any()
            ):
                tiles.append(tile := Tile(start, int(unmarked_hits[0]), max_length))
                pattern_marks[start : start + max_length] = True
                text_marks[tile.doc_start : tile.doc_start + max_length] = True


def _find_longest_matches(
    pattern: np.ndarray,
    pattern_marks: np.ndarray,
    text: np.ndarray,
    text_marks: np.ndarray,
    search_length: int,
) -> tuple[int, dict[int, np.ndarray]]:
    """Find the longest unmarked common runs of at least ``search_length`` tokens.

    Returns their length and a mapping from each pattern offset to its matching text offsets, in
    ascending order.
    """
    pattern_starts, pattern_hashes = _hash_unmarked_windows(
        pattern, pattern_marks, search_length
    )
    if not len(pattern_starts):
        return search_length, {}
    text_starts, text_hashes = _hash_unmarked_windows(text, text_marks, search_length)
    is_shared = np.isin(text_hashes, pattern_hashes)
    text_starts = text_starts[is_shared]
    text_hashes = text_hashes[is_shared]

    max_length, matches = search_length, {}
    for start, window_hash in zip(pattern_starts.tolist(), pattern_hashes):
        hits = text_starts[text_hashes == window_hash]
        if start and not pattern_marks[start - 1]:
            extends_left = (
                (hits > 0)
                & (text[hits - 1] == pattern[start - 1])
                & ~text_marks[hits - 1]
            )
            hits = hits[~extends_left]
        length = 0
        while (
            len(hits)
            and start + length < len(pattern)
            and not pattern_marks[start + length]
        ):
            ends = hits[: np.searchsorted(hits, len(text) - length)] + length
            extended_hits = (
                ends[(text[ends] == pattern[start + length]) & ~text_marks[ends]]
                - length
            )
            if not len(extended_hits):
                break
            hits, length = extended_hits, length + 1
            if len(hits) == 1:
                length_limit = min(len(pattern) - start, len(text) - hits[0])
                pattern_slice = slice(start, start + length_limit)
                text_slice = slice(hits[0], hits[0] + length_limit)
                stop_mask = (
                    (pattern[pattern_slice] != text[text_slice])
                    | pattern_marks[pattern_slice]
                    | text_marks[text_slice]
                )
                length = int(np.append(stop_mask, True).argmax())
                break
        if length > max_length:
            max_length, matches = length, {}
        if length == max_length:
            matches[start] = hits
    return max_length, matches


def _hash_unmarked_windows(
    tokens: np.ndarray, marks: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    cumulative_marks = lengths_to_offsets(marks)
    starts = np.flatnonzero(
        cumulative_marks[window_size:] == cumulative_marks[:-window_size]
    )
    return starts, rolling_hashes(tokens, window_size)[starts]
