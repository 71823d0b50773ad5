"""Document-level surface features that apply to any language with space-delimited words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.llm.documents import whole_text
from lakeveil.llm.words import (
    Words,
    as_lists,
    mix,
    split_words,
    segment_sums,
    window_starts,
)

# Increment whenever a feature changes, so that weights trained on older features are rejected.
FEATURES_VERSION = 1
# One regex per word class; a word belongs to a class if it contains a match.
_WORD_CLASS_PATTERNS = (
    r"\pL",
    r"\pN",
    r"[^\pL\pM\pN.,;:!?'\"()-]",
    r"\p{Lu}\p{Lu}",
    r"^\p{Lu}",
    r"[!?]$",
    r"\.$",
    r"[,;:]$",
    r"^\pL{1,3}$",
    r"^.{25}",
)


def with_features(docs: DataFrame, output_column: str = "features") -> DataFrame:
    """Add a fixed-length feature vector for each text; all zeros for null or empty text.

    The features are text, line and word lengths, word class ratios and repetition ratios. Each
    ratio is also included squared, so a model can tolerate low values while penalising high ones.
    """
    return docs.withColumn(
        output_column, F.arrow_udf(_features, "array<double>")(whole_text())
    )


def _features(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    n_words = np.diff(words.offsets)
    n_lines = np.maximum(np.diff(lines.offsets), 1)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )

    class_counts = [
        sum_per_text(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in _WORD_CLASS_PATTERNS
    ]
    (word_repeats, top_word_repeats), (trigram_repeats, _) = _count_repeated_ngrams(
        words, 1
    ), _count_repeated_ngrams(words, 3)
    starts, text_indices = window_starts(words.offsets, 2)
    adjacent_repeats = np.bincount(
        text_indices, words.codes[starts] == words.codes[starts + 1], len(texts)
    )
    counts = np.array(
        [
            *class_counts,
            word_repeats,
            top_word_repeats,
            trigram_repeats,
            adjacent_repeats,
        ]
    )
    # Add one to the word count to smooth the ratios of very short texts.
    ratios = np.vstack(
        [counts / (n_words + 1), _count_repeated_ngrams(lines, 1)[0] / n_lines]
    )
    mean_word_length = sum_per_text(pc.utf8_length(words.vocabulary)) / np.maximum(
        n_words, 1
    )
    length_features = np.log1p([n_words, n_words / n_lines, mean_word_length]) / 5
    feature_matrix = np.vstack([length_features, ratios, ratios**2]).T
    return as_lists(
        feature_matrix.ravel(), np.arange(len(texts) + 1) * feature_matrix.shape[1]
    )


def _count_repeated_ngrams(
    words: Words, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total n-gram repeats and the repeats of its most frequent n-gram.

    The first occurrence of an n-gram doesn't count as a repeat.
    """
    starts, text_indices = window_starts(words.offsets, ngram_size)
    hashes = mix(text_indices)
    for offset in range(ngram_size):
        hashes = mix(hashes + words.codes[starts + offset].astype(np.uint64))
    _, first_indices, counts = np.unique(hashes, return_index=True, return_counts=True)
    max_repeats = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(max_repeats, text_indices[first_indices], counts - 1)
    return (
        np.bincount(text_indices[first_indices], counts - 1, len(max_repeats)),
        max_repeats,
    )
