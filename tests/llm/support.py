"""Synthetic texts, edge-case rows and reference implementations for the corpus operator tests."""

import os
import random
import re
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic texts that break naive splitting, trimming or encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "no\u00a0break\u2003space\x1cand\x85next",
    "İSTANBUL Zoë Zoe\u0308 ΟΔΟΣ 日本語😀 \x00nul",
    "it's   we'll\r\n\r\n 12345 <|endoftext|> #$%&*|<>",
    "a " * 300,
    "x" * 30_000,
]


def generate_text(seed, num_words):
    """Generate random text whose word n-grams are unlikely to repeat within or across seeds."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def edited(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows(first_id=1000):
    """Build rows with edge-case texts, a very long text, duplicates, an ID conflict and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 40_000)], first_id))
    duplicate_row = (first_id + 50, generate_text("twice", 60))
    shared_id = first_id + 51
    null_id_rows = [
        (None, generate_text("nameless", 60)),
        (None, duplicate_row[1]),
        (None, None),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text("a", 60)),
        (shared_id, generate_text("b", 60)),
        *null_id_rows,
    ]


def documents(spark, rows, conflicting_columns=()):
    """Create a (doc_id, text) DataFrame with extra string columns to test name collisions.

    The extra columns are named after the operators' temporary and output columns.
    """
    extra_columns = [
        "checksum",
        "document",
        "row_key",
        "odd.name",
        *conflicting_columns,
    ]
    extra_schema = "".join(f", `{name}` string" for name in extra_columns)
    return spark.createDataFrame(
        [(*row, *extra_columns) for row in rows], DOCUMENT_SCHEMA + extra_schema
    )


def assert_extra_columns_preserved(result):
    """Assert that the default extra columns from :func:`documents` are present and unchanged."""
    extra_columns = ["checksum", "document", "row_key", "odd.name"]
    assert result and all(row[name] == name for row in result for name in extra_columns)


def split_words(text):
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def weighted_jaccard(left, right, shingle_size=5):
    """Compute the weighted Jaccard similarity of two texts' shingle counts."""

    def count_shingles(text):
        words = split_words(text.lower())
        starts = range(max(len(words) - shingle_size + 1, 1))
        return Counter(tuple(words[start : start + shingle_size]) for start in starts)

    left = count_shingles(left)
    right = count_shingles(right)
    return (left & right).total() / (left | right).total()


def get_tokenizer_path(name):
    """Return the path to a public tokenizer vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
