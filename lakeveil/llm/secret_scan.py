"""Detect keys, tokens and passwords in text, using a random forest to filter false positives.

Regexes extract *candidates*: long runs of characters typical of keys, values assigned to names such
as ``password``, and passwords in URLs. Most are checksums, identifiers, placeholders or long words.
The classifier separates these from real secrets using character-level features, the file path and
the surrounding context.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    store,
    whole_text,
)
from lakeveil.llm.trees import (
    Scorer,
    balanced_sample,
    character_entropy,
    fit,
    char_class_ratio,
)
from lakeveil.llm.words import split_words

# Keywords that indicate a credential, a public identifier or an example value.
_SECRET_KEYWORD_PATTERN = "passw(?:or)?d|pwd|secret|token|key|credential|auth|bearer"
_IDENTIFIER_KEYWORD_PATTERN = (
    "commit|sha|md5|checksum|digest|hash|etag|uuid|version|(?<![a-z])id(?![a-z])"
)
# Key and token types that aren't secrets, such as primary keys and page tokens.
_NON_SECRET_KEY_PATTERN = (
    "(?:sort|primary|foreign|partition|cache|public|object|idempotency|page)[_ -]?[kt]"
)
_EXAMPLE_KEYWORD_PATTERN = (
    "example|sample|dummy|fake|placeholder|your|changeme|xxxx|test"
)
# Path fragments that suggest live configuration, and those that suggest documentation or fixtures.
_CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|deploy|prod|credentials|\.ya?ml|\.properties"
)
_EXAMPLE_PATH_PATTERN = r"test|example|sample|fixture|docs?/|readme|\.md|\.lock"

_LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_SECRET_ASSIGNMENT_PATTERN = rf"""(?i)(?:{_SECRET_KEYWORD_PATTERN})["']?[ \t]{{0,3}}[:=][ \t]{{0,3}}["']?([^\s"']{{6,}})"""
_URL_PASSWORD_PATTERN = r"://[^\s/:@]*:([^\s/@]+)@"
_CONTEXT_CHARS = 80
_CANDIDATE_SCHEMA = pa.schema(
    {"start": pa.int64(), "end": pa.int64()}
    | {name: pa.string() for name in ("value", "before", "after")}
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest scorer and the dictionary used to compute its features."""

    scorer: Scorer
    dictionary: tuple[str, ...]


def build_dictionary(docs: DataFrame, max_words: int = 5_000) -> list[str]:
    """Return the corpus's most frequent lower-cased words of 3 to 8 ASCII letters."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(pc.ascii_lower(batch["text"]))
            frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
            batch_counts = pa.record_batch(
                {"word": words.vocabulary, "uses": frequencies}
            )
            yield batch_counts.filter(
                pc.match_substring_regex(words.vocabulary, "^[a-z]{3,8}$")
            )

    partial_counts = (
        select_keyed_texts(docs)
        .select("text")
        .mapInArrow(count_words, "word string, uses long")
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return [
        row.word
        for row in word_counts.orderBy(F.desc("uses"), "word")
        .limit(max_words)
        .collect()
    ]


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate, with its row key, ``path``, span, ``value`` and context.

    ``start`` and ``end`` are zero-based code point offsets; spans don't overlap. Rows are scanned
    independently, so ids may be null or duplicated. A null path is treated as empty, and null text
    yields no candidates. The values are plaintext, so take care where they are stored.
    """
    path = whole_text(path_column) if path_column else F.lit("")
    texts = docs.select(
        column("doc_id").cast("long"),
        F.hash("text").alias("checksum"),
        path.alias("path"),
        whole_text().alias("text"),
    )
    return texts.mapInArrow(
        _extract_candidates,
        """doc_id long, checksum int, path string,
        start long, end long, value string, before string, after string""",
    )


def train_secret_model(
    labelled_candidates: DataFrame,
    dictionary: Sequence[str],
    max_training_rows: int = 20_000,
) -> SecretModel:
    """Train a classifier on reviewed candidates, where ``label`` is true for real secrets.

    The forest is fitted on a class-balanced sample of at most ``max_training_rows``; null labels
    are ignored. If only one class is present, the model always predicts it. With no labelled rows,
    it classifies every candidate as a secret.
    """
    training_data = labelled_candidates.select(
        "path", "value", "before", "after", "label"
    )
    sample = balanced_sample(training_data, max_training_rows).cache()
    try:
        if sample.isEmpty():
            return SecretModel(Scorer(None, 1.0), tuple(dictionary))
        classifier = RandomForestClassifier(numTrees=30, maxDepth=12, seed=1)
        return SecretModel(
            fit(classifier, sample, _features(dictionary)), tuple(dictionary)
        )
    finally:
        sample.unpersist()


def classify_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``secret_probability`` and ``is_secret``, and drop the plaintext columns."""
    scored = model.scorer.score(
        candidates, _features(model.dictionary), "secret_probability"
    )
    is_secret = F.col("secret_probability") >= threshold
    return scored.withColumn("is_secret", is_secret).drop("value", "before", "after")


def redact_secrets(
    docs: DataFrame, classified_candidates: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Add ``n_secrets`` and ``redacted_text``, in which each secret is replaced by ``mask``."""
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("n_secrets")
    secret_spans = store(
        classified_candidates.filter("is_secret").groupBy(*ROW_KEY).agg(spans)
    )

    @F.arrow_udf("string")
    def mask_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for text, row_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            bounds = [
                0,
                *(
                    span[field]
                    for span in row_spans or ()
                    for field in ("start", "end")
                ),
                len(text),
            ]
            results.append(
                mask.join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        return pa.array(results, pa.string())

    return join_on_row_key(docs, secret_spans.rows).withColumns(
        {
            "n_secrets": F.coalesce(F.array_size("n_secrets"), F.lit(0)),
            "redacted_text": mask_spans(whole_text(), "n_secrets"),
        }
    )


def _extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    credential_regex = re.compile(
        f"{_SECRET_ASSIGNMENT_PATTERN}|{_URL_PASSWORD_PATTERN}"
    )
    for batch in batches:
        # Prefilter with Arrow's regex kernel, which is much faster but doesn't return match spans.
        has_long_token = pc.match_substring_regex(
            batch["text"], _LONG_TOKEN_PATTERN.pattern
        ).to_pylist()
        has_credential = pc.match_substring_regex(
            batch["text"], credential_regex.pattern
        ).to_pylist()
        row_indices, records = [], []
        for row_index in np.flatnonzero(np.logical_or(has_long_token, has_credential)):
            text = batch["text"][row_index].as_py()
            spans = [match.span() for match in _LONG_TOKEN_PATTERN.finditer(text)]
            if has_credential[row_index]:
                spans += [
                    match.span(match.lastindex)
                    for match in credential_regex.finditer(text)
                ]
            for start, end in _merge_spans(spans):
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                after = text[end : end + _CONTEXT_CHARS]
                row_indices.append(row_index)
                records.append((start, end, text[start:end], before, after))
        if records:
            source_rows = batch.drop_columns("text").take(row_indices)
            candidates = pa.record_batch(
                list(map(list, zip(*records))), schema=_CANDIDATE_SCHEMA
            )
            yield pa.record_batch(
                source_rows.columns + candidates.columns,
                source_rows.column_names + _CANDIDATE_SCHEMA.names,
            )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _dictionary_coverage(value: Column, dictionary: Sequence[str]) -> Column:
    """Return the fraction of a value's characters that are covered by dictionary words."""
    if not dictionary:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def compute_coverage(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for word in dictionary:
            automaton.add_word(word.lower(), len(word))
        automaton.make_automaton()

        def coverage_ratio(text: str) -> float:
            is_covered = bytearray(len(text))
            for end_index, length in automaton.iter(text):
                is_covered[end_index + 1 - length : end_index + 1] = b"\1" * length
            return sum(is_covered) / max(len(text), 1)

        for values in batches:
            yield pa.array(
                map(coverage_ratio, pc.ascii_lower(values).to_pylist()), pa.float64()
            )

    return compute_coverage(value)


def _features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, path, before, after = map(whole_text, ("value", "path", "before", "after"))
    n_bigrams = F.greatest(F.length(value) - 1, F.lit(1))
    char_class_runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    letter_digit_changes = F.regexp_count(
        value, F.lit(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])")
    )
    preceding_words = F.regexp_extract(before, r"(?:\S+\s+){0,2}\S*$", 0)

    def contains_keyword(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    return {
        "length": F.length(value),
        "entropy": character_entropy(value),
        "class_changes": (char_class_runs - 1) / n_bigrams,
        "letter_digit_changes": letter_digit_changes / n_bigrams,
        "repeats": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / n_bigrams,
        "digits": char_class_ratio(value, "[0-9]"),
        "separators": char_class_ratio(value, "[-_/.]"),
        "capitals": char_class_ratio(value, "[A-Z]"),
        "symbols": char_class_ratio(value, "[!#$%&*?@^~]"),
        "is_words": value.rlike(r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[-_./:,])++$"),
        "is_reference": value.rlike(r"^[$<{%]\W?[A-Za-z_ -]++\W*$|[a-z][(\[]"),
        "has_key_prefix": value.rlike(
            r"^(?:[a-z]{2,6}[-_](?:[a-z]+[-_])?|[A-Z]{4})[^\W_]{12}"
        ),
        "in_url_login": before.rlike(r"://[^\s/:@]*:$") & after.startswith("@"),
        "in_link": before.rlike(r"://\S*$") | value.startswith("/"),
        "in_data": before.rlike(r"base64,$"),
        "dictionary_coverage": _dictionary_coverage(value, dictionary),
        "says_example": contains_keyword(value, _EXAMPLE_KEYWORD_PATTERN),
        "settings_path": contains_keyword(path, _CONFIG_PATH_PATTERN),
        "example_path": contains_keyword(path, _EXAMPLE_PATH_PATTERN),
        "after_secret_word": contains_keyword(preceding_words, _SECRET_KEYWORD_PATTERN),
        "after_identifier_word": contains_keyword(
            preceding_words, _IDENTIFIER_KEYWORD_PATTERN
        ),
        "after_public_key": contains_keyword(preceding_words, _NON_SECRET_KEY_PATTERN),
        "near_example_word": contains_keyword(
            F.concat_ws(" ", before, after), _EXAMPLE_KEYWORD_PATTERN
        ),
        "is_assigned": before.rlike(r"""[:=]\S{0,3}\s*["']?$"""),
        "is_quoted": before.rlike("""["']$""") & after.rlike("""^["']"""),
    }
