"""Heuristic quality rules, recorded in a ledger of per-document metrics and failure bitmasks.

Texts are scanned once. A policy then selects which rules reject a document, so applying a new
policy or measuring the impact of a single rule only requires the ledger.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.llm.documents import whole_text
from lakeveil.llm.words import (
    Words,
    spans_to_mask,
    find_duplicate_windows,
    list_parent_indices,
    split_words,
    segment_sums,
    window_starts,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_alphabetic_words",
    "n_capital_words",
)

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3


class Rule(NamedTuple):
    """A named SQL predicate over the metric columns that is true for failing documents."""

    name: str
    fails: str


# A rule's index is its bit position, and stored ledgers depend on it: add new rules at the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("short_words", "word_chars < 3 * n_words"),
    Rule("long_words", "word_chars > 12 * n_words"),
    Rule("few_letters", "100 * n_alphabetic_words < 70 * n_words"),
    Rule("shouting", "100 * n_capital_words > 60 * n_words"),
    Rule("some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("very_long", "n_words > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned list of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    def mask(self, known_rules: Sequence[Rule] = RULES) -> int:
        """Return the bitmask of the policy's rules, raising ``ValueError`` for unknown rule names."""
        bit_by_name = {
            rule.name: 1 << position for position, rule in enumerate(known_rules)
        }
        if unknown := set(self.rules) - set(bit_by_name):
            raise ValueError(
                f"Policy {self.version} names unknown rules: {sorted(unknown)}"
            )
        return sum(bit_by_name[name] for name in set(self.rules))

    def keeps(self, known_rules: Sequence[Rule] = RULES) -> Column:
        """Return a predicate that is true for ledger rows that pass all of the policy's rules."""
        return F.col("failed_bits").bitwiseAND(self.mask(known_rules)) == 0


BASE_POLICY = Policy("base-1", ("few_words", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
    ),
)
STRICT_POLICY = Policy(
    "strict-1", (*STANDARD_POLICY.rules, "some_repeated_lines", "very_long")
)


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for each full text, and ``failed_bits`` with one bit per rule.

    Rows are evaluated independently, so ids may be null or duplicated. Null or empty text has
    all-zero metrics and fails only ``few_words``. The rule behind each bit is recorded in the
    ``failed_bits`` column metadata, which Parquet preserves.
    """
    if len(rules) > 63:
        raise ValueError("A ledger holds at most 63 rules.")
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    # Mark the UDF nondeterministic so filter pushdown doesn't evaluate it a second time.
    metrics = F.arrow_udf(_compute_metrics, schema).asNondeterministic()(whole_text())
    failed_bits = F.lit(0).cast("long")
    for position, rule in enumerate(rules):
        failed_bits = failed_bits.bitwiseOR(
            F.when(F.expr(rule.fails), 1 << position).otherwise(0)
        )
    with_metrics = docs.withColumn("failed_bits", metrics)
    with_metrics = with_metrics.withColumns(
        {name: F.col("failed_bits")[name] for name in METRIC_COLUMNS}
    )
    metadata = {"rules": [f"{name}: {predicate}" for name, predicate in rules]}
    return with_metrics.withColumn("failed_bits", failed_bits).withMetadata(
        "failed_bits", metadata
    )


def write_ledger(
    docs: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write each row's id, metrics and failure bitmask to a new directory, and read them back."""
    ledger = evaluate_rules(docs, rules).select(
        "doc_id", *METRIC_COLUMNS, "failed_bits"
    )
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a ``kept`` flag and the ``policy`` version that determined it.

    Raises ``ValueError`` if any of the policy's rules is missing from the ledger or was evaluated
    with a different definition than the one in ``rules``.
    """
    _validate_ledger_rules(ledger, rules, policy.mask(rules))
    return ledger.withColumns(
        {"kept": policy.keeps(rules), "policy": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass a policy, with their original columns, in one pass without a shuffle."""
    rows = docs.select("text", F.struct("*").alias("document"))
    return evaluate_rules(rows).filter(policy.keeps()).select("document.*")


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each policy and rule, measure the effect of enabling or disabling only that rule.

    ``n_failing`` counts the rows that fail the rule. ``n_decided`` of them, totalling
    ``words_decided`` words, fail no other rule in the policy, so this rule alone determines whether
    they are kept. ``failed_with`` is the bitwise OR of ``failed_bits`` over all failing rows.
    """
    _validate_ledger_rules(ledger, rules, ~0)
    bitmask_counts = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("rows"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("in_policy"),
            F.lit(1 << position).cast("long").alias("bit"),
            F.lit(policy.mask(rules) & ~(1 << position)).cast("long").alias("others"),
        )
        for policy in policies
        for position, rule in enumerate(rules)
    ]
    failed_bits = F.col("failed_bits")
    fails_rule = failed_bits.bitwiseAND(F.col("bit")) != 0
    is_sole_failure = fails_rule & (failed_bits.bitwiseAND(F.col("others")) == 0)
    return (
        bitmask_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule", "in_policy")
        .agg(
            F.sum(F.when(fails_rule, F.col("rows")).otherwise(0)).alias("n_failing"),
            F.sum(F.when(is_sole_failure, F.col("rows")).otherwise(0)).alias(
                "n_decided"
            ),
            F.sum(F.when(is_sole_failure, F.col("words")).otherwise(0)).alias(
                "words_decided"
            ),
            F.bit_or(F.when(fails_rule, failed_bits).otherwise(0)).alias("failed_with"),
        )
    )


def _validate_ledger_rules(ledger: DataFrame, rules: Sequence[Rule], mask: int) -> None:
    recorded_rules = dict(
        enumerate(ledger.schema["failed_bits"].metadata.get("rules", []))
    )
    for position, (name, predicate) in enumerate(rules):
        if (
            mask >> position & 1
            and recorded_rules.get(position) != f"{name}: {predicate}"
        ):
            raise ValueError(
                f"The ledger is stale: it has no bit for rule {name} as it is now."
            )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)

    def sum_per_text(per_word: pa.Array) -> np.ndarray:
        return segment_sums(
            per_word.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )

    starts, row_indices = window_starts(words.offsets, _REPEAT_WINDOW)
    repeat_starts = starts[
        find_duplicate_windows(words.codes, starts, _REPEAT_WINDOW, row_indices)[0]
    ]
    is_repeated = spans_to_mask(
        len(words.codes), repeat_starts, repeat_starts + _REPEAT_WINDOW
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, f"[{_SYMBOLS}]")
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(is_repeated, words.offsets),
        "n_lines": n_lines,
        "n_alphabetic_words": sum_per_text(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in METRIC_COLUMNS], METRIC_COLUMNS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    trimmed_lengths = pc.binary_length(
        pc.ascii_trim_whitespace(lines.vocabulary)
    ).to_numpy()
    has_word = (trimmed_lengths > 0)[lines.codes]
    row_indices = list_parent_indices(lines.offsets)[has_word]
    distinct_line_rows = np.unique(row_indices << 32 | lines.codes[has_word]) >> 32
    return np.bincount(row_indices, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )
