"""Allow or block URLs using hand-written rules, falling back to gradient-boosted trees.

The model's features come from the URL string alone, so pages can be classified before fetching.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import fold_name
from lakeveil.llm.trees import (
    Scorer,
    balanced_sample,
    character_entropy,
    fit,
    char_class_ratio,
)
from lakeveil.operators.checkpoints import materialize
from lakeveil.operators.skew import skew_join

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_WEIGHT = 20
# A word is suspicious if it appears in URLs of at least this many hosts, nearly all of them blocked.
_MIN_ALARM_HOSTS, _MIN_ALARM_RATE = 5, 0.9


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A fitted scorer with per-suffix labelled URL counts and block rates, and suspicious words."""

    scorer: Scorer
    suffixes: DataFrame
    overall_rate: float
    alarm_words: tuple[str, ...]


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def train_url_model(
    labelled_df: DataFrame,
    max_training_rows: int = 20_000,
    max_suspicious_words: int = 2_000,
) -> UrlModel:
    """Train a URL classifier on ``url`` and ``label``, which is true for URLs to block.

    Suffix and word statistics are computed over all rows, and the suspicious words found on the
    most hosts become a feature. The trees are fitted to a class-balanced sample of at most
    ``max_training_rows``. Null labels are ignored. With a single class the model always predicts
    that class, and with no labels it allows every URL.
    """
    urls_df = labelled_df.select("url", "label").filter(F.col("label").isNotNull())
    by_suffix = _with_url_parts(urls_df).groupBy("suffix")
    counts_df = materialize(
        by_suffix.agg(F.count("*").alias("urls"), F.count_if("label").alias("bad"))
    )
    overall_rate = counts_df.agg(F.sum("bad") / F.sum("urls")).first()[0] or 0.0
    smoothed_rate = (F.col("bad") + _PRIOR_WEIGHT * overall_rate) / (
        F.col("urls") + _PRIOR_WEIGHT
    )
    suffixes_df = counts_df.select("suffix", "urls", smoothed_rate.alias("rate"))
    sample_df = _with_url_parts(balanced_sample(urls_df, max_training_rows))
    classifier = GBTClassifier(
        maxIter=12, maxDepth=4, stepSize=0.3, minInstancesPerNode=2, seed=1
    )
    suspicious_words = _find_suspicious_words(
        _with_url_parts(urls_df), max_suspicious_words
    )
    scorer = fit(
        classifier,
        sample_df.join(suffixes_df, "suffix", "left"),
        _features(overall_rate, suspicious_words),
    )
    return UrlModel(scorer, suffixes_df, overall_rate, suspicious_words)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` or null, ``block_probability`` and ``verdict``.

    The longest matching rule wins, with ties broken by the longer host and then by ``block``. A URL
    that is null or has no ``://`` has an empty host and path, so it falls back to the model. Rows
    are classified independently and their other columns pass through unchanged. Every rule is
    checked against every URL, so this is intended for small, hand-written rule lists.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule's verdict must be allow or block, not {sorted(invalid_verdicts)}."
        )
    urls_df = _with_url_parts(pages_df.select("url", F.struct("*").alias("page")))
    enriched_df = skew_join(urls_df, model.suffixes, "suffix", "left")
    features = _features(model.overall_rate, model.alarm_words)
    scored_df = model.scorer.score(enriched_df, features, "block_probability")
    matched_df = scored_df.withColumn("fitting", _best_matching_rule(rules))
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.concat("fitting.host", "fitting.path"),
        "verdict": F.coalesce("fitting.verdict", model_verdict),
        "block_probability": F.col("block_probability"),
    }
    passthrough_cols = {
        name: F.col("page")[name]
        for name in pages_df.columns
        if fold_name(name) not in added_cols
    }
    return matched_df.select(
        *(value.alias(name) for name, value in (passthrough_cols | added_cols).items())
    )


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked_rules = sorted(
        ([rule.verdict, fold_name(rule.host), rule.path] for rule in rules),
        key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule),
        reverse=True,
    )
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in ranked_rules))
    dotted_host = F.concat(F.lit("."), "host")
    matching_rules = F.filter(
        rules_array.cast("array<struct<verdict: string, host: string, path: string>>"),
        lambda rule: dotted_host.endswith(F.concat(F.lit("."), rule.host))
        & F.col("path").startswith(rule.path),
    )
    return F.get(matching_rules, 0)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    parts = {
        "url": url,
        "host": extract_host(url),
        "path": extract_path(url),
        "query": _extract_url_part(url, 3),
    }
    return df.withColumns(parts).withColumn(
        "suffix", F.substring_index("host", ".", -1)
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,20}"), 0)


def _find_suspicious_words(df: DataFrame, max_words: int) -> tuple[str, ...]:
    """Return the top suspicious words, counted by host so one large site can't flag its own name."""
    word = F.explode(_words(F.concat_ws("/", "host", "path"))).alias("word")
    block_rate = F.avg(F.col("label").cast("int")).alias("blocked")
    word_hosts_df = (
        df.select(word, "host", "label").groupBy("word", "host").agg(block_rate)
    )
    word_stats_df = word_hosts_df.groupBy("word").agg(
        F.count("*").alias("hosts"), F.avg("blocked").alias("rate")
    )
    suspicious_df = word_stats_df.filter(
        f"hosts >= {_MIN_ALARM_HOSTS} AND rate >= {_MIN_ALARM_RATE}"
    )
    return tuple(
        row.word
        for row in suspicious_df.orderBy(F.desc("hosts"), "word").take(max_words)
    )


def _features(
    overall_rate: float, suspicious_words: Sequence[str]
) -> dict[str, Column]:
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))

    def count_suspicious_words(text: Column) -> Column:
        return F.size(F.filter(_words(text), lambda word: word.isin(*suspicious_words)))

    return {
        "host_alarm_words": count_suspicious_words(host),
        "path_alarm_words": count_suspicious_words(path),
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": char_class_ratio(url, "[0-9]"),
        "host_digit_ratio": char_class_ratio(host, "[0-9]"),
        "host_vowel_ratio": char_class_ratio(host, "[aeiou]"),
        "url_entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^?&]+")),
        "query_length": F.length(query),
        "suffix_length": F.length("suffix"),
        "suffix_urls": F.col("urls"),
        "suffix_rate": F.coalesce("rate", F.lit(overall_rate)),
    }
