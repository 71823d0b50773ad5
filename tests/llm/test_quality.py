"""Test quality metrics against a reference implementation, and policies against labels."""

import re
from collections import Counter

import pytest

from lakeveil.llm import quality, queries
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan

# Synthetic texts mapped to the quality rules they are expected to fail.
EXPECTED_FAILURES_BY_TEXT = {
    generate_text(1, 49): {"few_words"},
    generate_text(2, 50): set(),
    f"{generate_text(3, 25)} {generate_text(4, 50)} {generate_text(3, 25)}": set(),
    f"{generate_text(3, 26)} {generate_text(4, 50)} {generate_text(3, 26)}": {
        "repeated_phrases"
    },
    generate_text(5, 60).replace(" ", "$ "): {"many_symbols"},
    generate_text(6, 60).upper(): {"shouting"},
    generate_text(7, 60).upper().replace(" ", "# "): {"many_symbols", "shouting"},
    " ".join(map(str, range(1000, 1060))): {"few_letters"},
    f"{generate_text(8, 60)}\nmenu\nmenu\n \n \n": {"some_repeated_lines"},
}


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def decode_failed_rules(bitmask):
    return {rule.name for bit, rule in enumerate(quality.RULES) if bitmask >> bit & 1}


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [*enumerate(EXPECTED_FAILURES_BY_TEXT), *make_edge_case_rows()]
    result = quality.evaluate_rules(
        documents(spark, rows, ["n_words", "failed_bits"])
    ).collect()
    assert len(result) == len(rows)
    assert_extra_columns_preserved(result)
    for row in result:
        assert tuple(
            row[name] for name in quality.METRIC_COLUMNS[:5]
        ) == reference_base_metrics(row.text)
        if row.text in EXPECTED_FAILURES_BY_TEXT or not row.text:
            assert decode_failed_rules(
                row.failed_bits
            ) == EXPECTED_FAILURES_BY_TEXT.get(row.text, {"few_words"})


def test_policies_and_ablations_use_only_stored_bitmask(spark, tmp_path):
    ledger_df = quality.write_ledger(
        documents(spark, list(enumerate(EXPECTED_FAILURES_BY_TEXT))),
        str(tmp_path / "ledger"),
    )
    assert "text" not in ledger_df.columns
    policies = [quality.BASE_POLICY, quality.STANDARD_POLICY, quality.STRICT_POLICY]
    for policy in policies:
        result = quality.apply_policy(ledger_df, policy).orderBy("doc_id").collect()
        assert [row.kept for row in result] == [
            not failed & set(policy.rules)
            for failed in EXPECTED_FAILURES_BY_TEXT.values()
        ]
    report = quality.compute_rule_ablations(ledger_df, policies).collect()
    assert len(report) == len(policies) * len(quality.RULES)
    for row in report:
        other_rules = set(
            next(p.rules for p in policies if p.version == row.policy)
        ) - {row.rule}
        failure_sets = [
            failed
            for failed in EXPECTED_FAILURES_BY_TEXT.values()
            if row.rule in failed
        ]
        assert (row.n_failing, decode_failed_rules(row.failed_with)) == (
            len(failure_sets),
            set().union(*failure_sets),
        )
        assert row.n_decided == sum(not failed & other_rules for failed in failure_sets)
    with pytest.raises(ValueError):
        quality.Policy("typo-1", ("no_such_rule",)).mask()


def test_rejects_ledger_with_missing_or_changed_rules(spark, tmp_path):
    quality.write_ledger(
        documents(spark, [(1, "text")]), f"{tmp_path}/ledger", quality.RULES[:2]
    )
    ledger_df = spark.read.parquet(f"{tmp_path}/ledger")
    assert not quality.apply_policy(ledger_df, quality.BASE_POLICY).first().kept
    changed_rules = (quality.Rule("few_words", "n_words < 1"), *quality.RULES[1:])
    for operation in (
        lambda: quality.apply_policy(ledger_df, quality.STANDARD_POLICY),
        lambda: quality.apply_policy(ledger_df, quality.BASE_POLICY, changed_rules),
        lambda: quality.compute_rule_ablations(ledger_df, [quality.BASE_POLICY]),
    ):
        with pytest.raises(ValueError, match="stale"):
            operation()


def test_filter_runs_in_single_pass_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            *enumerate(EXPECTED_FAILURES_BY_TEXT),
            (None, generate_text(2, 50)),
            (50, None),
        ],
        ["n_words"],
    )
    filtered_df = quality.filter_by_policy(docs_df)
    plan = get_physical_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {1, 2, 8, None}
    assert quality.filter_by_policy(documents(spark, [])).count() == 0


def test_quality_query_matches_reference_metrics_and_labels(spark, data_dir):
    docs_df, labels_df = (
        queries.load(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = queries.judge_quality(spark, data_dir).join(docs_df, "doc_id")
    for row in evaluated_df.join(labels_df, "doc_id", "left").collect():
        metrics = reference_base_metrics(row.text)
        assert tuple(row[1:6]) == metrics
        assert row.base_failed == (metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        if row.quality is not None:
            assert row.kept == (row.quality == 1 and not row.base_failed)


def test_ablation_query_matches_toggling_each_rule(spark, data_dir):
    ledger_rows = quality.evaluate_rules(
        queries.load(spark, data_dir, "documents")
    ).collect()
    policy_rules = {
        p.version: set(p.rules)
        for p in (quality.BASE_POLICY, quality.STANDARD_POLICY, quality.STRICT_POLICY)
    }

    def get_passing_docs(rules):
        return {
            (row.doc_id, row.n_words)
            for row in ledger_rows
            if not decode_failed_rules(row.failed_bits) & rules
        }

    report = queries.ablate_quality_rules(spark, data_dir).collect()
    assert len(report) == len(policy_rules) * len(quality.RULES) and any(
        r.n_decided for r in report
    )
    for row in report:
        changed = dict(
            get_passing_docs(policy_rules[row.policy])
            ^ get_passing_docs(policy_rules[row.policy] ^ {row.rule})
        )
        assert (row.n_decided, row.words_decided) == (
            len(changed),
            sum(changed.values()),
        )


def test_only_jobs_set_session_arrow_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs_df = documents(session, [(1, generate_text(2, 50))])
    assert (
        quality.filter_by_policy(docs_df).count() == 1
        and session.conf.get(config_key, None) is None
    )
    queries.prepare_documents(docs_df)
    assert session.conf.get(config_key) == str(4 << 20)
