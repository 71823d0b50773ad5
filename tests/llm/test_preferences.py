"""Tests for preference learning: weight recovery, quantiles, edge cases and held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeveil.errors import SettingsError
from lakeveil.llm.preferences import (
    QualityModel,
    StrengthDistribution,
    classify_quality,
    fit_ranker,
    train_from_pairs,
    build_preference_pairs,
)
from lakeveil.llm.queries import load, score_quality
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset

GRADES_SCHEMA = "doc_id long, grade double"


def test_recovers_true_weights_from_noisy_preferences(spark, as_on_a_cluster):
    rng = np.random.default_rng(4)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.standard_normal((500, 3))
    pairs = rng.integers(0, 500, (30_000, 2))
    pairs[::3, 0] = 7
    margins = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    swap_mask = rng.random(len(pairs)) > 1 / (1 + np.exp(-margins))
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id long, features array<double>"
    )
    pairs_df = spark.createDataFrame(
        [*pairs.tolist(), [1, None], [999, 1]], "winner long, loser long"
    )
    fitted_weights = np.array(fit_ranker(features_df, pairs_df, ridge=1e-9).weights)
    assert fitted_weights == pytest.approx(true_weights, abs=0.07)
    feature_diffs = features[pairs[:, 0]] - features[pairs[:, 1]]
    gradient = (
        feature_diffs.T
        @ (1 / (1 + np.exp(feature_diffs @ fitted_weights)))
        / len(pairs)
    )
    assert np.abs(gradient).max() < 1e-3


def test_pairs_respect_grade_order_and_scale_linearly(spark):
    grades = [(n, n % 3 / 2) for n in range(3000)]
    grades_df = spark.createDataFrame(
        [*grades, grades[5], (None, 1.0), (3001, None)], GRADES_SCHEMA
    )
    pairs = build_preference_pairs(grades_df, opponents=4).collect()
    assert all(winner % 3 > loser % 3 for winner, loser in pairs)
    pair_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    assert (
        len(set(pairs)) == len(pairs)
        and len(pair_counts) > 2990
        and max(pair_counts.values()) <= 8
    )


def test_quantiles_are_exact_and_do_not_split_ties(spark):
    rows = enumerate([1.0, 2.0, 2.0, 2.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0])
    grades_df = spark.createDataFrame([(0, 0.0), (4, 0.0), (7, 1.0)], GRADES_SCHEMA)
    distribution = StrengthDistribution(
        spark.createDataFrame(rows, "doc_id long, strength double"), grades_df
    )
    assert [distribution.quantile(fraction) for fraction in (0, 0.1, 0.39, 0.4, 1)] == [
        0,
        1.5,
        1.5,
        3,
        10,
    ]
    assert distribution.best_share(0.5) == 0.6


@pytest.mark.parametrize("reject_share", [None, 0.5])
def test_rejects_low_quality_text_among_edge_case_rows(spark, reject_share):
    # Synthetic text, with every fourth document deliberately corrupted with symbols.
    rows = [
        (n, generate_text(n, 30 + n).replace(" ", " " if n % 4 else "### "))
        for n in range(200)
    ]
    grades_df = spark.createDataFrame(
        [(n, float(n % 4 > 0)) for n in [*range(100), 0, 999]], GRADES_SCHEMA
    )
    docs_df = documents(
        spark,
        [*rows, (500, rows[1][1]), *make_edge_case_rows()],
        ["features", "score", "grade"],
    )
    result = classify_quality(docs_df, grades_df, 0.3, reject_share).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row.doc_id for row in docs_df.collect()
    )
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in result)
    rows_by_id = {row.doc_id: row for row in result}
    assert (
        rows_by_id[500].score == rows_by_id[1].score
        and rows_by_id[1000].score == rows_by_id[1001].score
    )
    if reject_share is None:
        assert [rows_by_id[n].kept for n in range(200)] == [
            n % 4 > 0 for n in range(200)
        ]
    else:
        assert 0.48 < sum(not row.kept for row in result) / len(result) <= 0.5


@pytest.mark.parametrize(
    "grades, kept", [([], True), ([(1, 1.0)], True), ([(1, 0.0)], False)]
)
def test_all_rows_score_equally_without_preference_pairs(spark, grades, kept):
    docs_df = spark.createDataFrame([(1, "some text"), (2, None)], DOCUMENT_SCHEMA)
    grades_df = spark.createDataFrame(grades, GRADES_SCHEMA)
    ((_, actual_kept),) = to_multiset(
        classify_quality(docs_df, grades_df).select("score", "kept")
    )
    assert (
        actual_kept is kept and classify_quality(docs_df.limit(0), grades_df).isEmpty()
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scored_df = score_quality(spark, data_dir)
    labels_df = load(spark, data_dir, "labels")
    held_out_by_label = (
        scored_df.filter("held_out").join(labels_df, "doc_id").groupBy("quality")
    )
    recalls = held_out_by_label.agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    ).collect()
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)

    flipped_label = F.when(F.col("held_out"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = labels_df.join(scored_df, "doc_id").select(
        "doc_id", flipped_label.alias("quality")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert to_multiset(score_quality(spark, str(tmp_path))) == to_multiset(scored_df)


def test_model_trained_on_pairs_round_trips_and_scores_a_stream(
    spark, tmp_path, monkeypatch
):
    # Synthetic text, with every fourth document deliberately corrupted with symbols.
    rows = [
        (n, generate_text(n, 30 + n % 90).replace(" ", " " if n % 4 else "### "))
        for n in range(240)
    ]
    pairs = [(n + offset, n) for n in range(0, 120, 4) for offset in (1, 2, 3)]
    pairs += [(0, 1), (None, 1), (999, 1)]
    pairs_df = spark.createDataFrame(pairs, "winner long, loser long")
    corpus_df = spark.createDataFrame(rows[:160], DOCUMENT_SCHEMA)
    model, scores_df = train_from_pairs(corpus_df, pairs_df, reject_share=0.25)
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model.json")
    assert loaded_model == model and to_multiset(
        loaded_model.score(corpus_df).drop("text")
    ) == to_multiset(scores_df)

    new_docs_df = documents(
        spark, [*rows[160:], *make_edge_case_rows()], ["features", "strength"]
    )
    new_docs_df.write.parquet(f"{tmp_path}/in")
    scored_stream_df = loaded_model.score(
        spark.readStream.schema(new_docs_df.schema).parquet(f"{tmp_path}/in")
    )
    writer = scored_stream_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert to_multiset(result_df.select("doc_id", "features")) == to_multiset(
        new_docs_df.select("doc_id", "features")
    )
    predictions_df = result_df.filter("doc_id BETWEEN 160 AND 239").select(
        "doc_id", "kept"
    )
    assert to_multiset(predictions_df) == to_multiset(
        (n, n % 4 > 0) for n in range(160, 240)
    )

    monkeypatch.setattr("lakeveil.llm.preferences.FEATURES_VERSION", 0)
    with pytest.raises(SettingsError, match="features of version"):
        QualityModel.load(spark, f"{tmp_path}/model.json")
