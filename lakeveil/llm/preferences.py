"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model each document has a *strength*, here linear in its features, and is
preferred over another with probability ``sigmoid(difference of strengths)``. Pairs determine a
ranking but no decision threshold, so that is calibrated afterwards as a quantile of corpus strengths.
"""

import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeveil.errors import SettingsError
from lakeveil.llm.documents import store
from lakeveil.llm.matrices import RowMatrix
from lakeveil.llm.text_features import FEATURES_VERSION, with_features
from lakeveil.operators.skew import skew_join
from lakeveil.storage import Storage

# Documents are paired within hash buckets of about this size.
_POOL_SIZE = 1_000
# Strengths are clipped and rounded, so a corpus of any size has at most 200,001 distinct values.
_MAX_STRENGTH, _DECIMALS = 100, 3
_MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOL = 1e-7


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature, or none if there were no training pairs."""

    weights: tuple[float, ...] = ()

    def strength(self, features: Column) -> Column:
        """Return the log-odds that a document is preferred over an empty one."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        logit = sum(terms, F.lit(0.0))
        clipped = F.least(
            F.greatest(logit, F.lit(-_MAX_STRENGTH)), F.lit(_MAX_STRENGTH)
        )
        return F.round(clipped, _DECIMALS)


@dataclass(frozen=True)
class QualityModel:
    """A ranker and its decision threshold ``pass_mark``, the strength whose score equals ``cutoff``."""

    ranker: Ranker
    pass_mark: float
    cutoff: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``strength``, ``score`` and ``kept`` to a batch or streaming DataFrame, without a shuffle.

        The threshold is fixed at training time, so each row is scored independently of the others.
        Null text is treated as empty. Other columns are passed through, but any with the same name
        as an output column is overwritten.
        """
        strength = self.ranker.strength(F.col("strength"))
        return self.judge(
            with_features(docs, "strength").withColumn("strength", strength)
        )

    def judge(self, ranked: DataFrame) -> DataFrame:
        """Add ``score`` and ``kept`` to rows that already have a ``strength``."""
        margin = F.col("strength") - self.pass_mark
        score = 1 / (1 + F.exp(math.log(1 / self.cutoff - 1) - margin))
        return ranked.withColumns({"score": score, "kept": margin > 0})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        Storage(spark, path).write_json(
            path, asdict(self) | {"features": FEATURES_VERSION}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model, raising ``SettingsError`` if its feature version doesn't match."""
        saved = Storage(spark, path).read_json(path)
        if saved["features"] != FEATURES_VERSION:
            raise SettingsError(
                f"{path} was learnt on features of version {saved['features']}."
            )
        return cls(
            Ranker(tuple(saved["ranker"]["weights"])),
            saved["pass_mark"],
            saved["cutoff"],
        )


class TrainingResult(NamedTuple):
    """A trained model and the ``scores`` of its training corpus, which need no extra text scan."""

    model: QualityModel
    scores: DataFrame


def build_preference_pairs(grades: DataFrame, opponents: int = 8) -> DataFrame:
    """Build ``winner`` and ``loser`` id pairs from a table of ``doc_id`` and numeric ``grade``.

    Documents are hashed into buckets and each is paired with the next few in its bucket, giving at
    most ``opponents`` pairs per document. Equal grades produce no pair. Rows with a null are
    dropped, and multiple grades for one id are averaged.
    """
    mean_grades = _average_grades(grades)
    id_hash = F.xxhash64("doc_id")
    bucket = F.pmod(id_hash, F.lit(mean_grades.count() // _POOL_SIZE + 1))
    bucket_window = Window.partitionBy(bucket).orderBy(id_hash, "doc_id")
    current = F.struct("grade", "doc_id")
    neighbors = F.array(
        *(
            F.lead(current, offset + 1).over(bucket_window)
            for offset in range(opponents)
        )
    )
    pairs = mean_grades.select(current.alias("own"), neighbors.alias("met")).select(
        "own", F.explode("met").alias("other")
    )
    return pairs.filter("own.grade != other.grade").select(
        F.greatest("own", "other")["doc_id"].alias("winner"),
        F.least("own", "other")["doc_id"].alias("loser"),
    )


def fit_ranker(features_df: DataFrame, pairs: DataFrame, ridge: float = 1e-5) -> Ranker:
    """Minimise the mean logistic loss over pairwise feature differences using Newton's method.

    ``features_df`` has ``doc_id`` and ``features``, and is deduplicated by id. Pairs with a null or
    unknown id are dropped; duplicate and contradictory pairs all count. The L2 penalty ``ridge``
    keeps the weights finite when the pairs are linearly separable. Each iteration scans the
    materialized differences once, and only their gradient and Hessian are collected to the driver.
    """
    paired_ids = pairs.select(
        F.explode(F.array("winner", "loser")).alias("doc_id")
    ).distinct()
    doc_features = store(
        features_df.join(paired_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    pair_features = pairs.select("winner", "loser")
    for side in ("winner", "loser"):
        pair_features = skew_join(
            pair_features,
            doc_features.rows.toDF(side, f"{side}_features"),
            side,
            like=pairs,
        )
    differences = store(
        pair_features.select(F.zip_with("winner_features", "loser_features", _subtract))
    )
    doc_features.discard()
    try:
        first_row = differences.rows.first()
        return (
            _fit_newton(RowMatrix(differences.rows), len(first_row[0]), ridge)
            if first_row
            else Ranker()
        )
    finally:
        differences.discard()


class StrengthDistribution:
    """The exact distribution of ``strength`` over all rows and over the graded subset."""

    def __init__(self, ranked: DataFrame, grades: DataFrame):
        with_grades = ranked.select("doc_id", "strength").join(
            _average_grades(grades), "doc_id", "left"
        )
        counts = with_grades.groupBy("strength").agg(
            F.count("*"), F.sum("grade"), F.count("grade")
        )
        histogram = counts.na.fill(0).toArrow().sort_by("strength")
        strengths, row_counts, grade_sums, grade_counts = (
            column.to_numpy() for column in histogram.columns
        )
        # Thresholds lie midway between adjacent strengths, so tied documents are never split.
        padded = np.concatenate([strengths[:1] - 2, strengths, strengths[-1:] + 2])
        self._cuts = (padded[1:] + padded[:-1]) / 2 if len(strengths) else np.zeros(1)
        self._shares = np.append(0, np.cumsum(row_counts)) / max(row_counts.sum(), 1)
        self._good_below = np.append(0, np.cumsum(grade_sums))
        self._bad_below = np.append(0, np.cumsum(grade_counts - grade_sums))

    def quantile(self, fraction: float) -> float:
        """Return the highest threshold with at most this fraction of all rows below it."""
        if not 0 <= fraction <= 1:
            raise ValueError("A share lies between 0 and 1.")
        return float(
            self._cuts[np.searchsorted(self._shares, fraction, side="right") - 1]
        )

    def best_share(self, cutoff: float) -> float:
        """Return the rejection rate with the lowest cost on grades from 0 to 1, or 0 without grades.

        Keeping a bad document costs ``cutoff`` and rejecting a good one costs ``1 - cutoff``. Ties
        resolve to the middle threshold, or to rejecting nothing if that is equally good.
        """
        costs = (1 - cutoff) * self._good_below - cutoff * self._bad_below
        best_indices = np.flatnonzero(costs <= costs.min() + 1e-9)
        midpoint = (self._cuts[best_indices[0]] + self._cuts[best_indices[-1]]) / 2
        chosen_index = (
            best_indices[np.abs(self._cuts[best_indices] - midpoint).argmin()]
            if best_indices[0]
            else 0
        )
        return float(self._shares[chosen_index])


def classify_quality(
    docs: DataFrame,
    grades: DataFrame,
    cutoff: float = 0.5,
    reject_share: float | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` from 0 to 1, and ``kept`` flag.

    ``grades`` has ``doc_id`` and a ``grade`` from 0 (bad) to 1 (good). The bottom ``reject_share``
    of rows, by default the fraction that best fits the grades, score below ``cutoff`` and aren't
    kept. Identical texts get identical scores regardless of id, and ids may be null or duplicated.
    Null text is treated as empty. With fewer than two distinct grades, all rows get the same score.
    Other columns are ignored, and empty input returns no rows.
    """
    return train_from_grades(docs, grades, cutoff, reject_share).scores


def train_from_grades(
    docs: DataFrame,
    grades: DataFrame,
    cutoff: float = 0.5,
    reject_share: float | None = None,
) -> TrainingResult:
    """Return the scores of :func:`classify_quality` along with the model, for scoring new texts."""
    _validate_thresholds(cutoff, reject_share)
    pairs = store(build_preference_pairs(grades))
    ranker, ranked = _fit_and_score(docs, pairs.rows)
    pairs.discard()
    distribution = StrengthDistribution(ranked, grades)
    reject_rate = (
        distribution.best_share(cutoff) if reject_share is None else reject_share
    )
    model = QualityModel(ranker, distribution.quantile(reject_rate), cutoff)
    return TrainingResult(model, model.judge(ranked))


def train_from_pairs(
    docs: DataFrame, pairs: DataFrame, reject_share: float, cutoff: float = 0.5
) -> TrainingResult:
    """Train on a materialized table of rater preferences with ``winner`` and ``loser`` ids.

    At most the bottom ``reject_share`` of rows fall below the threshold. Edge cases are handled as
    in :func:`fit_ranker` for pairs, and as in :func:`classify_quality` for documents.
    """
    _validate_thresholds(cutoff, reject_share)
    ranker, ranked = _fit_and_score(docs, pairs)
    empty_grades = ranked.select("doc_id", F.lit(0.0).alias("grade")).limit(0)
    model = QualityModel(
        ranker,
        StrengthDistribution(ranked, empty_grades).quantile(reject_share),
        cutoff,
    )
    return TrainingResult(model, model.judge(ranked))


def _validate_thresholds(cutoff: float, reject_share: float | None) -> None:
    if not 0 < cutoff < 1:
        raise ValueError("The cutoff lies strictly between 0 and 1.")
    if not 0 <= (reject_share or 0) <= 1:
        raise ValueError("A share lies between 0 and 1.")


def _fit_and_score(docs: DataFrame, pairs: DataFrame) -> tuple[Ranker, DataFrame]:
    """Fit the ranker and materialize each row's ``strength``, scanning the texts only once."""
    doc_features = store(with_features(docs).select("doc_id", "features"))
    ranker = fit_ranker(doc_features.rows, pairs)
    strength = ranker.strength(F.col("features")).alias("strength")
    ranked = store(doc_features.rows.select("doc_id", strength)).rows
    doc_features.discard()
    return ranker, ranked


def _average_grades(grades: DataFrame) -> DataFrame:
    non_null_grades = grades.select(
        "doc_id", F.col("grade").cast("double").alias("grade")
    ).dropna()
    return non_null_grades.groupBy("doc_id").agg(F.avg("grade").alias("grade"))


def _subtract(left: Column, right: Column) -> Column:
    return left - right


def _fit_newton(differences: RowMatrix, num_features: int, ridge: float) -> Ranker:
    weights = np.zeros(num_features)
    step = np.zeros(num_features)
    best_loss = math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        trial_weights = weights - step
        totals = differences.sum(_compute_loss_terms, trial_weights)
        (loss,), gradient, hessian = np.split(
            totals[1:] / totals[0], [1, 1 + num_features]
        )
        loss += ridge * (trial_weights @ trial_weights) / 2
        if loss > best_loss:
            step /= 2
            continue
        weights = trial_weights
        best_loss = loss
        gradient = gradient + ridge * trial_weights
        step = np.linalg.solve(
            hessian.reshape(num_features, num_features) + ridge * np.eye(num_features),
            gradient,
        )
        if gradient @ step < _CONVERGENCE_TOL:
            break
    return Ranker(tuple(weights.round(6).tolist()))


def _compute_loss_terms(differences: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the pair count and the summed loss, gradient and Hessian as one flat array."""
    margins = differences @ weights
    error_probs = np.exp(-np.logaddexp(0, margins))
    hessian = (differences.T * (error_probs * (1 - error_probs))) @ differences
    count_and_loss = [len(margins), np.logaddexp(0, -margins).sum()]
    return np.concatenate([count_and_loss, -error_probs @ differences, hessian.ravel()])
