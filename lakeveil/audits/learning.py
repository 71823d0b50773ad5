"""Models that classify sensitive data and test what can be inferred from plaintext columns.

Features are hashed into fixed-size vectors, so a model doesn't grow with the table and
scoring needs no join.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    ProbabilisticClassificationModel,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from lakeveil.functions.names import column, quote_name

_TERMS = "__terms"
_VECTOR = "__vector"
_ODDS = "__odds"
_NUM_FEATURES = 1 << 16
# Round scores to this many decimals to hide floating-point noise from task summation order.
_DECIMALS = 6
# Regularization strength, in rows: the weight of the prior that a feature has no effect.
_PRIOR_WEIGHT = 5.0
# Each task returns a full gradient per iteration, so it needs enough examples to justify that cost.
_EXAMPLES_PER_TASK = 20_000


def classify_cells(
    cells_df: DataFrame, label: str, is_training: Column, classes: Sequence[str]
) -> DataFrame:
    """Add ``predicted_column``, one of ``classes``, and its ``confidence`` for each text ``value``.

    Fits a naive Bayes model on the training cells to predict ``label``. Features come from the
    text only: its shape, its length, its character trigrams and the full value.
    """
    terms = _extract_text_terms(F.col("value"))
    with _cached_training_examples(
        cells_df.filter(is_training), column(label), F.col("value")
    ) as examples_df:
        seen_labels = sorted(
            class_name
            for (class_name,) in examples_df.select("label").distinct().collect()
        )
        if not seen_labels:
            default_prediction = {
                "predicted_column": F.lit(classes[0]),
                "confidence": F.lit(1 / len(classes)),
            }
            return cells_df.withColumns(default_prediction)
        label_index = (F.array_position(F.lit(seen_labels), F.col("label")) - 1).cast(
            "double"
        )
        estimator = NaiveBayes(featuresCol=_VECTOR, weightCol="count", smoothing=0.1)
        model = estimator.fit(
            _vectors(examples_df.withColumn("label", label_index), terms)
        )

    probabilities = F.col(_ODDS)
    best_position = F.array_position(probabilities, F.array_max(probabilities)).cast(
        "int"
    )
    return _add_probabilities(model, cells_df, terms).select(
        *map(quote_name, cells_df.columns),
        F.element_at(F.lit(seen_labels), best_position).alias("predicted_column"),
        F.round(F.array_max(probabilities), _DECIMALS).alias("confidence"),
    )


def predict_outcome(
    rows: DataFrame, feature_cols: Sequence[str], outcome: Column, is_training: Column
) -> DataFrame:
    """Add the ``probability`` that the boolean ``outcome`` is true, using only ``feature_cols``.

    Fits a logistic regression on the training rows with a non-null outcome. Accurate predictions
    for the other rows mean that the protected column can be inferred from the plaintext ones.
    Without training data, every probability is 0.5.
    """
    terms = F.array(
        *(
            _to_categorical_term(name, rows.schema[name].dataType)
            for name in feature_cols
        )
    )
    training_df = rows.filter(is_training & outcome.isNotNull())
    with _cached_training_examples(
        training_df, outcome.cast("double"), terms
    ) as examples_df:
        example_count, row_count = examples_df.agg(F.count("*"), F.sum("count")).first()
        if not row_count:
            return rows.withColumn("probability", F.lit(0.5))
        estimator = LogisticRegression(
            featuresCol=_VECTOR,
            weightCol="count",
            family="binomial",
            regParam=_PRIOR_WEIGHT / row_count,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        num_partitions = math.ceil(example_count / _EXAMPLES_PER_TASK)
        model = estimator.fit(
            _vectors(examples_df.coalesce(num_partitions), F.col("value"))
        )

    # Clear the training summary: it references the session, which Spark 4.1 can't serialize into
    # a task once any query has used an Observation.
    model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    probability = F.round(F.col(_ODDS)[1], _DECIMALS).alias("probability")
    return _add_probabilities(model, rows, terms).select(
        *map(quote_name, rows.columns), probability
    )


@contextmanager
def _cached_training_examples(
    rows: DataFrame, label: Column, value: Column
) -> Iterator[DataFrame]:
    """Yield distinct ``label`` and ``value`` pairs with their ``count``, cached during fitting."""
    examples_df = (
        rows.groupBy(label.alias("label"), value.alias("value")).count().cache()
    )
    try:
        yield examples_df
    finally:
        examples_df.unpersist()


def _add_probabilities(
    model: ProbabilisticClassificationModel, rows: DataFrame, terms: Column
) -> DataFrame:
    """Add the model's probability for each label, as an array."""
    model.setRawPredictionCol("").setPredictionCol("").setProbabilityCol(_ODDS)
    return model.transform(_vectors(rows, terms)).withColumn(
        _ODDS, vector_to_array(F.col(_ODDS))
    )


def _vectors(rows: DataFrame, terms: Column) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol=_TERMS, outputCol=_VECTOR, numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(rows.withColumn(_TERMS, terms))


def _extract_text_terms(text: Column) -> Column:
    """Extract feature terms from text of any length: full value, shape, length and trigrams."""
    shape = text
    for pattern, placeholder in (
        (r"\p{Ll}+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "9"),
    ):
        shape = F.regexp_replace(shape, pattern, placeholder)
    padded_text = F.concat(F.lit("^"), F.lower(F.trim(text)), F.lit("$"))
    trigrams = F.regexp_extract_all(padded_text, F.lit("(?s)(?=(...))."), 1)
    whole_text_terms = F.array(
        F.concat(F.lit("text:"), padded_text),
        F.concat(F.lit("shape:"), shape),
        F.concat(F.lit("length:"), F.length(text).cast("string")),
    )
    return F.concat(whole_text_terms, trigrams)


def _to_categorical_term(name: str, data_type: DataType) -> Column:
    """Encode a cell, even a null, as a term. Numbers are bucketed by sign and log2 magnitude."""
    value = column(name)
    if isinstance(data_type, NumericType):
        value = F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))
    return F.concat_ws("=", F.lit(name), value.cast("string"))
