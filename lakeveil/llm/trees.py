"""Train tree ensembles on a bounded sample of labelled rows and use them to score all rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DECIMALS = 6
_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class Scorer:
    """A fitted model, or a ``constant`` score if the training sample had fewer than two classes."""

    model: Transformer | None
    constant: float = 0.0

    def score(
        self, df: DataFrame, features: Mapping[str, Column], output_col: str
    ) -> DataFrame:
        """Add the probability of the positive class as ``output_col``."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(self.constant))
        scored_df = self.model.transform(
            _vectors(df, features, F.struct("*").alias("row"))
        )
        probability = F.round(vector_to_array("probability")[1], _DECIMALS)
        passthrough_cols = [
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() != output_col
        ]
        return scored_df.select(*passthrough_cols, probability.alias(output_col))


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample rows by hash, taking up to half of ``max_rows`` for each value of boolean ``label``.

    Rows with a null label are dropped. The sample is deterministic regardless of row order. Only
    about twice the sample size reaches the final task, however many partitions the input has.
    """
    class_counts = dict(df.groupBy("label").count().collect())
    hash_fraction = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE

    def sample_class(label: bool) -> DataFrame:
        is_candidate = hash_fraction < max_rows / class_counts.get(label, 1)
        return (
            df.filter((F.col("label") == label) & is_candidate)
            .orderBy(hash_fraction)
            .limit(max_rows // 2)
        )

    return sample_class(True).unionByName(sample_class(False))


def fit(
    classifier: Estimator, sample_df: DataFrame, features: Mapping[str, Column]
) -> Scorer:
    """Fit a classifier to the ``features`` and boolean ``label`` of a bounded sample."""
    label = F.col("label").cast("double").alias("label")
    vectors_df = _vectors(sample_df, features, label)
    train_df = (
        vectors_df.repartition(1).sortWithinPartitions("label", *features).cache()
    )
    try:
        labels = [row.label for row in train_df.select("label").distinct().collect()]
        if len(labels) < 2:
            return Scorer(None, max(labels, default=0.0))
        model = classifier.fit(train_df).setPredictionCol("")
    finally:
        train_df.unpersist()
    # Drop the training summary: it references the session, which Spark 4.1 can't serialize for a
    # task once any query has used an Observation.
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(sample_df.sparkSession._jvm.scala.Option.empty())
    return Scorer(model)


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text in bits per character, or 0 if it is empty."""
    length = F.length(text)
    distinct_chars = F.filter(
        F.array_distinct(F.split(text, "")), lambda char: char != ""
    )
    probabilities = F.transform(
        distinct_chars, lambda char: 1 - F.length(F.replace(text, char)) / length
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def char_class_ratio(text: Column, character_class: str) -> Column:
    """Return the fraction of a text's characters that match a regex character class."""
    return F.regexp_count(text, F.lit(character_class)) / F.greatest(
        F.length(text), F.lit(1)
    )


def _vectors(
    df: DataFrame, features: Mapping[str, Column], passthrough_col: Column
) -> DataFrame:
    feature_cols = [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df.select(passthrough_col, *feature_cols))
