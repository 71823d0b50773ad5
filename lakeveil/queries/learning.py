"""Models trained on 80% of the profiles, with IDs divisible by 5 as the holdout set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.audits.learning import classify_cells, predict_outcome
from lakeveil.operators.columns import unpivot_columns
from lakeveil.queries.dataset import PROFILE_SENSITIVE, load, load_repartitioned

_LABEL_COLUMNS = [*PROFILE_SENSITIVE, "phone", "city", "postcode", "occupation"]
_PASSTHROUGH = ["city", "postcode", "occupation", "balance"]


def _is_holdout() -> Column:
    return (F.col("id") % 5 == 0).alias("held_out")


def learn_cell_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of nine profile columns each non-empty value came from, using only its text."""
    cells = unpivot_columns(
        load_repartitioned(spark, data_dir, "person_profiles"), _LABEL_COLUMNS, ["id"]
    )
    non_empty_cells = cells.filter(F.col("value") != "").select("*", _is_holdout())
    return classify_cells(
        non_empty_cells, "column_name", ~F.col("held_out"), _LABEL_COLUMNS
    ).drop("value")


def learn_gender_from_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each profile's gender from the passthrough columns that a copy leaves in plaintext."""
    gender = F.col("gender")
    label = (
        F.when(gender.isin("F", "f"), "F")
        .when(gender.isin("M", "m"), "M")
        .alias("label")
    )
    profiles = load(spark, data_dir, "person_profiles").select(
        "id", _is_holdout(), label, *_PASSTHROUGH
    )
    predictions = predict_outcome(
        profiles, _PASSTHROUGH, F.col("label") == "F", ~F.col("held_out")
    )
    return predictions.select(
        "id",
        "held_out",
        "label",
        F.col("probability").alias("probability_f"),
        F.when(F.col("probability") >= 0.5, "F")
        .otherwise("M")
        .alias("predicted_label"),
    )
