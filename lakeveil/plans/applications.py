"""Per-application tokenized copies whose tokens can't be joined across applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.secret import Secret
from lakeveil.operators.columns import ColumnList
from lakeveil.operators.protect import Tokenizer, protect_rows


def publish_per_application(
    df: DataFrame,
    sensitive_columns: ColumnList,
    secret: Secret,
    applications: Sequence[str],
    table_label: str,
    path: str,
) -> DataFrame:
    """Write one copy per application, partitioned by ``application_id``, and return all copies.

    ``path`` must not exist yet. Tokens are scoped by application, table and column. The source is
    read once, without a shuffle.
    """
    application_ids = F.lit(sorted(set(applications))).cast("array<string>")
    exploded_df = df.select(F.explode(application_ids).alias("application_id"), "*")
    scope = F.concat(F.col("application_id"), F.lit(f":{table_label}"))
    protected_df = protect_rows(
        exploded_df, sensitive_columns, Tokenizer(secret, scope)
    )
    protected_df.write.partitionBy("application_id").parquet(path)
    return (
        df.sparkSession.read.schema(protected_df.schema)
        .parquet(path)
        .select(*protected_df.columns)
    )
