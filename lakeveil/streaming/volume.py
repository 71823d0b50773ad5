"""Volume metrics for a streaming copy, aggregated by event-time hour."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeveil.functions.names import column
from lakeveil.functions.times import hour_start
from lakeveil.sinks.keyed import KeyedTable
from lakeveil.streaming.runs import StreamConfig


class HourlyVolume:
    """Persisted counts of rows, non-null sensitive values and late rows per hour and channel.

    Late rows are always counted, so there is no watermark; the state holds one entry per hour and
    channel. Each micro-batch upserts only the totals that it changed.
    """

    def __init__(self, spark: SparkSession, path: str, channel_col: str):
        self._channel = channel_col
        self._table = KeyedTable(spark, path, ["hour_start", channel_col], ["batch_no"])

    def start(
        self,
        df: DataFrame,
        event_time_col: str,
        load_time_col: str,
        sensitive_cols: Sequence[str],
        late_threshold: timedelta,
        config: StreamConfig,
    ) -> StreamingQuery:
        """Start the aggregation. Null event times are dropped; null channels become ``""``."""
        hour = hour_start(column(event_time_col)).alias("hour_start")
        channel = F.coalesce(column(self._channel), F.lit("")).alias(self._channel)
        sensitive_count = sum(
            (F.count(column(name)) for name in sensitive_cols), F.lit(0).cast("long")
        )
        totals_df = (
            df.filter(column(event_time_col).isNotNull())
            .groupBy(hour, channel)
            .agg(
                F.count("*").alias("row_count"),
                sensitive_count.alias("sensitive_cells"),
                F.count_if(
                    column(load_time_col) - column(event_time_col) > late_threshold
                ).alias("late_rows"),
            )
        )
        self._table.versions.declare(_with_batch_no(totals_df, 0))
        writer = totals_df.writeStream.outputMode("update").foreachBatch(self._store)
        return config.start(df.sparkSession, writer)

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._table.read().drop("batch_no")

    def _store(self, totals_df: DataFrame, batch_id: int) -> None:
        # Don't skip replayed batches: Spark commits a batch's state only if it is computed. The
        # upsert is idempotent because a replay writes the same totals with the same batch ID.
        self._table.merge(_with_batch_no(totals_df, batch_id))


def _with_batch_no(totals_df: DataFrame, batch_id: int) -> DataFrame:
    return totals_df.withColumn("batch_no", F.lit(batch_id).cast("long"))
