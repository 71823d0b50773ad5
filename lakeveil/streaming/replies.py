"""Match service request and reply streams to determine which requests timed out."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeveil.errors import LayoutError
from lakeveil.functions.times import duration_micros
from lakeveil.operators.checkpoints import ScratchTable
from lakeveil.operators.skew import skew_join
from lakeveil.service.logs import filter_successful_replies
from lakeveil.sinks.batches import BatchFolder
from lakeveil.streaming.runs import StreamConfig

_ENTRY_SCHEMA = "request_id long, sent_at timestamp_ntz, reply_id long, received_at timestamp_ntz, day date"
_OUTCOME_SCHEMA = "request_id long, sent_at timestamp_ntz, reply_id long, wait_micros long, timed_out boolean"


@dataclass(frozen=True)
class ReplyMatcher:
    """Match each request to its earliest successful reply within ``max_wait``.

    One outcome per request is written under ``path``. Log entries may arrive in any order, so there
    is no watermark and late data is never dropped. The stream stores each request and successful
    reply once, without its body, partitioned by day. Only the caller knows when the logs are
    complete up to a given time, and calls :meth:`settle` to write the corresponding outcomes.
    """

    spark: SparkSession
    path: str
    max_wait: timedelta = timedelta(minutes=10)

    def start(
        self, requests_df: DataFrame, replies_df: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start a query that unions both streams and appends them to the stored entries."""
        batch_ids = self._outcomes.numbers()
        if batch_ids and self._outcomes.note(batch_ids[-1])["is_final"]:
            raise LayoutError(f"{self.path} is finished and takes no more entries.")
        reply_entries_df = filter_successful_replies(replies_df).select(
            "request_id", "reply_id", "received_at"
        )
        request_entries_df = requests_df.select("request_id", "sent_at")
        entries_df = request_entries_df.unionByName(
            reply_entries_df, allowMissingColumns=True
        )
        dated_df = entries_df.withColumn(
            "day", F.coalesce("sent_at", "received_at").cast("date")
        )
        writer = dated_df.writeStream.format("parquet").partitionBy("day")
        return config.start(self.spark, writer.option("path", self._entries_path))

    def settle(
        self, complete_through: datetime, look_back: timedelta = timedelta(0)
    ) -> None:
        """Write the outcomes that are final, given both logs are stored up to this UTC time.

        Only the day partitions since the last call are read. If a request arrives after its time
        range was declared complete, backfill its outcome with a sufficient ``look_back`` or with
        :meth:`finish`.
        """
        batch_ids = self._outcomes.numbers()
        cutoff = complete_through - self.max_wait
        if not batch_ids:
            self._settle(None, cutoff)
        elif previous_cutoff := self._settled_through(batch_ids[-1]):
            self._settle(previous_cutoff - look_back, max(previous_cutoff, cutoff))

    def finish(self) -> None:
        """Write all remaining outcomes. Call this once both logs have ended and are stored."""
        self._settle(None, None)

    def read(self) -> DataFrame:
        """Read the outcomes written so far."""
        if not self._outcomes.numbers():
            return self.spark.createDataFrame([], _OUTCOME_SCHEMA)
        return self._outcomes.read().drop(self._outcomes.label)

    def _settle(self, start_time: datetime | None, end_time: datetime | None) -> None:
        """Write missing outcomes for requests in ``(start_time, end_time]``; None is unbounded."""

        def overlaps_range(batch_id: int) -> bool:
            return start_time is None or self._settled_through(batch_id) > start_time

        batch_ids = self._outcomes.numbers()
        pending_df = (
            self._entries("sent_at", start_time, end_time)
            .select("request_id", "sent_at")
            .distinct()
        )
        if overlapping_ids := list(takewhile(overlaps_range, reversed(batch_ids))):
            existing_df = self._outcomes.read().filter(
                F.col(self._outcomes.label) >= overlapping_ids[-1]
            )
            pending_df = pending_df.join(
                existing_df.select("request_id"), "request_id", "left_anti"
            )
        pending_table = ScratchTable(pending_df)
        reply_cutoff = end_time and end_time + self.max_wait
        replies_df = self._entries("received_at", start_time, reply_cutoff).drop(
            "sent_at"
        )
        wait_micros = duration_micros(F.col("received_at") - F.col("sent_at"))
        matched_df = skew_join(replies_df, pending_table.rows, "request_id").filter(
            wait_micros.between(0, self.max_wait // timedelta(microseconds=1))
        )
        reply = F.struct(wait_micros.alias("wait_micros"), "reply_id").alias("reply")
        candidates_df = matched_df.select("request_id", "sent_at", reply)
        earliest_reply_df = (
            pending_table.rows.unionByName(candidates_df, allowMissingColumns=True)
            .groupBy("request_id", "sent_at")
            .agg(F.min("reply").alias("reply"))
        )
        timed_out = F.isnull("reply").alias("timed_out")
        outcomes_df = earliest_reply_df.select(
            "request_id", "sent_at", "reply.reply_id", "reply.wait_micros", timed_out
        )
        staged_batch = self._outcomes.stage(outcomes_df)
        metadata = {
            "is_final": end_time is None,
            "through": end_time and end_time.isoformat(),
        }
        self._outcomes.commit(len(batch_ids), staged_batch, metadata)
        pending_table.discard()

    def _settled_through(self, batch_id: int) -> datetime | None:
        cutoff = self._outcomes.note(batch_id)["through"]
        return cutoff and datetime.fromisoformat(cutoff)

    def _entries(
        self, time_col: str, start_time: datetime | None, end_time: datetime | None
    ) -> DataFrame:
        event_time, day = F.col(time_col), F.col("day")
        df = (
            self.spark.read.schema(_ENTRY_SCHEMA)
            .parquet(self._entries_path)
            .filter(event_time.isNotNull())
        )
        if start_time:
            df = df.filter(
                (day >= start_time.date())
                & (event_time > _timestamp_literal(start_time))
            )
        if end_time:
            df = df.filter(
                (day <= end_time.date()) & (event_time <= _timestamp_literal(end_time))
            )
        return df.drop("day")

    @property
    def _entries_path(self) -> str:
        return f"{self.path}/entries"

    @property
    def _outcomes(self) -> BatchFolder:
        return BatchFolder(self.spark, f"{self.path}/outcomes", "settlement")


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
