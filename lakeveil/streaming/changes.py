"""Apply a change data capture (CDC) stream to a protected table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeveil.plans.mirror import ProtectedMirror
from lakeveil.streaming.runs import StreamConfig


def mirror_stream(
    changes_df: DataFrame, mirror: ProtectedMirror, config: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch into the mirror. This stream must be the mirror's only writer.

    The mirror resolves conflicts by change timestamp and keeps tombstones for deletes, so the query
    is stateless and needs no watermark. Late changes are never dropped, and replayed batches are
    skipped.
    """
    mirror.declare(changes_df)
    return config.start(
        changes_df.sparkSession, changes_df.writeStream.foreachBatch(mirror.merge)
    )
