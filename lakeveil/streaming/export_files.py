"""Watch a directory for export files and ingest each new file exactly once."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeveil.operators.columns import ColumnList, parse_column_list
from lakeveil.operators.protect import Protector, protect_rows
from lakeveil.plans.copy import require_outside_target
from lakeveil.plans.parallel import run_together
from lakeveil.sinks.batches import BatchFolder
from lakeveil.sources.lines import (
    HEADED_LINES,
    ExportFiles,
    NumberedLines,
    quoted_fields,
)
from lakeveil.streaming.runs import StreamConfig


def copy_arriving_files(
    spark: SparkSession,
    files: ExportFiles,
    passthrough_cols: Sequence[str],
    sensitive_cols: ColumnList,
    protector: Protector,
    target: BatchFolder,
    quarantine: BatchFolder,
    config: StreamConfig,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Copy the given columns and the ``file_id`` of each new file, parsed using its own header.

    Malformed lines are quarantined with their location and a reason. Writes to both sinks are
    idempotent, so a batch replayed after a restart creates no duplicates. A file must be complete
    when it appears: write it elsewhere, then move it into the watched directory.
    """
    require_outside_target(spark, target.path, quarantine.path)
    column_names = parse_column_list(
        [*passthrough_cols, *parse_column_list(sensitive_cols)]
    )

    def build_outputs(lines_with_header_df: DataFrame) -> dict[BatchFolder, DataFrame]:
        records_df, malformed_df = quoted_fields(lines_with_header_df, column_names)
        protected_df = protect_rows(
            records_df.drop("line_no"), sensitive_cols, protector
        )
        return {target: protected_df, quarantine: malformed_df}

    def copy_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = NumberedLines(batch_df)
        outputs = build_outputs(lines.headed_lines).items()
        run_together(
            spark, [partial(sink.publish, batch_id, df) for sink, df in outputs]
        )
        lines.discard()

    for sink, df in build_outputs(spark.createDataFrame([], HEADED_LINES)).items():
        sink.declare(df)
    stream_df = files.stream(spark, files_per_batch)
    return config.start(spark, stream_df.writeStream.foreachBatch(copy_batch))
