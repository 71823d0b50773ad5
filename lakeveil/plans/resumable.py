"""Copy a large source in chunks, so that a later run can resume after any interruption."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.errors import LayoutError
from lakeveil.operators.columns import ColumnList, resolve_columns
from lakeveil.operators.protect import Protector, protect_rows
from lakeveil.operators.ranges import build_range_filters
from lakeveil.operators.sketches import approx_quantile_keys
from lakeveil.sinks.batches import BatchFolder


def copy_resumably(
    df: DataFrame,
    key_col: str | None,
    sensitive_cols: ColumnList,
    protector: Protector,
    target: BatchFolder,
    chunks: int,
) -> list[int]:
    """Copy the chunks that are missing from the target and return their numbers.

    The first run splits the source into chunks and persists that plan. Each chunk is one Spark job
    and one target batch, so an interruption loses at most one chunk of work, and completed chunks
    are neither read nor protected again. The source must not change until the copy finishes.

    Without a ``key_col``, ``df`` must be a multi-file scan, and each chunk reads a subset of the
    files. With an integer ``key_col``, chunks are key ranges of roughly equal size, which suits a
    source that is indexed or roughly sorted by that key, such as a database table.
    """
    resolved_cols = resolve_columns(df.columns, sensitive_cols)
    plan_path = f"{target.path}/_plan.json"
    if not target.storage.exists(plan_path):
        chunk_spec = (
            {"bounds": approx_quantile_keys(df, key_col, chunks)}
            if key_col
            else {"groups": chunks}
        )
        target.storage.write_json(
            plan_path, {"key": key_col, "sensitive": resolved_cols, **chunk_spec}
        )
    plan = target.storage.read_json(plan_path)
    if (plan["key"], plan["sensitive"]) != (key_col, resolved_cols):
        raise LayoutError(
            f"{target.path} was begun with another key or other sensitive columns."
        )

    filters = (
        build_range_filters(key_col, plan["bounds"])
        if key_col
        else _build_file_filters(plan["groups"])
    )
    pending_chunks = [
        chunk_no for chunk_no in range(len(filters)) if not target.has(chunk_no)
    ]
    for chunk_no in pending_chunks:
        target.publish(
            chunk_no,
            protect_rows(df.filter(filters[chunk_no]), resolved_cols, protector),
        )
    return pending_chunks


def _build_file_filters(num_buckets: int) -> list[Column]:
    """Build one filter per file name hash bucket, so Spark can prune files without opening them."""
    bucket = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(num_buckets))
    return [bucket == bucket_no for bucket_no in range(num_buckets)]
