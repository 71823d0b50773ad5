"""Apply right-to-be-forgotten requests to published, tokenized tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import quote_name
from lakeveil.operators.checkpoints import materialize
from lakeveil.operators.skew import skew_join
from lakeveil.sinks.batches import BatchFolder
from lakeveil.sinks.versioned import CleanupReport, TableVersion, VersionedTable

_TOKEN_COL = "email_token"
# The ticket token that an activity row matches directly, and the one it matches via its profile.
_OWN, _INHERITED = "__own", "__inherited"


def erase_subjects(
    profiles: VersionedTable,
    activity: VersionedTable,
    tickets_df: DataFrame,
    receipts: BatchFolder,
    erasure_no: int,
) -> CleanupReport:
    """Delete profiles that match a ticket's token, and activity that matches by token or profile.

    ``profiles`` has ``id`` and ``email_token``, ``activity`` has ``profile_id`` and
    ``email_token``, and ``tickets_df`` has ``ticket_id`` and ``email_token``. Only files that
    contain a matching row are rewritten. Batch ``erasure_no`` of the receipts records how many rows
    each ticket matched.

    Receipts are written first and profiles last, so an interrupted erasure can be retried with the
    same number and still finds every match. Superseded files written by earlier runs aren't deleted
    and still contain the erased rows: the result and :func:`read_receipts` report ``incomplete``
    until their owner has removed them.
    """
    tickets_df = materialize(tickets_df.select("ticket_id", _TOKEN_COL))
    tokens_df = tickets_df.select(_TOKEN_COL).dropna().distinct()
    profile_snapshot = profiles.current()
    activity_snapshot = activity.current()

    profiles_df = profiles.read_with_file(profile_snapshot).select(
        "id", _TOKEN_COL, "file_name"
    )
    matched_profiles_df = materialize(
        skew_join(profiles_df, tokens_df, _TOKEN_COL, "left_semi")
    )
    activity_df = activity.read_with_file(activity_snapshot)
    flagged_df = _flag_erased_activity(
        activity_df.select("profile_id", _TOKEN_COL, "file_name"),
        tokens_df,
        matched_profiles_df,
    )
    activity_counts_df = materialize(
        flagged_df.filter(_is_erased()).groupBy("file_name", _OWN, _INHERITED).count()
    )
    receipts.publish(
        erasure_no, _build_receipts(tickets_df, matched_profiles_df, activity_counts_df)
    )

    if files := activity.files_of(activity_counts_df):
        retained_df = _flag_erased_activity(
            activity.read(files), tokens_df, matched_profiles_df
        ).filter(~_is_erased())
        _rewrite_files(activity, activity_snapshot, files, retained_df)
    if files := profiles.files_of(matched_profiles_df):
        retained_df = skew_join(
            profiles.read(files), tokens_df, _TOKEN_COL, "left_anti"
        )
        _rewrite_files(profiles, profile_snapshot, files, retained_df)
    return CleanupReport(
        activity.vacuum().pending_files + profiles.vacuum().pending_files
    )


def read_receipts(
    profiles: VersionedTable, activity: VersionedTable, receipts: BatchFolder
) -> DataFrame:
    """Return all receipts, with a ``status`` based on the files currently pending deletion."""
    cleanup_report = CleanupReport(
        activity.cleanup().pending_files + profiles.cleanup().pending_files
    )
    has_matches = F.col("profile_rows") + F.col("activity_rows") > 0
    status = F.when(has_matches, cleanup_report.status).otherwise(
        CleanupReport([]).status
    )
    return receipts.read().withColumn("status", status)


def _flag_erased_activity(
    activity_df: DataFrame, tokens_df: DataFrame, matched_profiles_df: DataFrame
) -> DataFrame:
    flagged_df = skew_join(
        activity_df, tokens_df.withColumn(_OWN, F.col(_TOKEN_COL)), _TOKEN_COL, "left"
    )
    profile_tokens_df = matched_profiles_df.select(
        F.col("id").alias("profile_id"), F.col(_TOKEN_COL).alias(_INHERITED)
    )
    return skew_join(
        flagged_df, profile_tokens_df, "profile_id", "left", like=activity_df
    )


def _is_erased() -> Column:
    return F.col(_OWN).isNotNull() | F.col(_INHERITED).isNotNull()


def _rewrite_files(
    table: VersionedTable,
    snapshot: TableVersion,
    files: list[str],
    retained_df: DataFrame,
) -> None:
    table.replace(
        snapshot, files, retained_df.select(*map(quote_name, table.schema().names))
    )


def _build_receipts(
    tickets_df: DataFrame, matched_profiles_df: DataFrame, activity_counts_df: DataFrame
) -> DataFrame:
    """Count the rows matched by each ticket, omitting both the email address and its token."""
    matched_tokens = F.array_distinct(F.array_compact(F.array(_OWN, _INHERITED)))
    activity_df = activity_counts_df.select(
        F.explode(matched_tokens).alias(_TOKEN_COL),
        F.col("count").alias("activity_rows"),
    )
    profiles_df = matched_profiles_df.select(_TOKEN_COL, F.lit(1).alias("profile_rows"))
    count_cols = ["profile_rows", "activity_rows"]
    totals_df = (
        profiles_df.unionByName(activity_df, allowMissingColumns=True)
        .groupBy(_TOKEN_COL)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return (
        skew_join(tickets_df, totals_df, _TOKEN_COL, "left")
        .select("ticket_id", *count_cols)
        .na.fill(0)
    )
