"""Analyze service behavior and usage from the request and reply logs.

Requests have ``request_id``, ``sent_at`` and ``body``. Replies have ``reply_id``, ``request_id``,
``received_at``, ``http_status`` and ``body``. Replies are always deduplicated to one per request
before they are joined or parsed, so a request may have any number of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.envelopes import get_cell
from lakeveil.operators.skew import skew_join
from lakeveil.service.documents import with_parsed_body

_HTTP_OK = 200
_SCOPE_COLS = ["aid", "table_label", "column_name"]


def filter_successful_replies(replies_df: DataFrame) -> DataFrame:
    """Return the replies with HTTP status 200, regardless of their body."""
    return replies_df.filter(F.col("http_status") == _HTTP_OK)


def check_replies(requests_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return each request's reply count and the validation result for its latest reply."""
    latest = F.max(F.struct("received_at", "reply_id", "http_status", "body")).alias(
        "latest"
    )
    aggregated_df = replies_df.groupBy("request_id").agg(
        F.count("*").alias("reply_count"), latest
    )
    latest_replies_df = aggregated_df.select(
        "request_id",
        "reply_count",
        "latest.reply_id",
        "latest.http_status",
        F.col("latest.body").alias("reply_body"),
    )
    pairs_df = _parse_request_and_reply(
        requests_df.join(latest_replies_df, "request_id", "left")
    )
    verdict = (
        F.when(F.col("request").isNull(), "bad_request")
        .when(F.col("reply_id").isNull(), "no_reply")
        .when(~F.col("http_status").eqNullSafe(_HTTP_OK), "http_error")
        .when(F.col("reply").isNull(), "bad_reply")
        .when(~_columns_match(), "wrong_columns")
        .when(~_record_counts_match(), "wrong_count")
        .when(_has_missing_cell(), "missing_cell")
        .otherwise("ok")
    )
    reply_count = F.coalesce("reply_count", F.lit(0)).alias("reply_count")
    return pairs_df.select(
        "request_id", reply_count, "reply_id", verdict.alias("verdict")
    )


def stray_replies(requests_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return the IDs of orphaned replies, which have no matching request in the log."""
    reply_ids_df = replies_df.select("reply_id", "request_id")
    return skew_join(
        reply_ids_df, requests_df.select("request_id"), "request_id", "left_anti"
    )


def extract_value_mappings(requests_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Extract all plaintext-to-protected value mappings per application, table and column.

    Each request is paired with its earliest successful reply, provided that their columns and
    record counts match. The result contains plaintext and must be stored apart from published data.
    """
    earliest_body = F.min(F.struct("received_at", "reply_id", "body"))["body"].alias(
        "reply_body"
    )
    earliest_replies_df = (
        filter_successful_replies(replies_df).groupBy("request_id").agg(earliest_body)
    )
    pairs_df = _parse_request_and_reply(
        requests_df.join(earliest_replies_df, "request_id")
    ).filter(_columns_match() & _record_counts_match())
    zipped_records = F.arrays_zip(
        F.col("request.RECORDS").alias("plain"), F.col("reply.RECORDS").alias("safe")
    )
    records_df = pairs_df.select(
        "sent_at", "request.aid", "request.COLUMNS", F.inline(zipped_records)
    )
    cells_df = records_df.select(
        "*", F.posexplode("COLUMNS").alias("position", "entry")
    ).select(
        F.coalesce("aid", F.lit("")).alias("aid"),
        F.coalesce("entry.tablename", F.lit("")).alias("table_label"),
        F.coalesce("entry.name", F.lit("")).alias("column_name"),
        get_cell(F.col("plain"), F.col("position")).alias("plain_value"),
        get_cell(F.col("safe"), F.col("position")).alias("protected_value"),
        "sent_at",
    )
    return (
        cells_df.dropna(subset=["plain_value", "protected_value"])
        .groupBy(*_SCOPE_COLS, "plain_value", "protected_value")
        .agg(F.count("*").alias("times_seen"), F.min("sent_at").alias("first_sent_at"))
    )


def build_determinism_report(mappings_df: DataFrame) -> DataFrame:
    """Count nondeterministic values, collisions and echoes per application, table and column."""
    is_echo = F.col("plain_value") == F.col("protected_value")
    echo_count = F.when(is_echo, F.col("times_seen")).otherwise(0)
    # Unpivot so each mapping is counted once by its plaintext and once by its protected value.
    unpivoted_df = mappings_df.withColumn("echoed", echo_count).unpivot(
        [*_SCOPE_COLS, "times_seen", "echoed"],
        ["plain_value", "protected_value"],
        "side",
        "value",
    )
    value_stats_df = unpivoted_df.groupBy(*_SCOPE_COLS, "side", "value").agg(
        F.count("*").alias("partners"),
        F.sum("times_seen").alias("cells"),
        F.sum("echoed").alias("echoed"),
    )
    is_plaintext = F.col("side") == "plain_value"
    is_ambiguous = F.col("partners") > 1
    return value_stats_df.groupBy(*_SCOPE_COLS).agg(
        F.sum(F.when(is_plaintext, F.col("cells"))).alias("cell_count"),
        F.count_if(is_plaintext).alias("plain_values"),
        F.count_if(is_plaintext & is_ambiguous).alias("unstable_values"),
        F.count_if(~is_plaintext & is_ambiguous).alias("colliding_values"),
        F.sum(F.when(is_plaintext, F.col("echoed"))).alias("echoed_cells"),
    )


def aggregate_daily_usage(requests_df: DataFrame) -> DataFrame:
    """Count the requests, records, cells and bytes that each application sent per day."""
    records = F.col("document.RECORDS")
    cell_count = F.size(F.array_compact(F.flatten(F.transform(records, F.map_values))))
    is_valid = F.col("document").isNotNull()
    request_sizes_df = with_parsed_body(requests_df).select(
        F.col("sent_at").cast("date").alias("sent_day"),
        F.coalesce("document.aid", F.lit("")).alias("aid"),
        is_valid.alias("usable"),
        F.when(is_valid, F.size(records)).otherwise(0).cast("long").alias("records"),
        F.when(is_valid, cell_count).otherwise(0).alias("cells"),
        F.coalesce(F.octet_length("body"), F.lit(0)).alias("bytes"),
    )
    return request_sizes_df.groupBy("sent_day", "aid").agg(
        F.count("*").alias("request_count"),
        F.count_if(~F.col("usable")).alias("unusable_count"),
        F.sum("records").alias("record_count"),
        F.max("records").alias("max_records"),
        F.sum("cells").alias("cell_count"),
        F.sum("bytes").alias("body_bytes"),
    )


def _parse_request_and_reply(pairs_df: DataFrame) -> DataFrame:
    return with_parsed_body(
        with_parsed_body(pairs_df, "body", "request"), "reply_body", "reply"
    )


def _columns_match() -> Column:
    return F.col("request.COLUMNS.name") == F.col("reply.COLUMNS.name")


def _record_counts_match() -> Column:
    return F.size("request.RECORDS") == F.size("reply.RECORDS")


def _has_missing_cell() -> Column:
    def is_incomplete(request_record: Column, reply_record: Column) -> Column:
        missing_cells = F.map_filter(
            request_record,
            lambda key, value: value.isNotNull()
            & F.try_element_at(reply_record, key).isNull(),
        )
        return F.size(missing_cells) > 0

    return F.array_contains(
        F.zip_with("request.RECORDS", "reply.RECORDS", is_incomplete), True
    )
