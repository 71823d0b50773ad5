"""Queries that build service requests and analyse the service's request and reply logs."""

from pyspark.sql import DataFrame, SparkSession

from lakeveil.queries import sql
from lakeveil.queries.dataset import APPLICATION_ID, PROFILE_SENSITIVE, Workspace, load
from lakeveil.service import documents, logs
from lakeveil.service.replay import replay_pending_requests
from lakeveil.service.standin import digest_service

_REQUESTS_SQL = sql.documents("service_requests")
_REPLIES_SQL = sql.documents("service_replies")
_RECORD_SQL = """json_merge_patch('{}', json_object(
    '0', first_name, '1', last_name, '2', gender, '3', birthday::VARCHAR, '4', email_address))"""


def _load_service_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "service_requests"), load(
        spark, data_dir, "service_replies"
    )


def encode_ordinal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each profile's sensitive values as a JSON record in the service's request format."""
    return documents.encode_records(
        load(spark, data_dir, "person_profiles"), PROFILE_SENSITIVE, "id"
    )


ENCODE_ORDINAL_RECORDS_SQL = f"""
    SELECT id, len(json_keys(record))::INTEGER AS cell_count, record::VARCHAR AS record_json
    FROM (SELECT id, {_RECORD_SQL} AS record FROM person_profiles)"""


def build_request_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the profiles in id order into 100-record request bodies, each with its id range."""
    profiles = load(spark, data_dir, "person_profiles")
    return documents.build_envelopes(
        profiles, PROFILE_SENSITIVE, "id", APPLICATION_ID, "profiles", 100
    )


BUILD_REQUEST_ENVELOPES_SQL = f"""
    SELECT batch_no, min(id) AS first_id, max(id) AS last_id, count(*)::INTEGER AS record_count,
           sum(len(json_keys(record)))::INTEGER AS cell_count,
           json_object(
               'RECORDS', list(record ORDER BY id),
               'COLUMNS', [{{name: name, tablename: 'profiles'}} FOR name IN {PROFILE_SENSITIVE}],
               'aid', '{APPLICATION_ID}', 'tid', '0')::VARCHAR AS body
    FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 + 1 AS batch_no,
                 {_RECORD_SQL} AS record
          FROM person_profiles)
    GROUP BY batch_no"""


def parse_reply_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed replies to one row per cell and write malformed reply ids separately."""
    replies = load(spark, data_dir, "service_replies")
    Workspace(spark).folder("unusable_replies").append(
        documents.find_malformed_bodies(replies, "reply_id")
    )
    return documents.parse_envelopes(replies, "reply_id")


_REPLY_RECORDS_SQL = f"""
    SELECT reply_id, request_id, http_status, names, unnest(records) AS record,
           (generate_subscripts(records, 1) - 1)::INTEGER AS record_no
    FROM ({_REPLIES_SQL})"""

PARSE_REPLY_ENVELOPES_SQL = f"""
    SELECT reply_id, record_no, cell_no, column_name,
           {sql.extract_json_value("record", "cell_no")} AS cell_value
    FROM (SELECT *, unnest(names) AS column_name,
                 (generate_subscripts(names, 1) - 1)::INTEGER AS cell_no
          FROM ({_REPLY_RECORDS_SQL}))"""


def order_record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each reply record's values into one line, sorted numerically by key."""
    return documents.join_record_values(
        load(spark, data_dir, "service_replies"), "reply_id"
    )


ORDER_RECORD_VALUES_SQL = f"""
    SELECT reply_id, record_no, len(ordinals)::INTEGER AS cell_count,
           coalesce(array_to_string(
               [coalesce({sql.extract_json_value("record", "ordinal")}, 'null') FOR ordinal IN ordinals], ','
           ), '') AS line_text
    FROM (SELECT *, list_sort([name::HUGEINT FOR name IN json_keys(record)
                               IF regexp_full_match(name, '0|[1-9][0-9]*')]) AS ordinals
          FROM ({_REPLY_RECORDS_SQL}))"""


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records of successful replies into a table with the five sensitive columns."""
    replies = logs.filter_successful_replies(load(spark, data_dir, "service_replies"))
    records_df = documents.records_to_table(
        replies, ["reply_id", "request_id"], PROFILE_SENSITIVE
    )
    return records_df.select("reply_id", "record_no", "request_id", *PROFILE_SENSITIVE)


_NAMED_CELLS_SQL = sql.map_columns(
    PROFILE_SENSITIVE,
    lambda name: sql.extract_json_value(
        "record", f"list_position(folded, '{name}') - 1"
    ),
)

RECORDS_TO_TABLE_SQL = f"""
    SELECT reply_id, record_no, request_id, {_NAMED_CELLS_SQL}
    FROM (SELECT *, [{sql.ascii_lower("name")} FOR name IN names] AS folded FROM ({_REPLY_RECORDS_SQL}))
    WHERE http_status = 200"""


def check_service_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's latest reply and record unmatched replies separately."""
    requests, replies = _load_service_logs(spark, data_dir)
    Workspace(spark).folder("stray_replies").append(
        logs.stray_replies(requests, replies)
    )
    return logs.check_replies(requests, replies)


CHECK_SERVICE_REPLIES_SQL = f"""
    WITH requests AS ({_REQUESTS_SQL}),
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY request_id) AS reply_count FROM ({_REPLIES_SQL})
        QUALIFY row_number() OVER (
            PARTITION BY request_id ORDER BY received_at DESC, reply_id DESC) = 1),
    incomplete AS (
        SELECT request_id
        FROM (SELECT *, unnest(json_keys(sent)) AS name
              FROM (SELECT request_id, unnest(q.records) AS sent, unnest(a.records) AS answer
                    FROM requests q JOIN latest a USING (request_id)))
        WHERE {sql.extract_json_value("sent", "name")} IS NOT NULL AND {sql.extract_json_value("answer", "name")} IS NULL)
    SELECT request_id, coalesce(reply_count, 0) AS reply_count, reply_id,
           CASE WHEN NOT q.usable THEN 'bad_request'
                WHEN reply_id IS NULL THEN 'no_reply'
                WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN NOT a.usable THEN 'bad_reply'
                WHEN q.names IS DISTINCT FROM a.names THEN 'wrong_columns'
                WHEN len(q.records) <> len(a.records) THEN 'wrong_count'
                WHEN request_id IN (SELECT request_id FROM incomplete) THEN 'missing_cell'
                ELSE 'ok' END AS verdict
    FROM requests q LEFT JOIN latest a USING (request_id)"""


def replay_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests that have no successful reply and record malformed ones separately."""
    cells_df, malformed_df = replay_pending_requests(
        *_load_service_logs(spark, data_dir), digest_service
    )
    Workspace(spark).folder("unusable_requests").append(malformed_df)
    return cells_df


_REQUEST_CELLS_SQL = f"""
    SELECT request_id, sent_at, record_no, cell_no, coalesce(aid, '') AS aid,
           coalesce(entry ->> '$.tablename', '') AS table_label,
           coalesce(entry ->> '$.name', '') AS column_name,
           {sql.extract_json_value("record", "cell_no")} AS plain_value
    FROM (SELECT *, unnest(entries) AS entry,
                 (generate_subscripts(entries, 1) - 1)::INTEGER AS cell_no
          FROM (SELECT request_id, sent_at, aid, entries, unnest(records) AS record,
                       (generate_subscripts(records, 1) - 1)::INTEGER AS record_no
                FROM ({_REQUESTS_SQL})))
    WHERE plain_value IS NOT NULL"""

REPLAY_FAILED_REQUESTS_SQL = f"""
    SELECT request_id, record_no, cell_no, column_name,
           sha256(concat_ws(':', aid, table_label, column_name, plain_value)) AS protected_value
    FROM ({_REQUEST_CELLS_SQL})
    WHERE request_id NOT IN (SELECT request_id FROM service_replies WHERE http_status = 200)"""


def build_value_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plaintext-to-protected value mappings from the logs to a dedicated directory."""
    return Workspace(spark).store(
        "restricted/vault",
        logs.extract_value_mappings(*_load_service_logs(spark, data_dir)),
    )


_CELL_PAIRS_SQL = f"""
    WITH earliest AS (
        SELECT * FROM ({_REPLIES_SQL}) WHERE http_status = 200
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, reply_id) = 1),
    answers AS (
        SELECT request_id, unnest(a.records) AS answer,
               generate_subscripts(a.records, 1) - 1 AS record_no
        FROM ({_REQUESTS_SQL}) q JOIN earliest a USING (request_id)
        WHERE q.usable AND q.names IS NOT DISTINCT FROM a.names AND len(q.records) = len(a.records))
    SELECT aid, table_label, column_name, plain_value,
           {sql.extract_json_value("answer", "cell_no")} AS protected_value, sent_at
    FROM ({_REQUEST_CELLS_SQL}) JOIN answers USING (request_id, record_no)
    WHERE protected_value IS NOT NULL"""

BUILD_VALUE_VAULT_SQL = f"""
    SELECT * EXCLUDE (sent_at), count(*) AS times_seen, min(sent_at) AS first_sent_at
    FROM ({_CELL_PAIRS_SQL}) GROUP BY ALL"""


def audit_service_determinism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deterministic, colliding and unchanged outputs per application and column."""
    return logs.build_determinism_report(
        logs.extract_value_mappings(*_load_service_logs(spark, data_dir))
    )


AUDIT_SERVICE_DETERMINISM_SQL = f"""
    SELECT aid, table_label, column_name, count(*) AS cell_count,
           count(DISTINCT plain_value) AS plain_values,
           count(DISTINCT plain_value) FILTER (answers > 1) AS unstable_values,
           count(DISTINCT protected_value) FILTER (askers > 1) AS colliding_values,
           count(*) FILTER (plain_value = protected_value) AS echoed_cells
    FROM (
        SELECT *,
            count(DISTINCT protected_value) OVER (
                PARTITION BY aid, table_label, column_name, plain_value) AS answers,
            count(DISTINCT plain_value) OVER (
                PARTITION BY aid, table_label, column_name, protected_value) AS askers
        FROM ({_CELL_PAIRS_SQL}))
    GROUP BY ALL"""


def service_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request, record, cell and byte counts per application and day."""
    return logs.aggregate_daily_usage(load(spark, data_dir, "service_requests"))


SERVICE_USAGE_DAILY_SQL = f"""
    SELECT sent_at::DATE AS sent_day, coalesce(aid, '') AS aid, count(*) AS request_count,
           count(*) FILTER (NOT usable) AS unusable_count,
           coalesce(sum(len(records)), 0)::BIGINT AS record_count,
           coalesce(max(len(records)), 0) AS max_records,
           coalesce(sum(list_sum([list_count(record ->> '$.*') FOR record IN records])), 0)::BIGINT
               AS cell_count,
           coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM ({_REQUESTS_SQL}) GROUP BY ALL"""
