"""Queries that profile sources before a copy and audit targets after it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.audits import exposure, leaks, profiling, reconcile
from lakeveil.audits.text_files import validate_files
from lakeveil.operators.sketches import estimate_distinct
from lakeveil.queries import sql
from lakeveil.queries.dataset import (
    EXAMPLE_SECRET,
    LOGIN_SENSITIVE,
    PROFILE_SENSITIVE,
    load,
)

_LANDED_PLAINTEXT_COLUMNS = ["city", "postcode", "balance"]
_DESCRIBED_COLUMNS = [
    "id",
    *PROFILE_SENSITIVE,
    "phone",
    "city",
    "postcode",
    "occupation",
    "balance",
    "notes",
]
_LEAK_CHECK_COLUMNS = ["first_name", "last_name", "birthday", "email_address"]


def _load_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "person_profiles"), load(
        spark, data_dir, "landed_profiles"
    )


def validate_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing header columns and malformed or duplicate line counts per export file."""
    return validate_files(load(spark, data_dir, "profile_lines"), PROFILE_SENSITIVE)


VALIDATE_TEXT_FILES_SQL = f"""
    WITH classified AS (
        SELECT file_id, string_split({sql.ascii_lower("first(line_text) OVER so_far")}, ',') AS header,
               CASE WHEN row_number() OVER so_far = 1 THEN 'header'
                    WHEN line_text = '' THEN 'empty'
                    WHEN NOT {sql.is_valid_csv_line("line_text")} THEN 'bad_quote'
                    WHEN len({sql.parse_csv_fields("line_text")}) <> len(header) THEN 'wrong_width'
                    ELSE 'good' END AS kind,
               line_text <> ''
                   AND line_no > min(line_no) OVER (PARTITION BY file_id, line_text) AS repeated
        FROM profile_lines WINDOW so_far AS (PARTITION BY file_id ORDER BY line_no))
    SELECT file_id, len(header)::INTEGER AS header_fields,
           coalesce(array_to_string(
               [name FOR name IN {PROFILE_SENSITIVE} IF NOT list_contains(header, name)], ','
           ), '') AS missing_columns,
           count(*) FILTER (kind = 'empty') AS empty_lines,
           count(*) FILTER (kind = 'bad_quote') AS bad_quote_lines,
           count(*) FILTER (kind = 'wrong_width') AS wrong_width_lines,
           count(*) FILTER (kind = 'good') AS good_lines,
           count(*) FILTER (repeated) AS repeated_lines
    FROM classified GROUP BY file_id, header"""


def reconcile_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ID is missing, unexpected, stale or duplicated in the target."""
    return reconcile.reconcile_rows(
        *_load_source_and_target(spark, data_dir),
        "id",
        _LANDED_PLAINTEXT_COLUMNS,
        "landed_at",
    )


RECONCILE_TARGET_ROWS_SQL = f"""
    WITH landed AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS landed_rows
        FROM landed_profiles WHERE id IS NOT NULL
        QUALIFY landed_at = max(landed_at) OVER (PARTITION BY id)),
    compared AS (
        SELECT coalesce(p.id::VARCHAR, l.id) AS id, count(p.id) > 0 AS in_source,
               coalesce(max(landed_rows), 0) AS landed_rows,
               {", ".join(
                   f"coalesce(bool_or(p.{name}::VARCHAR IS DISTINCT FROM l.{name})"
                   f" FILTER (p.id::VARCHAR = l.id), false) AS {name}_differs"
                   for name in _LANDED_PLAINTEXT_COLUMNS
               )}
        FROM person_profiles p FULL JOIN landed l ON p.id::VARCHAR = l.id GROUP BY 1)
    SELECT id, CASE WHEN landed_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'unexpected'
                    WHEN city_differs OR postcode_differs OR balance_differs THEN 'differs'
                    ELSE 'equal' END AS status,
           landed_rows, city_differs, postcode_differs, balance_differs
    FROM compared"""


def reconcile_column_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and checksums of source and target plaintext columns to verify a copy."""
    source_df, target_df = _load_source_and_target(spark, data_dir)
    return reconcile.compute_column_checksums(
        {"source": source_df, "target": target_df}, ["id", *_LANDED_PLAINTEXT_COLUMNS]
    )


RECONCILE_COLUMN_CHECKSUMS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           coalesce(sum(('0x' || sha256({name}::VARCHAR)[:8])::BIGINT) % 4294967296, 0)::BIGINT
               AS checksum
    FROM {table}"""
    for side, table in (("source", "person_profiles"), ("target", "landed_profiles"))
    for name in ("id", *_LANDED_PLAINTEXT_COLUMNS)
)


def audit_plaintext_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plaintext values leaked into any target row, per past run and sensitive column."""
    source_df, target_df = _load_source_and_target(spark, data_dir)
    return leaks.count_plaintext_leaks(
        target_df, source_df, "id", PROFILE_SENSITIVE, "landed_at"
    )


AUDIT_PLAINTEXT_IN_TARGET_SQL = " UNION ALL ".join(
    f"""
    SELECT landed_at, '{name}' AS column_name, count(cell) AS cell_count,
           count(*) FILTER (cell IN (SELECT {name}::VARCHAR FROM person_profiles)) AS leaked_cells,
           count(*) FILTER (cell = p.{name}::VARCHAR) AS own_row_cells
    FROM (SELECT id, landed_at, nullif({name}, '') AS cell FROM landed_profiles) l
    LEFT JOIN person_profiles p ON p.id::VARCHAR = l.id GROUP BY landed_at"""
    for name in PROFILE_SENSITIVE
)


def audit_misplaced_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values that moved to a different row between runs, per run and sensitive column."""
    target_df = load(spark, data_dir, "landed_profiles")
    return reconcile.detect_misaligned_cells(
        target_df, "id", PROFILE_SENSITIVE, "landed_at"
    )


AUDIT_MISPLACED_CELLS_SQL = f"""
    WITH landings AS (
        SELECT id, landed_at, column_name, min(value) AS value
        FROM ({sql.cells("landed_profiles", PROFILE_SENSITIVE, "id, landed_at")})
        WHERE id IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
    SELECT landed_at, column_name, count(agrees) AS compared_keys,
           count(*) FILTER (agrees) AS agreeing_keys,
           count(*) FILTER (NOT agrees AND was_seen AND NOT is_own) AS moved_keys,
           CASE WHEN compared_keys = 0 THEN 'first'
                WHEN 4 * moved_keys > compared_keys THEN 'misplaced'
                WHEN 4 * (compared_keys - agreeing_keys - moved_keys) > compared_keys THEN 'changed'
                ELSE 'consistent' END AS verdict
    FROM (SELECT *,
                 value = lag(value) OVER (PARTITION BY id, column_name ORDER BY landed_at)
                     AS agrees,
                 landed_at > min(landed_at) OVER (PARTITION BY column_name, value) AS was_seen,
                 landed_at > min(landed_at) OVER (PARTITION BY id, column_name, value) AS is_own
          FROM landings)
    GROUP BY landed_at, column_name"""


def audit_leaks_in_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each profile's own name, birthday or email address in its plaintext notes."""
    return leaks.find_free_text_leaks(
        load(spark, data_dir, "person_profiles"), "id", "notes", _LEAK_CHECK_COLUMNS
    )


AUDIT_LEAKS_IN_NOTES_SQL = f"""
    SELECT id, column_name, instr(haystack, needle)::INTEGER AS first_position,
           (len(string_split(haystack, needle)) - 1)::INTEGER AS hit_count
    FROM (SELECT id, column_name, {sql.ascii_lower("notes")} AS haystack,
                 {sql.ascii_lower("trim(value, ' ')")} AS needle
          FROM ({sql.cells("person_profiles", _LEAK_CHECK_COLUMNS, "id, notes")}))
    WHERE length(needle) >= 3 AND contains(haystack, needle)"""


def describe_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty, distinct and CSV-unsafe counts and max length per profile column."""
    return profiling.profile_columns(
        load(spark, data_dir, "person_profiles"), _DESCRIBED_COLUMNS
    )


DESCRIBE_SOURCE_COLUMNS_SQL = " UNION ALL ".join(
    rf"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
           count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
           max(length(cell))::INTEGER AS max_length,
           count(*) FILTER (regexp_matches(cell, '[,"\r\n]')) AS unsafe_count
    FROM (SELECT {name}::VARCHAR AS cell FROM person_profiles)"""
    for name in _DESCRIBED_COLUMNS
)


def discover_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each string column that match an email, phone, date or IP pattern."""
    profile_matches, login_matches = (
        profiling.count_pattern_matches(load(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("person_profiles", "profile_logins")
    )
    return profile_matches.unionByName(login_matches)


_TEXT_COLUMNS = {
    "person_profiles": [
        name for name in _DESCRIBED_COLUMNS if name not in ("id", "birthday", "balance")
    ],
    "profile_logins": [*LOGIN_SENSITIVE, "login_channel"],
}

DISCOVER_SENSITIVE_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, '{kind}' AS kind,
           count(*) FILTER ({name} <> '') AS cell_count,
           count(*) FILTER (regexp_matches({name}, '{pattern}')) AS match_count,
           match_count / nullif(cell_count, 0) AS match_share
    FROM {table}"""
    for table, names in _TEXT_COLUMNS.items()
    for name in names
    for kind, pattern in profiling.SENSITIVE_PATTERNS.items()
)


def token_frequency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure token frequency leakage per sensitive column, to choose tokenization or encryption."""
    profiles = load(spark, data_dir, "person_profiles")
    return exposure.measure_frequency_exposure(
        profiles, PROFILE_SENSITIVE, EXAMPLE_SECRET
    )


TOKEN_FREQUENCY_EXPOSURE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(cells), 0)::BIGINT AS cell_count,
           count(*) AS distinct_tokens, count(*) FILTER (cells = 1) AS single_tokens,
           first(token ORDER BY cells DESC, token) AS top_token, max(share) AS top_share,
           sum(share * log2(1 / share)) AS entropy_bits
    FROM (SELECT {sql.token(name)} AS token, count(*) AS cells, cells / sum(cells) OVER () AS share
          FROM person_profiles WHERE {name} IS NOT NULL GROUP BY {name})"""
    for name in PROFILE_SENSITIVE
)


def estimate_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of emails, IPs and serial numbers, per load month and overall."""
    load_date = F.col("loaded_at").cast("date").cast("string")
    logins = load(spark, data_dir, "profile_logins").select(
        F.substring_index(load_date, "-", 2).alias("load_month"),
        *LOGIN_SENSITIVE,
        "device.serial_no",
    )
    return estimate_distinct(logins, "load_month", [*LOGIN_SENSITIVE, "serial_no"])


def estimate_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email and IP tokens in at least 0.5% of logins; they skew joins and are easy to spot."""
    logins = load(spark, data_dir, "profile_logins")
    return exposure.find_frequent_tokens(
        logins, LOGIN_SENSITIVE, EXAMPLE_SECRET, min_share=0.005, error=0.001
    )
