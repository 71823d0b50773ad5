"""DuckDB SQL fragments used to build an independent reference statement for each query."""

import string
from collections.abc import Callable, Iterable

from lakeveil.queries.dataset import APPLICATION_ID, EXAMPLE_KEY, PROFILE_SENSITIVE

# Matches an unquoted field, or a fully quoted field with embedded quotes doubled.
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def token(value: str) -> str:
    """Return SQL for the HMAC-SHA-256 of a value cast to string, using the example key."""
    padded_key = EXAMPLE_KEY.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    inner_digest = f"sha256(unhex('{inner_key}') || encode(({value})::VARCHAR))"
    return f"sha256(unhex('{outer_key}') || unhex({inner_digest}))"


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters A-Z."""
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def normalize_email(column: str = "email_address") -> str:
    """Return SQL that trims spaces from an email and ASCII-lowercases it; empty becomes null."""
    trimmed = f"trim({column}, ' ')"
    return f"nullif({ascii_lower(trimmed)}, '')"


def map_columns(columns: Iterable[str], transform: Callable[[str], str]) -> str:
    """Return a select list that applies ``transform`` to each column, preserving its name."""
    return ", ".join(f"{transform(name)} AS {name}" for name in columns)


def tokens(columns: Iterable[str] = tuple(PROFILE_SENSITIVE)) -> str:
    """Return a select list that tokenizes the columns."""
    return map_columns(columns, token)


def service_protected_columns(
    table_label: str = "profiles", columns: Iterable[str] = tuple(PROFILE_SENSITIVE)
) -> str:
    """Return a select list that reproduces the stub service's output for the columns."""
    return map_columns(
        columns,
        lambda name: f"sha256('{APPLICATION_ID}:{table_label}:{name}:' || {name}::VARCHAR)",
    )


def string_columns(columns: Iterable[str]) -> str:
    """Return a select list that casts the columns to strings."""
    return map_columns(columns, lambda name: f"{name}::VARCHAR")


def cells(table: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Return SQL that unpivots the columns into ``column_name`` and a string ``value``."""
    select_prefix = f"{id_columns}, " if id_columns else ""
    return " UNION ALL ".join(
        f"SELECT {select_prefix}'{name}' AS column_name, {name}::VARCHAR AS value FROM {table}"
        for name in columns
    )


def documents(table: str) -> str:
    """Return SQL that parses a log's bodies into ``entries`` and ``records`` if ``usable``."""
    return f"""
        SELECT * EXCLUDE (doc, entries, records),
               CASE WHEN usable THEN doc ->> '$.aid' END AS aid,
               CASE WHEN usable THEN entries END AS entries,
               CASE WHEN usable THEN records END AS records,
               CASE WHEN usable THEN [entry ->> '$.name' FOR entry IN entries] END AS names
        FROM (
            SELECT *, coalesce(
                json_type(doc, '$.COLUMNS') = 'ARRAY' AND json_type(doc, '$.RECORDS') = 'ARRAY'
                AND len([item FOR item IN entries || records
                         IF coalesce(json_type(item), '') <> 'OBJECT']) = 0, false) AS usable
            FROM (
                SELECT *, doc -> '$.COLUMNS[*]' AS entries, doc -> '$.RECORDS[*]' AS records
                FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
                      FROM {table})))"""


def extract_json_value(record: str, key: str) -> str:
    """Return SQL that extracts a key's value from a JSON record as a string."""
    return f"""({record} ->> ('$."' || ({key})::VARCHAR || '"'))"""


def is_valid_csv_line(line: str) -> str:
    """Return a SQL predicate that checks whether a line is CSV with valid quoting."""
    return f"regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')"


def parse_csv_fields(line: str) -> str:
    """Return SQL that splits a valid CSV line into fields and unquotes them."""
    return f"""[
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1)]"""


def field_by_name(name: str) -> str:
    """Return SQL for the ``fields`` element at the position of the first match in ``header``."""
    return f"fields[list_position(header, '{name}')]"


# Each file's non-empty data lines, joined to the column names from its header line.
LINES_WITH_HEADER = f"""
    SELECT file_id, line_no, line_text, header
    FROM profile_lines JOIN (
        SELECT file_id, min(line_no) AS header_no,
               string_split({ascii_lower("arg_min(line_text, line_no)")}, ',') AS header
        FROM profile_lines GROUP BY file_id) USING (file_id)
    WHERE line_no > header_no AND line_text <> ''"""

# The latest change for each profile.
LATEST_CHANGES = """
    SELECT * FROM profile_changes
    QUALIFY row_number() OVER (
        PARTITION BY profile_id ORDER BY changed_at DESC, change_id DESC) = 1"""

# Non-sensitive login columns as strings. Null fields of the device struct are omitted.
LOGIN_STRING_COLUMNS = f"""
    {string_columns(["login_channel", "succeeded", "duration_ms"])},
    CASE WHEN device IS NOT NULL
         THEN json_merge_patch('{{}}', to_json(device))::VARCHAR END AS device,
    to_json(relay_ips)::VARCHAR AS relay_ips, {string_columns(["logged_in_at", "loaded_at"])}"""
