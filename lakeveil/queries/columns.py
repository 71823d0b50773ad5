"""Queries that select, cast, split and concatenate columns."""

from pyspark.sql import DataFrame, SparkSession

from lakeveil.operators import columns
from lakeveil.queries import sql
from lakeveil.queries.dataset import PROFILE_SENSITIVE, Workspace, load
from lakeveil.sources import read_source
from lakeveil.sources.lines import attach_headers, plain_fields

_PROFILE_PASSTHROUGH = (
    "id, phone, city, postcode, occupation, balance, notes, updated_at"
)


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full profile table from the catalog by database and table name."""
    return read_source(spark, Workspace(spark).offer(data_dir, "person_profiles"))


SCAN_CATALOG_TABLE_SQL = "SELECT * FROM person_profiles"


def scan_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the listed columns of the login table from the catalog, in the given order."""
    source = Workspace(spark).offer(data_dir, "profile_logins")
    return read_source(spark, source, "ip_address,Email_Address,")


SCAN_CATALOG_COLUMNS_SQL = "SELECT ip_address, email_address FROM profile_logins"


def select_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns from a user-entered list, in list order and named as in the schema."""
    return columns.select_columns(
        load(spark, data_dir, "person_profiles"), "Email_Address, GENDER,"
    )


SELECT_SENSITIVE_SQL = "SELECT email_address, gender FROM person_profiles"


def select_passthrough_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sensitive profile columns and expose the rest as the view ``open_profiles``."""
    sensitive_columns = "First_Name,last_name,GENDER,birthday,email_address,"
    passthrough_df = columns.select_passthrough(
        load(spark, data_dir, "person_profiles"), sensitive_columns
    )
    return columns.sql_projection(
        passthrough_df, passthrough_df.columns, "open_profiles"
    )


SELECT_PASSTHROUGH_COLUMNS_SQL = f"SELECT {_PROFILE_PASSTHROUGH} FROM person_profiles"


def sql_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose a subset of the login columns as the view ``login_outcomes``."""
    logins = load(spark, data_dir, "profile_logins")
    return columns.sql_projection(
        logins, "login_id,LOGIN_CHANNEL,succeeded", "login_outcomes"
    )


SQL_PROJECTION_SQL = "SELECT login_id, login_channel, succeeded FROM profile_logins"


def fill_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls in profile string columns with empty strings; other types keep their nulls."""
    profiles = load(spark, data_dir, "person_profiles")
    return columns.fill_null_strings(
        profiles.select("id", "city", "postcode", "balance")
    )


FILL_EMPTY_SQL = """
    SELECT id, coalesce(city, '') AS city, coalesce(postcode, '') AS postcode, balance
    FROM person_profiles"""


def to_ordinal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the sensitive columns to strings and name them by ordinal, as the service expects."""
    return columns.to_ordinal_columns(
        load(spark, data_dir, "person_profiles"), PROFILE_SENSITIVE
    )


TO_ORDINAL_COLUMNS_SQL = """
    SELECT first_name AS "0", last_name AS "1", gender AS "2", birthday::VARCHAR AS "3",
           email_address AS "4"
    FROM person_profiles"""


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every login column to string, with nested types as JSON, for a string-only target."""
    return columns.stringify(load(spark, data_dir, "profile_logins"))


STRINGIFY_COLUMNS_SQL = f"""
    SELECT {sql.string_columns(["login_id", "profile_id"])}, email_address, ip_address, {sql.LOGIN_STRING_COLUMNS}
    FROM profile_logins"""


def split_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's field count and fields 0, 1 and 5, with null for missing fields."""
    positions = {f"field_{position}": position for position in (0, 1, 5)}
    return columns.split_fields(
        load(spark, data_dir, "profile_lines"), "line_text", positions
    )


SPLIT_LINE_FIELDS_SQL = """
    SELECT file_id, line_no, len(fields)::INTEGER AS field_count,
           fields[1] AS field_0, fields[2] AS field_1, fields[6] AS field_5
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM profile_lines)"""


def join_row_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each profile's sensitive values with commas, writing nulls as ``null``."""
    profiles = load(spark, data_dir, "person_profiles").select("id", *PROFILE_SENSITIVE)
    return columns.join_fields(profiles, PROFILE_SENSITIVE, "line_text")


JOIN_ROW_FIELDS_SQL = """
    SELECT id, array_to_string([
               coalesce(cell, 'null')
               FOR cell IN [first_name, last_name, gender, birthday::VARCHAR, email_address]
           ], ',') AS line_text
    FROM person_profiles"""


def scan_delimited_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sensitive fields from unquoted delimited files by header name, empty if missing."""
    lines_with_header = attach_headers(load(spark, data_dir, "profile_lines"))
    return columns.fill_null_strings(plain_fields(lines_with_header, PROFILE_SENSITIVE))


SCAN_DELIMITED_COLUMNS_SQL = f"""
    SELECT file_id, line_no,
           {sql.map_columns(PROFILE_SENSITIVE, lambda name: f"coalesce({sql.field_by_name(name)}, '')")}
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM ({sql.LINES_WITH_HEADER}))"""
