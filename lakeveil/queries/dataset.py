"""Schemas and loaders for the profile dataset, plus the example key, stub service and workspace."""

from pyspark.sql import DataFrame, SparkSession

from lakeveil.functions.secret import Secret
from lakeveil.operators.sizing import ensure_parallelism
from lakeveil.service.client import ServiceClient
from lakeveil.service.protector import ServiceProtector
from lakeveil.service.standin import digest_service
from lakeveil.sinks.catalog import TableName, create_external_table, build_using_clause
from lakeveil.sinks.formats import FileFormat, Parquet, QuotedCsv
from lakeveil.sinks.target import Target
from lakeveil.sources.catalog import CatalogSource
from lakeveil.storage import Storage, get_scratch_root

_PROFILE_VALUES = """
    first_name string, last_name string, gender string, birthday date, email_address string,
    phone string, city string, postcode string, occupation string, balance decimal(12,2),
    notes string"""

SCHEMAS = {
    "person_profiles": f"id long, {_PROFILE_VALUES}, updated_at timestamp_ntz",
    "profile_changes": f"""
        change_id long, profile_id long, op string, {_PROFILE_VALUES},
        changed_at timestamp_ntz, received_at timestamp_ntz""",
    "profile_logins": """
        login_id long, profile_id long, email_address string, ip_address string,
        login_channel string, succeeded boolean, duration_ms int,
        device struct<model: string, serial_no: string>, relay_ips array<string>,
        logged_in_at timestamp_ntz, loaded_at timestamp_ntz""",
    "profile_lines": "file_id long, line_no long, line_text string",
    "retyped_lines": "file_id long, line_no long, line_text string",
    "landed_profiles": """
        id string, city string, postcode string, balance string, first_name string,
        last_name string, gender string, birthday string, email_address string,
        landed_at timestamp_ntz""",
    "service_requests": "request_id long, sent_at timestamp_ntz, body string",
    "service_replies": """
        reply_id long, request_id long, received_at timestamp_ntz, http_status int, body string""",
    "subject_requests": """
        ticket_id long, kind string, email_address string, requested_at timestamp_ntz""",
    "copy_settings": """
        job_id long, storage_type string, db_type string, application_id string, table_label string,
        target_database string, target_table string, encrypt_column_names string""",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
}

PROFILE_SENSITIVE = ["first_name", "last_name", "gender", "birthday", "email_address"]
LOGIN_SENSITIVE = ["email_address", "ip_address"]

# Dummy key and application ID; neither is secret.
EXAMPLE_KEY = "test-key"
EXAMPLE_SECRET = Secret(EXAMPLE_KEY)
APPLICATION_ID = "5"


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table from ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(_table_path(data_dir, table))


def load_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like :func:`load`, but repartition a table with few splits for expensive per-row work."""
    return ensure_parallelism(load(spark, data_dir, table))


def make_stub_protector(table_label: str) -> ServiceProtector:
    """Create a protector backed by the in-process stub service."""
    return ServiceProtector(ServiceClient(digest_service, APPLICATION_ID, table_label))


class Workspace:
    """A new directory under the shared scratch root, with a matching database name."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        scratch_root = get_scratch_root(spark)
        self.root = Storage(spark, scratch_root).new_folder(
            scratch_root, "lakeveil-output"
        )
        self.database = "lake_" + self.root.rpartition("-")[2]

    def path(self, name: str) -> str:
        """Return a path under the workspace root."""
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> TableName:
        """Return a table name in the workspace database, which is created with its first table."""
        return TableName(self.database, name, self.path("warehouse"))

    def table(self, name: str, file_format: FileFormat = QuotedCsv()) -> Target:
        """Return a target with an external catalog table."""
        return Target(self.path(name), self.table_name(name), file_format)

    def folder(self, name: str, file_format: FileFormat = Parquet()) -> Target:
        """Return a path-only target with no catalog table."""
        return Target(self.path(name), None, file_format)

    def offer(self, data_dir: str, table: str) -> CatalogSource:
        """Register a dataset table in the catalog as an external table at its existing path."""
        table_name = self.table_name(table)
        schema = load(self._spark, data_dir, table).schema
        path = _table_path(data_dir, table)
        create_external_table(
            self._spark, table_name, path, schema, build_using_clause("parquet")
        )
        return CatalogSource(table_name.database, table_name.table)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a Parquet directory and read it back."""
        target = self.folder(name)
        target.append(df)
        return target.read(self._spark)
