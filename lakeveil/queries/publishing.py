"""Queries that publish and update protected tables. Each reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.operators.columns import stringify
from lakeveil.operators.protect import Tokenizer, protect_rows
from lakeveil.plans import repair
from lakeveil.plans.copy import copy_rows, copy_table, copy_to_plain_delimited
from lakeveil.plans.mirror import ProtectedMirror, build_protected_history
from lakeveil.plans.parallel import run_together
from lakeveil.plans.refresh import prepare_refresh, refresh_table
from lakeveil.plans.related import PublishSpec, publish_related
from lakeveil.plans.sampling import sample_related
from lakeveil.queries import sql
from lakeveil.queries.dataset import (
    EXAMPLE_SECRET,
    LOGIN_SENSITIVE,
    PROFILE_SENSITIVE,
    Workspace,
    load,
    load_repartitioned,
    make_stub_protector,
)
from lakeveil.sinks.formats import Parquet, PlainDelimited, QuotedCsv

_SAMPLE_FRACTION, _SAMPLE_SEED = 0.1, 2024


def migrate_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protect the catalog's logins table via the service and write it to an external CSV table."""
    source = Workspace(spark).offer(data_dir, "profile_logins")
    target = Workspace(spark).table("logins")
    copy_table(spark, source, LOGIN_SENSITIVE, make_stub_protector("logins"), target)
    return spark.table(str(target.table))


MIGRATE_CATALOG_TABLE_SQL = f"""
    SELECT {sql.string_columns(["login_id", "profile_id"])}, {sql.LOGIN_STRING_COLUMNS},
           {sql.service_protected_columns("logins", LOGIN_SENSITIVE)}
    FROM profile_logins"""


def append_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the unmodified profiles to a headerless CSV directory without registering a table."""
    target = Workspace(spark).folder("profiles", QuotedCsv())
    target.append(load(spark, data_dir, "person_profiles"))
    return target.read(spark)


APPEND_CSV_SQL = "SELECT COLUMNS(*)::VARCHAR FROM person_profiles"


def publish_long_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish long text with special characters losslessly to an all-string external CSV table."""
    target = Workspace(spark).table("documents", QuotedCsv(rows_per_file=50_000))
    target.append(load(spark, data_dir, "documents"))
    return spark.table(str(target.table))


PUBLISH_LONG_TEXT_TABLE_SQL = "SELECT COLUMNS(*)::VARCHAR FROM documents"


def migrate_to_delimited_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the profiles to Hive's unquoted text format, quarantining rows that it would corrupt."""
    workspace = Workspace(spark)
    profiles = load(spark, data_dir, "person_profiles")
    target = workspace.table("profiles", PlainDelimited())
    copy_to_plain_delimited(
        profiles.select("id", "city", "postcode", "notes", *PROFILE_SENSITIVE),
        PROFILE_SENSITIVE,
        make_stub_protector("profiles"),
        target,
        workspace.folder("quarantine"),
    )
    return spark.table(str(target.table))


MIGRATE_TO_DELIMITED_TABLE_SQL = rf"""
    SELECT id::VARCHAR AS id, city, postcode, notes, {sql.service_protected_columns()} FROM person_profiles
    WHERE len([cell FOR cell IN [city, postcode, notes]
               IF regexp_matches(cell, '[,\r\n]') OR cell = '\N']) = 0"""


def retry_appending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the changes to a table and its quarantine in two runs, retrying the first.

    The retry is a no-op, while the second run appends every row again, so each is stored twice.
    """
    workspace = Workspace(spark)
    protector = make_stub_protector("profiles")
    target = workspace.table("changes", PlainDelimited())
    quarantine = workspace.folder("aside")
    columns = ["change_id", "city", "notes", *PROFILE_SENSITIVE]
    changes = load_repartitioned(spark, data_dir, "profile_changes").select(*columns)
    for run_id in ("first", "first", "second"):
        copy_to_plain_delimited(
            changes, PROFILE_SENSITIVE, protector, target, quarantine, run_id
        )
    table_df = spark.table(str(target.table))
    quarantine_df = stringify(quarantine.read(spark))
    return table_df.unionByName(quarantine_df, allowMissingColumns=True)


def _quarantine_reason_sql(column: str) -> str:
    return rf"""'{column}: ' || CASE WHEN contains({column}, ',') THEN 'comma'
        WHEN regexp_matches({column}, '[\r\n]') THEN 'line_break'
        WHEN {column} = '\N' THEN 'null_marker' END"""


RETRY_APPENDING_RUNS_SQL = f"""
    SELECT change_id::VARCHAR AS change_id, city, notes, {sql.service_protected_columns()},
           coalesce({_quarantine_reason_sql("city")}, {_quarantine_reason_sql("notes")}) AS quarantine_reason
    FROM (FROM profile_changes UNION ALL FROM profile_changes)"""


def migrate_related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish four tables with a shared email token as join key and return their link manifest."""
    workspace = Workspace(spark)
    sensitive_by_table = {
        "person_profiles": PROFILE_SENSITIVE,
        "profile_logins": LOGIN_SENSITIVE,
        "profile_changes": PROFILE_SENSITIVE,
        "subject_requests": ["email_address"],
    }
    specs = {
        name: PublishSpec(
            load(spark, data_dir, name), columns, workspace.table(name, Parquet())
        )
        for name, columns in sensitive_by_table.items()
    }
    tokenizer = Tokenizer(EXAMPLE_SECRET, emails=["email_address"])
    manifest = workspace.folder("manifest")
    publish_related(specs, tokenizer, "email_address", "person_profiles", manifest)
    return manifest.read(spark)


MIGRATE_RELATED_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(address) AS null_tokens,
           count(DISTINCT address) AS distinct_tokens,
           count(*) FILTER (address IN (SELECT {sql.normalize_email()} FROM person_profiles))
               AS linked_rows,
           min({sql.token("address")}) AS min_token
    FROM (SELECT {sql.normalize_email()} AS address FROM {table})"""
    for table in (
        "person_profiles",
        "profile_logins",
        "profile_changes",
        "subject_requests",
    )
)


def change_target_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the profiles, evolve the schema (add postcode, protect phone) and append the changes."""
    workspace = Workspace(spark)
    protector = make_stub_protector("profiles")
    target = workspace.table("profiles")
    profiles = load_repartitioned(spark, data_dir, "person_profiles")
    initial_df = profiles.select("id", "phone", "city", *PROFILE_SENSITIVE)
    copy_rows(initial_df, PROFILE_SENSITIVE, protector, target)

    sensitive = [*PROFILE_SENSITIVE, "phone"]
    changes = load_repartitioned(spark, data_dir, "profile_changes").filter("op != 'D'")
    append_df = changes.select(
        F.col("profile_id").alias("id"), "city", "postcode", *sensitive
    )
    retired_path = workspace.path("retired")
    repair.evolve_target_schema(
        spark, target, append_df.columns, sensitive, protector, retired_path
    )
    copy_rows(append_df, sensitive, protector, target)
    return spark.table(str(target.table))


CHANGE_TARGET_LAYOUT_SQL = f"""
    SELECT id::VARCHAR AS id, city, postcode,
           {sql.service_protected_columns("profiles", [*PROFILE_SENSITIVE, "phone"])}
    FROM (SELECT * REPLACE (NULL::VARCHAR AS postcode) FROM person_profiles
          UNION ALL BY NAME SELECT profile_id AS id, * FROM profile_changes WHERE op <> 'D')"""


def refresh_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profiles, refresh from a newer extract and return the visible rows per phase.

    In the ``stopped`` phase, the second run is staged but not committed. It is then retried twice,
    and the ``retried`` phase contains its rows.
    """
    target = Workspace(spark).table("profiles", PlainDelimited())
    protector = make_stub_protector("profiles")
    sensitive = ["last_name", "email_address"]
    columns = ["id", "city", *sensitive]
    profiles = load_repartitioned(spark, data_dir, "person_profiles").select(*columns)
    changes = load_repartitioned(spark, data_dir, "profile_changes").filter("op != 'D'")
    extract = changes.withColumnRenamed("profile_id", "id").select(*columns)

    def read_visible_rows(phase: str) -> DataFrame:
        _, quarantines = target.read_with_quarantines(spark)
        outputs = {
            "table": spark.table(str(target.table)),
            "quarantine": quarantines["rows"],
        }
        table_df, quarantine_df = (
            df.select(
                F.lit(phase).alias("phase"), F.lit(destination).alias("place"), *columns
            )
            for destination, df in outputs.items()
        )
        return table_df.unionByName(stringify(quarantine_df))

    refresh_table(profiles, sensitive, protector, target, "1")
    prepare_refresh(extract, sensitive, protector, target, "2")
    stopped_df = read_visible_rows("stopped")
    for _ in range(2):
        refresh_table(extract, sensitive, protector, target, "2")
    return stopped_df.unionByName(read_visible_rows("retried"))


REFRESH_PUBLISHED_TABLE_SQL = rf"""
    SELECT phase, CASE WHEN regexp_matches(city, '[,\r\n]') OR city = '\N' THEN 'quarantine'
                       ELSE 'table' END AS place,
           id::VARCHAR AS id, city, {sql.service_protected_columns("profiles", ["last_name", "email_address"])}
    FROM (SELECT 'stopped' AS phase, id, city, last_name, email_address FROM person_profiles
          UNION ALL SELECT 'retried', profile_id, city, last_name, email_address
          FROM profile_changes WHERE op <> 'D')"""


def upsert_protected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a tokenized copy of the profiles, then merge the change log into it."""
    path = Workspace(spark).path("profiles")
    mirror = ProtectedMirror(
        spark,
        path,
        "id",
        ["city", "balance"],
        PROFILE_SENSITIVE,
        Tokenizer(EXAMPLE_SECRET),
    )
    mirror.load(load(spark, data_dir, "person_profiles"))
    mirror.merge(
        load(spark, data_dir, "profile_changes").withColumnRenamed("profile_id", "id")
    )
    return mirror.read()


UPSERT_PROTECTED_CHANGES_SQL = f"""
    SELECT profile_id AS id, city, balance, {sql.tokens()}, change_id AS last_change_id
    FROM ({sql.LATEST_CHANGES}) WHERE op <> 'D'
    UNION ALL
    SELECT id, city, balance, {sql.tokens()}, NULL
    FROM person_profiles WHERE id NOT IN (SELECT profile_id FROM profile_changes)"""


def protected_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a tokenized SCD Type 2 history with one row per profile and validity period."""
    changes = load(spark, data_dir, "profile_changes")
    history = build_protected_history(
        changes, "profile_id", ["city"], PROFILE_SENSITIVE, Tokenizer(EXAMPLE_SECRET)
    )
    return Workspace(spark).store("history", history)


PROTECTED_CHANGE_HISTORY_SQL = f"""
    WITH states AS (
        SELECT DISTINCT *,
               [city, first_name, last_name, gender, birthday::VARCHAR, email_address] AS tracked
        FROM profile_changes),
    turns AS (
        SELECT * FROM states
        WINDOW log AS (PARTITION BY profile_id ORDER BY changed_at, change_id)
        QUALIFY op = 'D' OR coalesce(lag(op) OVER log, 'D') = 'D'
                OR tracked IS DISTINCT FROM lag(tracked) OVER log)
    SELECT change_id, profile_id, changed_at AS valid_from, valid_to, city, {sql.tokens()}
    FROM (SELECT *, lead(changed_at) OVER (PARTITION BY profile_id ORDER BY changed_at, change_id)
                 AS valid_to FROM turns)
    WHERE op <> 'D'"""


def sample_test_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a tokenized 10% sample of profiles with all their logins; count logins per profile."""
    workspace = Workspace(spark)
    tokenizer = Tokenizer(EXAMPLE_SECRET)
    profiles, logins = sample_related(
        load(spark, data_dir, "person_profiles"),
        "id",
        load(spark, data_dir, "profile_logins"),
        "profile_id",
        _SAMPLE_FRACTION,
        _SAMPLE_SEED,
    )
    profiles = protect_rows(profiles, PROFILE_SENSITIVE, tokenizer)
    logins = tokenizer.protect_nested(
        logins, [*LOGIN_SENSITIVE, "device.serial_no", "relay_ips"]
    )
    stored_profiles, stored_logins = run_together(
        spark,
        [
            lambda: workspace.store("profiles", profiles),
            lambda: workspace.store("logins", logins),
        ],
    )
    login_counts = stored_logins.groupBy(F.col("profile_id").alias("id")).count()
    return stored_profiles.join(login_counts, "id", "left").select(
        "id",
        F.col("email_address").alias("email_token"),
        F.coalesce("count", F.lit(0)).alias("login_count"),
    )
