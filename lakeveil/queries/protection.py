"""Column protection via the service, tokenization, two kinds of encryption and masking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.operators.protect import (
    DigitEncryptor,
    Encryptor,
    Tokenizer,
    preview,
    protect_rows,
)
from lakeveil.operators.redaction import redact_own_values
from lakeveil.plans.applications import publish_per_application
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
from lakeveil.service.dictionary import AnswerMemory, DistinctValueProtector

_COLUMNS = ["id", "city", "balance", *PROFILE_SENSITIVE]


def protect_via_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each profile's sensitive values with the protected values from the service."""
    profiles = load_repartitioned(spark, data_dir, "person_profiles").select(*_COLUMNS)
    return protect_rows(profiles, PROFILE_SENSITIVE, make_stub_protector("profiles"))


PROTECT_VIA_SERVICE_SQL = (
    f"SELECT id, city, balance, {sql.service_protected_columns()} FROM person_profiles"
)


def preview_protected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the protected output for the 20 profiles with the lowest IDs, without writing."""
    profiles = load(spark, data_dir, "person_profiles").select(*_COLUMNS)
    return preview(profiles, PROFILE_SENSITIVE, make_stub_protector("profiles"), "id")


PREVIEW_PROTECTED_ROWS_SQL = f"{PROTECT_VIA_SERVICE_SQL} ORDER BY id LIMIT 20"


def protect_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protect the logins via the service, sending each distinct value only once."""
    logins = load(spark, data_dir, "profile_logins").select(
        "login_id", "profile_id", *LOGIN_SENSITIVE
    )
    return protect_rows(
        logins, LOGIN_SENSITIVE, DistinctValueProtector(make_stub_protector("logins"))
    )


PROTECT_DISTINCT_VALUES_SQL = f"""
    SELECT login_id, profile_id, {sql.service_protected_columns("logins", LOGIN_SENSITIVE)} FROM profile_logins"""


def protect_with_remembered_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the profile emails to warm the cache, then protect logins, sending only cache misses."""
    workspace = Workspace(spark)
    cache = AnswerMemory(workspace.path("restricted/answers"), EXAMPLE_SECRET)
    protector = DistinctValueProtector(make_stub_protector("profiles"), cache)
    profiles = load(spark, data_dir, "person_profiles").select("id", "email_address")
    workspace.folder("profiles").append(
        protect_rows(profiles, "email_address", protector)
    )
    logins = load(spark, data_dir, "profile_logins").select("login_id", "email_address")
    return protect_rows(logins, "email_address", protector)


PROTECT_WITH_REMEMBERED_ANSWERS_SQL = f"""
    SELECT login_id, {sql.service_protected_columns("profiles", ["email_address"])} FROM profile_logins"""


def tokenize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sensitive profile values with one-way tokens that still support grouping and joins."""
    profiles = load(spark, data_dir, "person_profiles").select(*_COLUMNS)
    return protect_rows(profiles, PROFILE_SENSITIVE, Tokenizer(EXAMPLE_SECRET))


TOKENIZE_COLUMNS_SQL = f"SELECT id, city, balance, {sql.tokens()} FROM person_profiles"


def tokenize_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one copy per configured application, with tokens that are unlinkable across copies."""
    applications_df = load(spark, data_dir, "copy_settings").select(
        F.trim("application_id").alias("name")
    )
    application_ids = [
        row.name
        for row in applications_df.filter(F.col("name") != "").distinct().collect()
    ]
    sensitive_columns = ["last_name", "email_address"]
    profiles = load(spark, data_dir, "person_profiles").select("id", *sensitive_columns)
    path = Workspace(spark).path("profiles")
    return publish_per_application(
        profiles, sensitive_columns, EXAMPLE_SECRET, application_ids, "profiles", path
    )


TOKENIZE_PER_APPLICATION_SQL = f"""
    SELECT application_id, id,
           {sql.token("application_id || ':profiles:last_name:' || last_name")} AS last_name,
           {sql.token("application_id || ':profiles:email_address:' || email_address")}
               AS email_address
    FROM person_profiles,
         (SELECT DISTINCT trim(application_id, ' ') AS application_id FROM copy_settings)
    WHERE application_id <> ''"""


def protect_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each login's IP address, device serial number and relay IPs."""
    logins = load(spark, data_dir, "profile_logins").select(
        "login_id", "ip_address", "device", "relay_ips"
    )
    return Tokenizer(EXAMPLE_SECRET).protect_nested(
        logins, "ip_address,device.serial_no,relay_ips"
    )


PROTECT_NESTED_FIELDS_SQL = f"""
    SELECT login_id, {sql.tokens(["ip_address"])},
           CASE WHEN device IS NOT NULL
                THEN {{model: device.model, serial_no: {sql.token("device.serial_no")}}}
           END AS device,
           [{sql.token("relay")} FOR relay IN relay_ips] AS relay_ips
    FROM profile_logins"""


def encrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profiles encrypted, then add the decrypted email to show the round trip."""
    encryptor = Encryptor(EXAMPLE_SECRET)
    profiles = load_repartitioned(spark, data_dir, "person_profiles").select(
        "id", "city", *PROFILE_SENSITIVE
    )
    encrypted_df = Workspace(spark).store(
        "profiles", encryptor.protect(profiles, PROFILE_SENSITIVE)
    )
    round_trip_df = encrypted_df.withColumn("restored_email", F.col("email_address"))
    return encryptor.reveal(round_trip_df, ["restored_email"])


def encrypt_keeping_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply format-preserving encryption to each phone number's digits, then decrypt it again."""
    encryptor = DigitEncryptor(EXAMPLE_SECRET)
    phones = load_repartitioned(spark, data_dir, "person_profiles").select(
        "id", "phone"
    )
    encrypted_df = encryptor.protect(phones, ["phone"]).withColumnRenamed(
        "phone", "protected_phone"
    )
    round_trip_df = encrypted_df.withColumn("restored_phone", F.col("protected_phone"))
    return encryptor.reveal(round_trip_df, ["restored_phone"])


def redact_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each profile's own name, birthday and email address in its notes."""
    pii_columns = ["first_name", "last_name", "birthday", "email_address"]
    profiles = load(spark, data_dir, "person_profiles")
    return redact_own_values(profiles, "notes", pii_columns).select("id", "notes")
