"""Queries that handle data subject access and erasure requests against protected tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.operators.protect import with_email_token
from lakeveil.plans import erasure
from lakeveil.plans.access import SubjectStore
from lakeveil.plans.parallel import run_together
from lakeveil.queries import sql
from lakeveil.queries.dataset import (
    EXAMPLE_SECRET,
    PROFILE_SENSITIVE,
    Workspace,
    load,
    load_repartitioned,
)
from lakeveil.sinks.batches import BatchFolder
from lakeveil.sinks.versioned import VersionedTable


def _tickets(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return load(spark, data_dir, "subject_requests").filter(F.col("kind") == kind)


def answer_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the profiles encrypted, then return the matching rows for each access ticket.

    Unmatched tickets are written to a separate directory.
    """
    workspace = Workspace(spark)
    subject_store = SubjectStore(
        EXAMPLE_SECRET, "id", "email_address", PROFILE_SENSITIVE
    )
    profiles = load_repartitioned(spark, data_dir, "person_profiles").select(
        "id", "city", *PROFILE_SENSITIVE
    )
    encrypted_df = workspace.store("profiles", subject_store.protect(profiles))
    tickets = _tickets(spark, data_dir, "access")
    workspace.folder("unanswered_tickets").append(
        subject_store.unanswered(encrypted_df, tickets)
    )
    return subject_store.answer(encrypted_df, tickets).withColumn(
        "birthday", F.col("birthday").cast("date")
    )


ANSWER_ACCESS_REQUESTS_SQL = f"""
    SELECT ticket_id, id, city, first_name, last_name, gender, birthday, p.email_address
    FROM subject_requests t JOIN person_profiles p
      ON {sql.normalize_email("t.email_address")} = {sql.normalize_email("p.email_address")}
    WHERE kind = 'access'"""


def erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tokenized profiles and logins, apply erasure requests and return remaining logins."""

    def select_with_token(df: DataFrame, *columns: str) -> DataFrame:
        tokenized = with_email_token(df, "email_address", EXAMPLE_SECRET, "email_token")
        return tokenized.select(*columns, "email_token")

    workspace = Workspace(spark)
    profiles = VersionedTable(spark, workspace.path("profiles"))
    logins = VersionedTable(spark, workspace.path("logins"))
    profiles_df = select_with_token(load(spark, data_dir, "person_profiles"), "id")
    logins_df = select_with_token(
        load(spark, data_dir, "profile_logins"), "login_id", "profile_id"
    )
    run_together(
        spark, [lambda: profiles.append(profiles_df), lambda: logins.append(logins_df)]
    )
    tickets = select_with_token(_tickets(spark, data_dir, "erase"), "ticket_id")
    receipts = BatchFolder(spark, workspace.path("receipts"), "erasure_no")
    erasure.erase_subjects(profiles, logins, tickets, receipts, erasure_no=1)
    return logins.read()


ERASE_SUBJECTS_SQL = f"""
    WITH asked AS (
        SELECT {sql.normalize_email()} AS address FROM subject_requests WHERE kind = 'erase')
    SELECT login_id, profile_id, {sql.token("address")} AS email_token
    FROM (SELECT *, {sql.normalize_email()} AS address FROM profile_logins)
    ANTI JOIN asked USING (address)
    ANTI JOIN (SELECT id FROM person_profiles
               WHERE {sql.normalize_email()} IN (SELECT address FROM asked)) ON profile_id = id"""
