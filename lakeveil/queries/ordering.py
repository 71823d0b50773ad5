"""Row numbering, joins and range partitioning for large tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeveil.operators.halves import outer_join_on_id
from lakeveil.operators.ranges import plan_ranges
from lakeveil.operators.ranking import add_row_number, zip_by_rank
from lakeveil.queries.dataset import PROFILE_SENSITIVE, load


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all logins from 1, ordered by email (a heavily skewed key) and login ID."""
    logins = load(spark, data_dir, "profile_logins").select("login_id", "email_address")
    return add_row_number(logins, ["email_address", "login_id"])


NUMBER_ROWS_SQL = """
    SELECT row_number() OVER (ORDER BY email_address NULLS FIRST, login_id) AS row_no,
           login_id, email_address
    FROM profile_logins"""


def zip_halves_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join profiles ordered by ID to landed rows ordered by name and email, on row number."""
    sort_columns = ["first_name", "last_name", "email_address"]
    passthrough_df = load(spark, data_dir, "person_profiles").select(
        "id", "city", "balance"
    )
    return zip_by_rank(
        passthrough_df,
        load(spark, data_dir, "landed_profiles").select(*sort_columns),
        ["id"],
        sort_columns,
    )


ZIP_HALVES_BY_RANK_SQL = """
    SELECT *
    FROM (SELECT row_number() OVER (ORDER BY id) AS row_no, id, city, balance FROM person_profiles)
    FULL JOIN (
        SELECT row_number() OVER (
                   ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, email_address NULLS FIRST
               ) AS row_no, first_name, last_name, email_address
        FROM landed_profiles) USING (row_no)"""


def outer_join_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the source's passthrough columns to the target's protected columns on ID."""
    passthrough_df = load(spark, data_dir, "person_profiles").select(
        "id", "city", "postcode", "balance"
    )
    protected_df = load(spark, data_dir, "landed_profiles").select(
        "id", *PROFILE_SENSITIVE, "landed_at"
    )
    return outer_join_on_id(passthrough_df, protected_df, "id")


OUTER_JOIN_HALVES_SQL = """
    SELECT p.city, p.postcode, p.balance,
           l.first_name, l.last_name, l.gender, l.birthday, l.email_address, l.landed_at
    FROM person_profiles p FULL JOIN landed_profiles l ON p.id::VARCHAR = l.id"""


def plan_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the profile IDs into 16 ranges with similar row counts, for parallel reads."""
    return plan_ranges(load(spark, data_dir, "person_profiles"), "id", 16)
