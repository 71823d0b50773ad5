"""Copy jobs with response order validation and request rate limiting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.errors import ReorderedReplyError
from lakeveil.plans.copy import copy_rows
from lakeveil.queries import sql
from lakeveil.queries.dataset import (
    APPLICATION_ID,
    LOGIN_SENSITIVE,
    Workspace,
    load,
    load_repartitioned,
)
from lakeveil.service.client import ServiceClient
from lakeveil.service.order import OrderCheck
from lakeveil.service.protector import ServiceProtector
from lakeveil.service.standin import (
    REPLY_ORDERS,
    receipting_service,
    make_reordering_service,
)

_NAME_AND_EMAIL_COLUMNS = ["first_name", "last_name", "email_address"]


def detect_reordered_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same copy against services with four response orderings and union the results.

    A ``published`` copy returns its rows; a ``refused`` copy returns one row with null data columns.
    """
    workspace = Workspace(spark)
    profiles = load_repartitioned(spark, data_dir, "person_profiles").select(
        "id", *_NAME_AND_EMAIL_COLUMNS
    )

    def try_copy(order: str) -> DataFrame:
        client = ServiceClient(
            make_reordering_service(order),
            APPLICATION_ID,
            "profiles",
            order_check=OrderCheck(),
        )
        target = workspace.folder(order)
        try:
            copy_rows(
                profiles, _NAME_AND_EMAIL_COLUMNS, ServiceProtector(client), target
            )
            status, df = "published", target.read(spark)
        except ReorderedReplyError:
            status, df = "refused", spark.range(0, 1, numPartitions=1).drop("id")
        return df.select(
            F.lit(order).alias("service_name"), F.lit(status).alias("status"), "*"
        )

    results = map(try_copy, REPLY_ORDERS)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


DETECT_REORDERED_REPLIES_SQL = f"""
    SELECT 'faithful' AS service_name, 'published' AS status, id,
           {sql.service_protected_columns("profiles", _NAME_AND_EMAIL_COLUMNS)}
    FROM person_profiles
    UNION ALL BY NAME
    SELECT unnest(['reversed', 'rotated', 'shuffled']) AS service_name, 'refused' AS status
    WHERE EXISTS (FROM person_profiles)"""


def migrate_within_request_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the logins with a rate limit of 10 requests per second, plus one per 2,000 rows.

    Each row is stored with the reference and arrival time of the request it was sent in.
    """
    logins = load(spark, data_dir, "profile_logins").select(
        "login_id", *LOGIN_SENSITIVE
    )
    client = ServiceClient(
        receipting_service,
        APPLICATION_ID,
        "logins",
        max_records=500,
        requests_per_second=10 + logins.count() // 2000,
    )
    protector = ServiceProtector(client, receipts=["request_ref", "arrived_micros"])
    target = Workspace(spark).folder("logins")
    copy_rows(logins, LOGIN_SENSITIVE, protector, target)
    return target.read(spark).withColumn(
        "arrived_micros", F.col("arrived_micros").cast("long")
    )
