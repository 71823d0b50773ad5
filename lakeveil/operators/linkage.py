"""Record linkage on the tokens of protected tables, without access to plaintext."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import column
from lakeveil.operators.checkpoints import materialize
from lakeveil.operators.components import connected_components
from lakeveil.operators.skew import skew_join


def cluster_by_tokens(
    df: DataFrame, key: str, token_columns: Sequence[str]
) -> DataFrame:
    """Cluster rows that are transitively connected by equal tokens in the same column.

    Returns each row's bigint ``key``, ``cluster_id`` (the smallest key in its cluster) and
    ``cluster_size``. Rows sharing a token are linked to their smallest key rather than pairwise,
    so even a placeholder shared by millions of rows adds only one edge per row.
    """
    nodes_df = materialize(
        df.select(column(key).alias("node"), *map(column, token_columns))
    )
    links_df = (
        nodes_df.select(
            "node",
            F.posexplode(F.array(*map(column, token_columns))).alias("kind", "token"),
        )
        .filter(F.col("token").isNotNull())
        .select("node", F.struct("kind", "token").alias("link"))
    )
    link_stats_df = links_df.groupBy("link").agg(
        F.min("node").alias("parent"), F.count("*").alias("rows")
    )
    shared_links_df = link_stats_df.filter(F.col("rows") > 1).drop("rows")
    edges_df = skew_join(links_df, shared_links_df, "link").filter(
        F.col("node") != F.col("parent")
    )
    members_df = connected_components(edges_df.select("node", "parent"))

    sizes_df = members_df.groupBy("parent").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots_df = sizes_df.withColumn("node", F.col("parent"))
    clustered_df = skew_join(members_df, sizes_df, "parent").unionByName(roots_df)
    return (
        nodes_df.select("node")
        .join(clustered_df, "node", "left")
        .select(
            F.col("node").alias(key),
            F.coalesce("parent", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def count_logins_per_token(
    profiles_df: DataFrame, logins_df: DataFrame, token_col: str
) -> DataFrame:
    """Aggregate profile and login statistics for each token present in both tables.

    ``profiles_df`` has ``id``; ``logins_df`` has ``succeeded`` and ``logged_in_at``. They are
    unioned and aggregated by token, so a token repeated on both sides never causes join fan-out.
    """
    profile_tokens_df = profiles_df.select(column(token_col), "id")
    attempts_df = logins_df.select(
        column(token_col), "succeeded", "logged_in_at", F.lit(True).alias("attempt")
    )
    totals_df = (
        profile_tokens_df.unionByName(attempts_df, allowMissingColumns=True)
        .groupBy(column(token_col))
        .agg(
            # Nulls are excluded here because a filter would be pushed down and tokenize twice.
            F.count(F.when(column(token_col).isNotNull(), F.col("id"))).alias(
                "profile_count"
            ),
            F.min("id").alias("first_profile_id"),
            F.count("attempt").alias("login_count"),
            F.count_if(~F.col("succeeded")).alias("failed_count"),
            F.max("logged_in_at").alias("last_login_at"),
        )
    )
    return totals_df.filter((F.col("profile_count") > 0) & (F.col("login_count") > 0))
