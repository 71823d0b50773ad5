"""Publish related tables in one run, protected consistently so that their join keys still match."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.errors import SettingsError
from lakeveil.functions.names import column
from lakeveil.operators.columns import ColumnList, resolve_columns
from lakeveil.operators.protect import Protector, protect_rows
from lakeveil.plans.parallel import run_together
from lakeveil.sinks.target import Target


class PublishSpec(NamedTuple):
    """The rows, sensitive columns and target of one table to publish."""

    rows: DataFrame
    sensitive: ColumnList
    target: Target


def publish_related(
    tables: Mapping[str, PublishSpec],
    protector: Protector,
    join_key: str,
    reference_table: str,
    manifest: Target,
) -> None:
    """Publish all tables, then a manifest of their ``join_key`` matches in ``reference_table``.

    Every column list and target is validated before the first write. The manifest is computed from
    the written files and written last, so its presence means that all tables were published.
    """
    if reference_table not in tables:
        raise SettingsError(f"{reference_table!r} isn't one of the tables.")
    spark = tables[reference_table].rows.sparkSession
    write_tasks = []
    for df, sensitive_cols, target in tables.values():
        resolved_cols = resolve_columns(df.columns, sensitive_cols)
        resolve_columns(resolved_cols, [join_key])
        protected_df = protect_rows(df, resolved_cols, protector)
        target.check(protected_df, resolved_cols)
        write_tasks.append(partial(target.append, protected_df, resolved_cols))
    run_together(spark, write_tasks)
    written_dfs = {name: spec.target.read(spark) for name, spec in tables.items()}
    manifest.append(build_link_manifest(written_dfs, join_key, reference_table))


def build_link_manifest(
    tables: Mapping[str, DataFrame], join_key: str, reference_table: str
) -> DataFrame:
    """Count each table's rows, null and distinct tokens, and rows matching ``reference_table``.

    All tables are unioned and counted in a single aggregation by token, which avoids joins.
    """
    tagged_dfs = [
        df.select(F.lit(name).alias("table"), column(join_key).alias("token"))
        for name, df in tables.items()
    ]
    count_cols = {name: f"rows_{index}" for index, name in enumerate(tables)}
    token_counts_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("token")
        .agg(
            *(
                F.count_if(F.col("table") == name).alias(count_col)
                for name, count_col in count_cols.items()
            )
        )
    )
    token = F.col("token")
    is_matched = token.isNotNull() & (F.col(count_cols[reference_table]) > 0)

    def build_summary(name: str, count_col: str) -> Column:
        table_token = F.when(F.col(count_col) > 0, token)
        return F.struct(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum(count_col), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(token.isNull(), F.col(count_col))), F.lit(0)).alias(
                "null_tokens"
            ),
            F.count(table_token).alias("distinct_tokens"),
            F.coalesce(F.sum(F.when(is_matched, F.col(count_col))), F.lit(0)).alias(
                "linked_rows"
            ),
            F.min(table_token).alias("min_token"),
        )

    summaries = F.array(
        *(build_summary(name, count_col) for name, count_col in count_cols.items())
    )
    return token_counts_df.agg(summaries.alias("summaries")).select(
        F.inline("summaries")
    )
