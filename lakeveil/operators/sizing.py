"""DataFrame size and cluster capacity estimates that are available before any job runs."""

import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Below this size, one task finishes sooner than a shuffle would.
_MIN_REPARTITION_BYTES = 512 << 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_slots(conf: Mapping[str, str]) -> int | None:
    """Return the maximum number of concurrent tasks ``conf`` allows, or None if unbounded."""
    master, cores = conf.get("spark.master", ""), 0
    if local_match := re.fullmatch(r"local(?:\[(\d+|\*).*\])?", master):
        cores = os.cpu_count() if local_match[1] == "*" else int(local_match[1] or 1)
    elif master.startswith("spark://"):
        cores = int(conf.get("spark.cores.max", 0))
    elif master.startswith(("yarn", "k8s://")):
        is_dynamic = conf.get("spark.dynamicAllocation.enabled", "").lower() == "true"
        executors_key = (
            "spark.dynamicAllocation.maxExecutors"
            if is_dynamic
            else "spark.executor.instances"
        )
        cores = int(conf.get(executors_key, 0)) * int(
            conf.get("spark.executor.cores", 1)
        )
    return cores // int(conf.get("spark.task.cpus", 1)) or None


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large if the source has no statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its partitions would use at most half of them.

    This happens with a single compressed file, row group or database connection, and is worthwhile
    before expensive per-row work. A small or well-partitioned scan is returned without a shuffle.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(scan_df) < _MIN_REPARTITION_BYTES
        or 2 * scan_df.rdd.getNumPartitions() > cores
    ):
        return scan_df
    return scan_df.repartition(cores)
