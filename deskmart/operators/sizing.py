"""Partitioning and broadcast decisions based on Spark's plan size statistics, without scanning any data."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for expensive work on ``df``: the shuffle partition count, or fewer for small inputs.

    Adaptive query execution coalesces partitions by size alone and could run such work in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(get_shuffle_partitions(df), max(cores, _estimated_bytes(df) >> 20))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size statistics put ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores before expensive per-row work. Larger inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _estimated_bytes(df) < cores * _get_sql_conf(df).filesMaxPartitionBytes()
    return (
        df.repartition(cores) if is_small and 2 * len(df.inputFiles()) <= cores else df
    )


def prefilter_by_changed_keys(
    df: DataFrame, changes: DataFrame, join_key: str
) -> DataFrame:
    """Filter ``df`` to the join keys in the materialized ``changes``, if those keys are small enough to broadcast.

    This avoids shuffling a large table for an aggregation or outer join that affects only a few keys.
    """
    changed_keys = changes.select(join_key)
    return (
        df.join(changed_keys, join_key, "left_semi")
        if fits_broadcast(changed_keys)
        else df
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
