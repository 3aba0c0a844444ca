"""Test the operators that mitigate data skew: salted joins, global row numbering, medians and connected components."""

import random
import statistics
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from deskmart.operators import components, skew
from deskmart.sources import scratch
from deskmart.sources.warehouse import EVENTS, apply_storage_layout


def get_max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew.skew_join(spark.range(1), spark.range(1), "id", "full")


def test_skewed_date_partition_is_split_across_write_tasks(spark, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    events_df = spark.range(90_000, numPartitions=16).selectExpr(
        "string(id) AS event_id",
        "timestamp_seconds(86400 * if(id % 3 = 0, 0, id % 100)) AS fecha_evento",
    )
    assert (
        get_max_partition_fraction(
            scratch.checkpoint(apply_storage_layout(EVENTS, events_df))
        )
        < 0.2
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
