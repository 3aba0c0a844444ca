"""SparkSession builder and default configuration for the deskmart jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect query results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has the min/max statistics required for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "deskmart",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession on the cluster, or in local mode if ``local_cores`` is given."""
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.sql.shuffle.partitions": local_cores,
                # Parallel partition discovery launches a Spark job, which is only worthwhile on a cluster.
                "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
            }
        )
    else:
        # Use RocksDB so that streaming state, such as all seen question ids, is not limited by the JVM heap.
        provider = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        builder = builder.config(
            "spark.sql.streaming.stateStore.providerClass", provider
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
