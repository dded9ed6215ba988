"""Spark session configuration tuned for these jobs. None of the settings affect query results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and the rows of one hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep sketch aggregation by day and genre hash-based; the sort-based fallback would sort every listen.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Runs and micro-batches repeat the same query plans, so share and cache their generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `cores` local cores, or on the `spark-submit` master if `cores` is not set."""
    config = dict(DEFAULT_SPARK_CONF)
    if cores:
        config |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            # Listing thousands of local directories on the driver is faster than launching a partition discovery job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        }
    return (
        SparkSession.builder.appName("playtally")
        .config(map=config | dict(overrides or {}))
        .getOrCreate()
    )
