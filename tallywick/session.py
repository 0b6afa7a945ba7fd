"""Build a SparkSession with the recommended configuration. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Streaming deduplication keeps every ID in state, which is too large for the default on-heap state store.
STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffles with many partitions report average block sizes, which would hide a skewed partition from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative and streaming jobs use more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression is slow in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallywick", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and memory are configured by the deployment or ``settings``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
