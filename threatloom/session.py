"""Build a SparkSession with default configuration tuned for these jobs.

Results do not depend on these settings, so the library also runs in a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Joins can be skewed because a single event may have a very large number of findings.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One load generates more classes than the default codegen cache holds, and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streams checkpoint DataFrames in every micro-batch; clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The watchlist keeps one state row per IP address, which may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to `spark-submit` is used."""
    conf = {**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    builder = SparkSession.builder.appName("threatloom").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()
