"""Spark session setup and tuning. The tuning affects only performance, not results."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SPARK_TUNING_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Shuffled rows are narrow but the window functions are expensive, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The jobs share most of their stages; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each Arrow batch has several off-heap copies, so the default size would exhaust executor memory overhead.
    _ARROW_BATCH_BYTES: str(4 * 2**20),
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def get_cluster_session(app_name: str = "tickerloom") -> SparkSession:
    """Get or create the session configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SPARK_TUNING_CONF)
        .getOrCreate()
    )


def get_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session. Requires at least 4 GB of memory."""
    local_conf = {
        "spark.driver.memory": memory,
        # Tune GC for batch throughput, and pre-size the heap to avoid full collections as it grows.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn1500m -XX:OldSize=2g -XX:MetaspaceSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        # By default, listing many folders launches one task per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tickerloom")
        .config(map=SPARK_TUNING_CONF | local_conf)
        .getOrCreate()
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the Arrow batch size from ``SPARK_TUNING_CONF`` to an externally created session, unless already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, SPARK_TUNING_CONF[_ARROW_BATCH_BYTES])


def create_small_files_session(spark: SparkSession) -> SparkSession:
    """Derive a session tuned for reading many small files.

    By default, Spark launches one task per listed path and one per 32 files read. For small files, task scheduling
    and reporting overhead exceeds the cost of reading the data.
    """
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }
    return derive_session(spark, overrides)


def derive_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster and catalog with config overrides, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave static configs on a running session, where they have no effect and cannot be set.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in overrides.items():
        session.conf.set(name, value)
    return session
