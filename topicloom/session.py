"""Spark session setup for command-line jobs.

The library also works with an externally created session; no result depends on these settings.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each training iteration broadcasts all weights and collects a gradient of the same size.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "2047m",
    "spark.task.maxDirectResultSize": "64m",
    "spark.driver.maxResultSize": "0",
    # Spark ML saves a model by sending all its weights to one task.
    "spark.rpc.message.maxSize": "1024",
    # Text is plain ASCII by the time it is lowercased, and ICU takes seconds to start in a JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from spark-submit or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def heap_bytes(spark: SparkSession) -> int:
    """Return the driver JVM's maximum heap size in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
