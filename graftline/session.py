"""Spark session factory with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # One patient can account for a third of all rows, so always apply skew join optimization.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the lookup table's partitions are this small, to avoid sorting the labs.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every column expression slows down the planning of wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs dozens of small queries, whose generated classes exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Query plans and job descriptions can expose patient data.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("graftline").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
