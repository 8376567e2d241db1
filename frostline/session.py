"""A Spark session tuned for this library. Any other session works too."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Extracts are small files: pack many of them into one task.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # A daily run generates several hundred classes; cache them for the next run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column dominates the planning time of short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "frostline", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended configuration, overridden by ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def defaults(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the entries of ``conf`` that are not already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, conf[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
