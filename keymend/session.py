"""Build a Spark session tuned for this library. All jobs also run on a user-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, which must be set before the session starts.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One repair overflows the default codegen cache of 100 classes, and its preview and checks reuse those classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # An application has only one session, and an isolated class loader makes executors request every generated class.
    "spark.sql.artifact.isolation.enabled": "false",
}
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An id map is far smaller than the table it repoints, so prefer a shuffled hash join to a sort-merge join.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "keymend",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Config precedence is ``settings``, then ``spark-submit``, then `DEFAULT_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
