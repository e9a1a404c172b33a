"""SparkSession factories with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build has more distinct stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster configuration come from spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def create_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session({**local_settings, **(overrides or {})})
