"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Each micro-batch reruns dozens of small plans; these two keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "dateline", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master and resources via ``spark-submit`` or ``extra_conf``.

    Results do not depend on these settings, so the library also works with an external session.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(extra_conf or {})}).getOrCreate()
