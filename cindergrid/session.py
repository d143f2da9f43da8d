"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if it adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Chained jobs generate more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session artifacts, and isolation triggers remote class lookups on every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cindergrid", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The defaults do not affect job results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
