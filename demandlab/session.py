"""SparkSession configuration for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Call-site capture adds about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "demandlab") -> SparkSession:
    """Get or create a session with ``SETTINGS``; spark-submit sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
