"""Build a SparkSession with recommended settings. The jobs also run on any other session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile larger methods, and codegen for wide tables exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming and tuning run the same plans repeatedly, so cache their compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark remove a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "panelcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources are left to ``spark-submit``."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    conf = SparkConf().setAppName(app_name).setAll(list(merged_settings.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
