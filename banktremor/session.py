"""Spark session setup with defaults tuned for these jobs. The jobs also run in any other session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    conf = (
        SparkConf()
        .setAppName("banktremor")
        .setAll(list((SETTINGS | (settings or {})).items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
