"""Build a Spark session with the recommended settings for these jobs.

The library works in any session and preserves the settings of a caller-provided one.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split partitions skewed by employer or domain.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike legacy INT96, this type has column statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and repeated loads rerun the same query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("covertide").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
