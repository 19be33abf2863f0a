"""A Spark session configured the way the warehouse jobs expect.

Timestamps are zone-free (``timestamp_ntz``); the session zone is pinned to
UTC so any conversion is stable.  Adaptive execution re-plans joins from
runtime sizes (broadcasting only sides measured below the threshold, falling
back to sort-merge joins otherwise), coalesces small shuffle partitions and
splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, app_name: str = "wardhouse", extra: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`WAREHOUSE_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**WAREHOUSE_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
