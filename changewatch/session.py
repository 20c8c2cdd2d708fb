"""Spark session configuration for the monitor's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    builder = SparkSession.builder.appName("changewatch").config(map=DEFAULT_SPARK_CONF)
    builder = builder.config(map=dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()
