"""SparkSession builder for the CLI and tests. Jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every Column costs more than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One report has more generated classes than the default cache holds, so reruns would recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("viewtally").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
