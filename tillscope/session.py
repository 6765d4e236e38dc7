"""SparkSession setup for the CLI, scripts and tests."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    # Recording the call site of every column expression is most of the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each application runs one job, so generated classes do not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # A job compiles several hundred stages, which are reused across iterations and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# When launched directly from Python, the driver runs all tasks and needs more than the default 1 GB.
_DIRECT_LAUNCH_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "16",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving resource settings to spark-submit when it is used.

    The library itself works with any session; its results do not depend on these settings.
    """
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    resources = {} if is_spark_submit else _DIRECT_LAUNCH_CONFIG
    builder = SparkSession.builder.appName("tillscope")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_DEFAULT_CONFIG, **resources, **(config or {})}
    ).getOrCreate()
