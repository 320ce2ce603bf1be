"""Spark session creation and configuration helpers for the CLI and tests."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh or a stream generates far more classes than Spark's default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to `spark-submit`."""
    builder = SparkSession.builder.appName("wardline")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(cores: int, memory: str = "4g") -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    return start_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
        }
    )


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session-wide setting. If contexts overlap, the first one entered restores it."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Return a size setting such as "128m" or "-1" in bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
