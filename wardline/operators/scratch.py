"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared directory configured in `spark.checkpoint.dir`.
"""

import functools
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from wardline.session import changed_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_dir_lock = threading.Lock()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return a DataFrame that reads the stored result."""
    _ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet and read it back, so the planner uses its actual size instead of an estimate.

    Iterative joins need this: `checkpoint` retains the size estimate, which compounds with each iteration.
    Upstream shuffle files are cleaned up immediately so that they do not accumulate across steps.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    with changed_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(_get_local_temp_dir().name)
        return sc.getCheckpointDir()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wardline-", ignore_cleanup_errors=True)
