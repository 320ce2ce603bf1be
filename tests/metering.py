"""Measure the resource usage of a block of code from Spark task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    jobs: int = 0
    bytes_read: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Collect metrics for the Spark jobs run in the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    usage = ResourceUsage()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield usage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in sc.statusTracker().getJobIdsForGroup(job_group_id)
    ]
    usage.jobs = len(jobs)
    # Ignore stages missing from the status store: Spark evicts skipped stages first, and those did no work.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(sc._jsc.sc().statusStore().lastStageAttempt, retained_stage_ids):
        usage.bytes_read += stage.inputBytes()
        usage.rows_read += stage.inputRecords()
        usage.rows_shuffled += stage.shuffleWriteRecords()
        usage.rows_written += stage.outputRecords()
