"""End-to-end pipeline, from the bucket's raw CSV files to the dashboard exports.

Each stage reads only persisted upstream output, so any stage can be rerun independently.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.export import export_views
from wardline.jobs.extract import extract
from wardline.jobs.load import load
from wardline.jobs.quality import run_quality_gate
from wardline.jobs.transform import transform
from wardline.layouts import DATA_SETS
from wardline.operators.frames import create_local_df
from wardline.plans.star import TABLE_KEYS
from wardline.sources.csv_files import UnreadableInputError
from wardline.sources.csv_records import count_records
from wardline.sources.files import Location
from wardline.sources.lines import TextObjects

log = logging.getLogger(__name__)

STAGES = ("extract", "transform", "quality", "load", "export")


@dataclass(frozen=True)
class RefreshResult:
    """A report with one row per stage: done (with its item count), failed or skipped."""

    report: DataFrame
    succeeded: bool


def refresh(
    spark: SparkSession, bucket: str, home: str, *, stages: Collection[str] = STAGES
) -> RefreshResult:
    """Run the stages in order, stopping at the first failure.

    Outputs are written to `raw/`, `processed/`, `warehouse/` and `exports/` under `home`.
    """
    runner = _RefreshRunner(spark, bucket, home)
    statuses = dict.fromkeys(STAGES, "skipped")
    item_counts = {}
    succeeded = True
    for stage in STAGES:
        if succeeded and stage in stages:
            try:
                item_counts[stage] = getattr(runner, stage)()
            except UnreadableInputError as error:
                log.error("%s", error)
            succeeded = item_counts.get(stage) is not None
            statuses[stage] = "done" if succeeded else "failed"
        log.info("stage %s %s", stage, statuses[stage])
    if statuses["extract"] == "done":
        item_counts["extract"] = runner.raw_records()
    report_rows = [
        (stage_no, stage, statuses[stage], item_counts.get(stage))
        for stage_no, stage in enumerate(STAGES, 1)
    ]
    report = create_local_df(
        spark,
        report_rows,
        "stage_no int, stage string, status string, item_count bigint",
    )
    return RefreshResult(report, succeeded)


class _RefreshRunner:
    """Implements one method per stage. Each returns its item count, or None on failure."""

    def __init__(self, spark: SparkSession, bucket: str, home: str):
        self._spark, self._bucket = spark, bucket
        self._raw = f"{home}/raw"
        self._processed = f"{home}/processed"
        self._warehouse = f"{home}/warehouse"
        self._exports = f"{home}/exports"
        self._parsed_records: int | None = None

    def raw_records(self) -> int:
        """Count the data records in the raw folder. Extract does not parse, so reuse the transform's count if available."""
        if self._parsed_records is not None:
            return self._parsed_records
        return count_records(
            TextObjects(
                Location(self._spark, self._raw), [layout.name for layout in DATA_SETS]
            ).lines
        )

    def extract(self) -> int | None:
        return (
            len(DATA_SETS)
            if extract(self._spark, self._bucket, self._raw).succeeded
            else None
        )

    def transform(self) -> int | None:
        result = transform(self._spark, self._raw, self._processed)
        self._parsed_records = sum(result.row_counts.values())
        return self._parsed_records if result.succeeded else None

    def quality(self) -> int | None:
        result = run_quality_gate(self._spark, self._raw, self._processed)
        return result.totals["PASS"] if result.succeeded else None

    def load(self) -> int | None:
        result = load(self._spark, self._processed, self._warehouse)
        return (
            sum(map(result.warehouse.snapshot.row_count, TABLE_KEYS))
            if result.succeeded
            else None
        )

    def export(self) -> int:
        return sum(
            csv.row_count
            for csv in export_views(
                self._spark, self._warehouse, self._exports
            ).values()
        )
