"""Data quality gate: fifteen checks on the raw and processed data that determine whether the load can run."""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from wardline.functions.sql import literal, aliased_columns
from wardline.jobs.transform import ProcessedTables, read_processed
from wardline.layouts import HOSPITALS, RESULTS, TOO_FEW_TO_REPORT
from wardline.operators.frames import create_local_df, stack
from wardline.operators.parallel import run_in_parallel
from wardline.plans.rules import violates_any, rate_out_of_range
from wardline.sources.csv_files import CsvFiles

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "check_no int, label string, status string, violations bigint, detail string"
)

# The violation predicate for each range-checked column.
_RANGE_VIOLATION_EXPRS = {
    "excess_readmission_ratio": violates_any("ratio"),
    "predicted_readmission_rate": rate_out_of_range("predicted_readmission_rate"),
    "expected_readmission_rate": rate_out_of_range("expected_readmission_rate"),
    "number_of_discharges": violates_any("discharges"),
}


class CheckResult(NamedTuple):
    """The outcome of one check. `severity` is its status if there are violations."""

    label: str
    violations: int
    detail: str
    severity: str = "FAIL"

    @property
    def status(self) -> str:
        return self.severity if self.violations else "PASS"


@dataclass(frozen=True)
class QualityResult:
    """A report with one row per check, and check counts by status. A WARN never blocks a load."""

    report: DataFrame
    totals: Counter[str]

    @property
    def succeeded(self) -> bool:
        return not self.totals["FAIL"]


def run_quality_gate(
    spark: SparkSession, raw_folder: str, processed_folder: str
) -> QualityResult:
    """Validate the processed Parquet outputs and reconcile them with the raw CSV files."""
    results, hospitals = (
        CsvFiles(spark, raw_folder, layout) for layout in (RESULTS, HOSPITALS)
    )
    raw_count_fns = (
        partial(results.consume, _count_results),
        partial(hospitals.consume, _count_hospitals),
    )
    return _run_checks(read_processed(spark, processed_folder), *raw_count_fns)


def check_quality(
    raw_results: DataFrame, raw_hospitals: DataFrame, processed: ProcessedTables
) -> QualityResult:
    """Run all checks on the raw DataFrames and the processed tables derived from them."""
    return _run_checks(
        processed,
        partial(_count_results, raw_results),
        partial(_count_hospitals, raw_hospitals),
    )


def _run_checks(
    processed: ProcessedTables, *raw_count_fns: Callable[[], Row]
) -> QualityResult:
    """Aggregate each input into a single row of metrics, then evaluate the checks against those metrics."""
    spark = processed.results.sparkSession
    metric_rows = run_in_parallel(
        spark,
        *raw_count_fns,
        _compute_row_metrics(processed.results).first,
        _compute_key_metrics(processed).first,
    )
    checks = _evaluate_checks(
        Row(
            **{
                name: value
                for row in metric_rows
                for name, value in row.asDict().items()
            }
        )
    )
    totals = Counter(check.status for check in checks)
    summary = ", ".join(
        f"{totals[status]} {status}" for status in ("PASS", "FAIL", "WARN")
    )
    log.log(
        logging.ERROR if totals["FAIL"] else logging.INFO, "quality gate: %s", summary
    )
    report_rows = [
        (check_no, check.label, check.status, check.violations, check.detail)
        for check_no, check in enumerate(checks, 1)
    ]
    return QualityResult(create_local_df(spark, report_rows, _REPORT_SCHEMA), totals)


def _count_results(raw: DataFrame) -> Row:
    sentinel_count_expr = (
        f"count_if(number_of_readmissions = {literal(TOO_FEW_TO_REPORT)})"
    )
    return raw.select(
        *aliased_columns(raw_results="count(*)", raw_sentinels=sentinel_count_expr)
    ).first()


def _count_hospitals(raw: DataFrame) -> Row:
    return raw.select(*aliased_columns(raw_hospitals="count(*)")).first()


def _compute_row_metrics(results: DataFrame) -> DataFrame:
    range_exprs = {
        name: f"struct(count_if({violation}) AS violations, min({name}) AS lowest, max({name}) AS highest)"
        for name, violation in _RANGE_VIOLATION_EXPRS.items()
    }
    same_window = "min(start_date) = max(start_date) AND min(end_date) = max(end_date)"
    return results.select(
        *aliased_columns(
            counted="count(number_of_readmissions)",
            suppressed="count_if(is_suppressed)",
            unreported="count_if(NOT is_reported)",
            misfiled=f"count_if({violates_any('bucket')})",
            incomplete=f"count_if({violates_any('incomplete')})",
            excess_readmissions=f"count_if({violates_any('readmissions')})",
            with_both_counts="count(number_of_discharges, number_of_readmissions)",
            one_window=f"count_if({violates_any('window')}) = 0 AND {same_window}",
            first_day="string(min(start_date))",
            last_day="string(max(end_date))",
            **range_exprs,
        )
    )


def _compute_key_metrics(processed: ProcessedTables) -> DataFrame:
    """Compute key metrics for both tables in one aggregation by facility, treating null ids as equal."""
    per_measure = processed.results.groupBy("facility_id", "measure_id").agg(
        *aliased_columns(results="count(*)")
    )
    per_facility = (
        stack(
            [
                per_measure,
                processed.hospitals.selectExpr("facility_id", "true AS listed"),
            ]
        )
        .groupBy("facility_id")
        .agg(
            *aliased_columns(
                results="coalesce(sum(results), 0)",
                measures="count(results)",
                listings="count(listed)",
            )
        )
    )
    metric_exprs = {
        "result_rows": "results",
        "hospital_rows": "listings",
        "results_without_id": "IF(facility_id IS NULL, results, 0)",
        "hospitals_without_id": "IF(facility_id IS NULL, listings, 0)",
        "result_keys": "measures",
        "hospital_keys": "least(listings, 1)",
        "orphan_rows": "IF(listings = 0, results, 0)",
        "orphan_facilities": "int(listings = 0 AND facility_id IS NOT NULL)",
    }
    return per_facility.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )


def _evaluate_checks(metrics: Row) -> list[CheckResult]:
    return [
        _check_counts_match(
            "every raw result is processed", metrics.raw_results, metrics.result_rows
        ),
        _check_counts_match(
            "every raw hospital is processed",
            metrics.raw_hospitals,
            metrics.hospital_rows,
        ),
        _check_counts_match(
            "every hidden count is flagged as suppressed",
            metrics.raw_sentinels,
            metrics.suppressed,
        ),
        CheckResult(
            "a result is in exactly one bucket",
            metrics.misfiled,
            f"{metrics.counted:,} counted, {metrics.suppressed:,} suppressed, {metrics.unreported:,} unreported",
        ),
        CheckResult(
            "every row has a facility id",
            metrics.results_without_id + metrics.hospitals_without_id,
            f"{metrics.results_without_id:,} results and {metrics.hospitals_without_id:,} hospitals have none",
        ),
        _check_uniqueness(
            "a facility has one result per measure",
            metrics.result_rows,
            metrics.result_keys,
        ),
        _check_uniqueness(
            "a facility has one hospital row",
            metrics.hospital_rows,
            metrics.hospital_keys,
        ),
        CheckResult(
            "a ratio comes with its two rates",
            metrics.incomplete,
            f"{metrics.result_rows - metrics.unreported:,} ratios",
        ),
        CheckResult(
            "every result's facility is a listed hospital",
            metrics.orphan_rows,
            f"{metrics.orphan_rows:,} results of {metrics.orphan_facilities:,} unlisted facilities",
            severity="WARN",
        ),
        _check_range("the ratio is positive", metrics.excess_readmission_ratio),
        _check_range(
            "the predicted rate is a percentage", metrics.predicted_readmission_rate
        ),
        _check_range(
            "the expected rate is a percentage", metrics.expected_readmission_rate
        ),
        _check_range("discharges are not negative", metrics.number_of_discharges),
        CheckResult(
            "readmissions do not exceed discharges",
            metrics.excess_readmissions,
            f"{metrics.with_both_counts:,} compared",
        ),
        CheckResult(
            "all results share one valid window",
            0 if metrics.one_window else 1,
            f"{metrics.first_day or 'unknown'} to {metrics.last_day or 'unknown'}",
        ),
    ]


def _check_counts_match(label: str, raw: int, processed: int) -> CheckResult:
    return CheckResult(
        label, abs(raw - processed), f"{raw:,} raw, {processed:,} processed"
    )


def _check_uniqueness(label: str, row_count: int, key_count: int) -> CheckResult:
    return CheckResult(
        label, row_count - key_count, f"{row_count:,} rows, {key_count:,} keys"
    )


def _check_range(label: str, stats: Row) -> CheckResult:
    return CheckResult(
        label,
        stats.violations,
        "no values" if stats.lowest is None else f"{stats.lowest} to {stats.highest}",
    )
