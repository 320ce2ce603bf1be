"""Tests that each quality check and load constraint detects its target violation, using synthetic bad data."""

import pytest

from tests.samples import HOSPITALS_CSV, RESULTS_CSV, raw_hospitals, raw_results
from wardline.jobs.quality import check_quality
from wardline.jobs.transform import ProcessedTables
from wardline.operators.cleaning import nullify_missing
from wardline.plans.cleaning import to_processed_schema, cast_results

FIRST_RESULT, FIRST_HOSPITAL = (
    text.splitlines(keepends=True)[1] for text in (RESULTS_CSV, HOSPITALS_CSV)
)


def make_samples_with_replacement(spark, old: str = "", new: str = ""):
    """Return the raw sample tables with every occurrence of `old` replaced by `new`."""
    assert old in RESULTS_CSV + HOSPITALS_CSV
    return raw_results(spark, RESULTS_CSV.replace(old, new)), raw_hospitals(
        spark, HOSPITALS_CSV.replace(old, new)
    )


def process(results_df, hospitals_df) -> ProcessedTables:
    return ProcessedTables(
        to_processed_schema(cast_results(results_df, unrounded=True)),
        nullify_missing(hospitals_df),
    )


def get_failed_checks(outcome) -> dict[int, int]:
    return {
        row.check_no: row.violations
        for row in outcome.report.collect()
        if row.status == "FAIL"
    }


def test_sample_passes_with_orphan_facility_warning(spark):
    raw_tables = make_samples_with_replacement(spark)
    outcome = check_quality(*raw_tables, process(*raw_tables))
    details = {row.check_no: row.detail for row in outcome.report.collect()}
    assert outcome.succeeded and outcome.totals == {"PASS": 14, "WARN": 1}
    assert [details[check_no] for check_no in (4, 9, 10, 15)] == [
        "4 counted, 2 suppressed, 2 unreported",
        "2 results of 1 unlisted facilities",
        "0.9 to 1.1",
        "2021-07-01 to 2024-06-30",
    ]


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        ("1.00005", "N/A", {4: 1}),
        ("020003", "", {5: 2}),
        (FIRST_RESULT, FIRST_RESULT * 3, {6: 2}),
        (FIRST_HOSPITAL, FIRST_HOSPITAL * 2, {7: 1}),
        ("20.0000", "", {8: 1}),
        ("0.9000", "0", {10: 1}),
        ("0.9000,16.2000,18.0000", "0.00001,0,100", {}),
        ("22.0000", "100.00001", {11: 1}),
        ("20.0000", "-0.00001", {12: 1}),
        (",0,7,", ",-1,7,", {13: 1}),
        (",90,", ",401,", {14: 1}),
        (",90,", ",400,", {}),
        (",7/1/2021", ",7/2/2021", {15: 1}),
        (",6/30/2024", ",", {15: 1}),
        ("/2024", "/2020", {15: 1}),
    ],
    ids=lambda value: str(value)[:12],
)
def test_each_violation_fails_only_the_expected_check(spark, old, new, expected):
    raw_tables = make_samples_with_replacement(spark, old, new)
    outcome = check_quality(*raw_tables, process(*raw_tables))
    assert (get_failed_checks(outcome), outcome.succeeded) == (expected, not expected)


def test_rows_dropped_during_cleaning_fail_reconciliation(spark):
    raw_tables = make_samples_with_replacement(spark)
    results_df, hospitals_df = process(*raw_tables)
    incomplete_tables = ProcessedTables(
        results_df.filter("line_no <> 5"), hospitals_df.filter("line_no <> 4")
    )
    assert get_failed_checks(check_quality(*raw_tables, incomplete_tables)) == {
        1: 1,
        2: 1,
        3: 1,
    }
