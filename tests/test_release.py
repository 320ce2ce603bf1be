"""Tests the release load against a line-by-line reconciliation."""

from collections import Counter

import pytest

from tests.compare import collect_sorted_rows, select
from wardline.jobs.release import load_new_release
from wardline.layouts import HOSPITALS, RESULTS
from wardline.plans.landing import check_csv_layout, parse_dataset_rows
from wardline.plans.rules import FACT_KEY, RESULT_RULES, satisfies_all
from wardline.plans.triage import validate_hospitals, validate_results
from wardline.sources.tables import RawTables


@pytest.mark.parametrize("tables", ["small_dir", "hostile_dir", "empty_dir"])
def test_reconciliation_counts_each_line_once(spark, request, as_if_huge, tables):
    data_dir = request.getfixturevalue(tables)
    lines = RawTables(spark, data_dir).landing_lines
    results = validate_results(
        parse_dataset_rows(lines, RESULTS), satisfies_all(RESULT_RULES)
    ).accepted
    hospitals = validate_hospitals(parse_dataset_rows(lines, HOSPITALS)).accepted
    fact_keys = set(select(data_dir, f"SELECT {', '.join(FACT_KEY)} FROM facts"))
    hospital_keys = set()
    facility_ids = {
        facility_id
        for (facility_id,) in select(data_dir, "SELECT facility_id FROM facilities")
    }
    totals = Counter()
    for valid_df, key_columns, seen_keys in [
        (results, FACT_KEY, fact_keys),
        (hospitals, ["facility_id"], hospital_keys),
    ]:
        for record in (row.asDict() for row in sorted(valid_df.collect())):
            outcome = (
                "repeated"
                if tuple(map(record.get, key_columns)) in seen_keys
                else "loaded"
            )
            totals[record["object_key"], outcome] += 1
            totals[record["object_key"], f"{outcome} ratios"] += (
                record.get("excess_readmission_ratio") or 0
            )
            seen_keys.add(tuple(map(record.get, key_columns)))
            facility_ids.add(record["facility_id"])

    expected = []
    for file in sorted(check_csv_layout(spark, data_dir).collect()):
        duplicates, loaded, ratio_sum = (
            totals[file.object_key, metric]
            for metric in ("repeated", "loaded", "loaded ratios")
        )
        invalid = file.data_lines - file.broken_lines - duplicates - loaded
        skipped_counts = (file.empty_lines, file.broken_lines, invalid, duplicates)
        stored_count = len(
            fact_keys if file.object_key.startswith(RESULTS.prefix) else facility_ids
        )
        expected.append(
            (
                file.object_key,
                sum(skipped_counts) + loaded,
                *skipped_counts,
                loaded,
                ratio_sum,
                stored_count,
            )
        )
    assert collect_sorted_rows(load_new_release(spark, data_dir)) == expected
