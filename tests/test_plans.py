"""Tests that physical plans keep the properties needed to scale to large data."""

import re

import pytest

from tests.compare import collect_sorted_rows
from tests.metering import metered
from wardline.plans import checks, cleaning, insights, profiles, rankings, reports
from wardline.plans.star import Star, dim_facility, fact_readmission

MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_has_no_shuffle_or_python_udf(spark, small_dir, plan):
    assert not re.search(
        "Exchange|Python", plan(cleaning.clean_results(spark, small_dir))
    )


def test_facts_parse_each_cell_once_and_stay_under_jit_limit(spark, small_dir, plan):
    facts = Star.read(spark, small_dir).facts
    assert plan(facts, "formatted").count("RLIKE(") == 8
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(facts, "codegen"))))
        < MAX_JIT_METHOD_BYTES
    )


def test_unused_columns_are_pruned(spark, small_dir, plan):
    windows_plan = plan(
        profiles.profile_reporting_windows(spark, small_dir), "formatted"
    )
    assert (
        "ReadSchema: struct<facility_id:string,start_date:string,end_date:string>"
        in windows_plan
    )
    summary_plan = plan(reports.report_state_summary(spark, small_dir), "formatted")
    assert (
        "ReadSchema: struct<line_no:bigint,facility_id:string,state:string>"
        in summary_plan
    )
    assert "remarks" not in summary_plan


def test_worst_facilities_applies_limit_before_window(spark, small_dir, plan):
    plan_text = plan(reports.get_worst_facilities(Star.read(spark, small_dir).facts))
    assert plan_text.index("Window") < plan_text.index("TakeOrderedAndProject(limit=25")


def test_partial_window_group_limit_runs_before_shuffle(spark, small_dir, plan):
    plan_text = plan(rankings.worst_per_state_and_condition(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 25, Partial", plan_text)


def test_dimension_over_threshold_is_not_broadcast(spark, small_dir, plan, as_if_huge):
    assert "Broadcast" not in plan(
        reports.report_penalized_facilities(spark, small_dir)
    )


def test_facility_slice_pushes_down_measure_filter(spark, small_dir, plan):
    plan_text = plan(insights.insight_facility_slice(spark, small_dir), "formatted")
    assert re.search(r"PushedFilters: .*In\(measure_id", plan_text)


def test_dim_facility_hash_aggregates_results_before_sorting(spark, small_dir, plan):
    results_subplan = plan(dim_facility(spark, small_dir)).rpartition("HashAggregate")[
        2
    ]
    assert (
        "facility_name:string,facility_id:string,state:string>" in results_subplan
        and "Sort" not in results_subplan
    )


def test_skewed_key_is_aggregated_before_hospital_join(spark, configure):
    # Simulate a hospital table that the planner estimates as small but is too large to broadcast at runtime.
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
    feed = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS record_id",
        "IF(id % 10 = 9, '02', '1') AS facility_id",
        "IF(id = 0, NULL, string(id % 2)) AS facility_name",
        "IF(id < 5, 'NY', 'AL') AS state",
    )
    hospitals = spark.range(1, 4).selectExpr("concat('0', id) AS facility_id")
    with metered(spark) as usage:
        assert collect_sorted_rows(checks.orphan_facilities(feed, hospitals)) == [
            ("1", 18_000, None, "NY", "01")
        ]
    assert usage.rows_shuffled < 100
