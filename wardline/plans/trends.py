"""Trends across reporting windows.

The history is deduplicated to one row per facility, measure and start date, so the window
functions over it see at most one row per calendar day in each partition.
"""

from pyspark.sql import DataFrame, SparkSession

from wardline.catalog import query
from wardline.functions.figures import rounded_quotient
from wardline.functions.sql import aliased_columns
from wardline.plans.history import read_history
from wardline.plans.rules import is_penalized
from wardline.plans.star import dim_facility
from wardline.plans.tallies import (
    AVG_EXCESS_RATIO,
    MEASURE_CODE,
    PENALTY_RATE,
    aggregate_facts,
)


def prior_year_expr(value: str, *keys: str) -> str:
    """Build an expression for `value` in the row with the same keys starting exactly a year earlier, or null."""
    window_spec = f"(PARTITION BY {', '.join(keys)}, month(start_date), day(start_date) ORDER BY start_date)"
    return f"IF(year(lag(start_date) OVER {window_spec}) = year(start_date) - 1, lag({value}) OVER {window_spec}, NULL)"


def compute_state_trends(history: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute metrics per state and reporting window, with the year-over-year change in penalty rate.

    Facility ids with no match in `facilities` are grouped under a null state.
    """
    reported = history.filter("excess_readmission_ratio IS NOT NULL")
    with_state = reported.join(
        facilities.select("facility_id", "state"), "facility_id", "left"
    )
    state_metrics = aggregate_facts(with_state, "state", "start_date").selectExpr(
        "state",
        "start_date",
        "reported_results",
        "penalized_results",
        AVG_EXCESS_RATIO,
        PENALTY_RATE,
    )
    rate_change = f"penalty_rate - {prior_year_expr('penalty_rate', 'state')}"
    return state_metrics.selectExpr(
        "*", f"CAST({rate_change} AS DECIMAL(7,4)) AS rate_change"
    )


def compute_facility_trends(history: DataFrame) -> DataFrame:
    """Compute the ratio change and the longest and current penalty streaks per facility and measure.

    Unreported or missing reporting windows neither extend nor break a streak.
    """
    running_window = "(PARTITION BY facility_id, measure_id ORDER BY start_date ROWS UNBOUNDED PRECEDING)"
    with_streaks = (
        history.filter("excess_readmission_ratio IS NOT NULL")
        .selectExpr("*", f"row_number() OVER {running_window} AS place")
        .selectExpr(
            "*",
            f"place - max(IF({is_penalized()}, 0, place)) OVER {running_window} AS streak",
        )
    )
    first_ratio = "min_by(excess_readmission_ratio, place)"
    last_ratio = "max_by(excess_readmission_ratio, place)"
    agg_exprs = {
        "windows": "max(place)",
        "penalized_windows": "int(count_if(streak > 0))",
        "first_ratio": first_ratio,
        "last_ratio": last_ratio,
        "ratio_change": f"{last_ratio} - {first_ratio}",
        "longest_streak": "max(streak)",
        "current_streak": "max_by(streak, place)",
    }
    trends = with_streaks.groupBy("facility_id", "measure_id").agg(
        *aliased_columns(**agg_exprs)
    )
    return trends.selectExpr("facility_id", MEASURE_CODE, *agg_exprs)


def count_status_transitions(history: DataFrame) -> DataFrame:
    """Count year-over-year status transitions and compute each one's share of its `from_status`."""
    status_expr = f"""CASE
        WHEN excess_readmission_ratio IS NULL THEN 'unreported' WHEN {is_penalized()} THEN 'penalized' ELSE 'clear'
    END"""
    transitions = history.selectExpr(
        MEASURE_CODE,
        "start_date",
        f"{prior_year_expr(status_expr, 'facility_id', 'measure_id')} AS from_status",
        f"{status_expr} AS to_status",
    )
    counts = (
        transitions.filter("from_status IS NOT NULL")
        .groupBy(*transitions.columns)
        .agg(*aliased_columns(pairs="count(*)"))
    )
    totals = counts.selectExpr(
        "*",
        "sum(pairs) OVER (PARTITION BY measure_code, start_date, from_status) AS total",
    )
    return totals.selectExpr(
        *counts.columns, f"{rounded_quotient('pairs', 'total')} AS share"
    )


@query
def trend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's penalty rate and mean ratio per reporting window, with the year-over-year rate change."""
    return compute_state_trends(
        read_history(spark, data_dir), dim_facility(spark, data_dir)
    )


@query
def trend_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's penalty streaks and ratio change per condition."""
    return compute_facility_trends(read_history(spark, data_dir))


@query
def penalty_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between the penalized, clear and unreported statuses."""
    return count_status_transitions(read_history(spark, data_dir))
