"""Approximate profiling for feeds too large to profile exactly. Only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.catalog import query
from wardline.functions import cells
from wardline.functions.figures import utc_day
from wardline.functions.sql import aliased_columns
from wardline.layouts import RESULTS
from wardline.operators.frames import create_local_df, stack
from wardline.operators.profiling import find_frequent_values
from wardline.plans.cleaning import get_loadable_results
from wardline.plans.tallies import MEASURE_CODE
from wardline.sources.tables import RawTables

_SKETCHED_COLUMNS = (
    "number_of_discharges",
    "number_of_readmissions",
    "excess_readmission_ratio",
)


def estimate_measure_percentiles(
    results: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate count and ratio percentiles per measure, with a relative rank error of up to about 1 / `accuracy`."""
    fractions = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    sketch_exprs = {
        name: f"struct(count({name}) AS size, percentile_approx(double({name}), {fractions}, {accuracy}) AS marks)"
        for name in _SKETCHED_COLUMNS
    }
    sketches = (
        results.groupBy("measure_id")
        .agg(*aliased_columns(**sketch_exprs))
        .unpivot("measure_id", list(_SKETCHED_COLUMNS), "column_name", "sketch")
        .filter("sketch.size > 0")
    )
    return sketches.selectExpr(
        "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (mark, pct)"
    ).selectExpr(
        MEASURE_CODE,
        "column_name",
        "pct",
        "sketch.size AS value_count",
        "sketch.marks[mark] AS approx_value",
    )


def estimate_distinct_facilities(
    feed: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct facility counts per UTC day of receipt, per month and overall, to within about 1%.

    Monthly and overall counts merge the daily HyperLogLog sketches to avoid rescanning the feed.
    """
    daily_sketches = (
        feed.filter(f"NOT {cells.is_missing('facility_id')}")
        .groupBy(*aliased_columns(day=utc_day("received_at")))
        .agg(
            *aliased_columns(
                row_count="count(*)",
                sketch=f"hll_sketch_agg(facility_id, {log2_registers})",
            )
        )
    )
    period_sketches = daily_sketches.selectExpr(
        "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL) AS (period_type, period_start)",
        "row_count",
        "sketch",
    )
    default_total = create_local_df(
        feed.sparkSession, [("all", 0)], "period_type string, row_count bigint"
    )
    estimate_expr = "coalesce(hll_sketch_estimate(hll_union_agg(sketch, true)), 0)"
    return (
        stack([period_sketches, default_total])
        .groupBy("period_type", "period_start")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)", approx_facilities=estimate_expr
            )
        )
    )


@query
def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the feed's loadable counts and ratios, per measure."""
    return estimate_measure_percentiles(
        get_loadable_results(RawTables(spark, data_dir).result_feed)
    )


@query
def approx_distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct facilities in the feed per day, per month and overall."""
    return estimate_distinct_facilities(RawTables(spark, data_dir).result_feed)


@query
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a feed column, such as sentinels and repeatedly resent ids."""
    return find_frequent_values(RawTables(spark, data_dir).result_feed, RESULTS.columns)
