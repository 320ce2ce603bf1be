"""Statistics across conditions. Spark reduces the rows to a few sums per measure."""

import math
from itertools import combinations, combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from wardline.catalog import query
from wardline.functions.figures import varies
from wardline.functions.measures import CODES_BY_STANDARD_ID
from wardline.functions.sql import any_of, literal, aliased_columns
from wardline.operators.frames import create_local_df
from wardline.operators.scratch import checkpoint
from wardline.plans.history import read_history
from wardline.plans.reports import RATIO_COLUMNS, aggregate_facility_ratios
from wardline.plans.star import read_facts

# Scale the ratio (four decimal places) to an integer for exact arithmetic.
_SCALED_RATIO_EXPR = "bigint(excess_readmission_ratio * 10000)"


def compute_measure_correlations(facts: DataFrame) -> DataFrame:
    """Compute Pearson's r for each of the 15 measure pairs, over the facilities that report both."""
    pairs = [
        f"{literal(code_a)}, {literal(code_b)}, {column_a}, {column_b}"
        for (code_a, column_a), (code_b, column_b) in combinations(
            sorted(RATIO_COLUMNS.items()), 2
        )
    ]
    correlation = f"IF({varies('a')} AND {varies('b')}, covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b)), NULL)"
    return (
        aggregate_facility_ratios(facts)
        .selectExpr(*(f"double({name}) AS {name}" for name in RATIO_COLUMNS.values()))
        .selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (code_a, code_b, a, b)"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("code_a", "code_b")
        .agg(*aliased_columns(facilities="count(*)", correlation=correlation))
    )


def find_ratio_outliers(history: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Find outlier ratios per measure by sigma clipping until convergence.

    A measure's inliers always form an interval of ratios, so each iteration needs only one
    aggregation over a ratio histogram. The rows themselves are labelled once, at the end.
    """
    reported = checkpoint(history.filter("excess_readmission_ratio IS NOT NULL"))
    histogram = checkpoint(
        reported.groupBy("measure_id", *aliased_columns(ticks=_SCALED_RATIO_EXPR)).agg(
            *aliased_columns(rows="count(*)")
        )
    )
    remaining, outlier_ranges = histogram, []
    for iteration in count(1):
        unconverged_filters = []
        for stats in _compute_moments(remaining):
            low, high = _compute_inlier_bounds(stats, num_stddevs)
            if stats.lowest < low:
                outlier_ranges.append(
                    (stats.measure_id, stats.lowest, low - 1, iteration, "low")
                )
            if stats.highest > high:
                outlier_ranges.append(
                    (stats.measure_id, high + 1, stats.highest, iteration, "high")
                )
            if stats.lowest < low or stats.highest > high:
                inlier_filter = f"ticks BETWEEN {max(low, stats.lowest)} AND {min(high, stats.highest)}"
                unconverged_filters.append(
                    f"measure_id = {literal(stats.measure_id)} AND {inlier_filter}"
                )
        if not unconverged_filters:
            break
        remaining = histogram.filter(any_of(unconverged_filters))
    # Safe to broadcast: there are at most two ranges per measure and iteration.
    ranges_df = create_local_df(
        history.sparkSession,
        outlier_ranges,
        "measure_id string, low bigint, high bigint, removed_in_round int, side string",
    )
    outliers = reported.join(broadcast(ranges_df), "measure_id").filter(
        f"{_SCALED_RATIO_EXPR} BETWEEN low AND high"
    )
    return outliers.select(*history.columns, "removed_in_round", "side")


def _compute_moments(histogram: DataFrame) -> list[Row]:
    weight = "CAST(rows AS DECIMAL(20,0))"
    moments = aliased_columns(
        size="sum(rows)",
        total=f"sum({weight} * int(ticks))",
        squares=f"sum({weight} * CAST(ticks * ticks AS DECIMAL(14,0)))",
        lowest="min(ticks)",
        highest="max(ticks)",
    )
    return histogram.groupBy("measure_id").agg(*moments).collect()


def _compute_inlier_bounds(stats: Row, num_stddevs: int) -> tuple[int, int]:
    """Return the exact inclusive range of integers within `num_stddevs` sample standard deviations of the mean."""
    n = stats.size
    total = int(stats.total)
    sum_squares = int(stats.squares)
    if n < 2:
        return stats.lowest, stats.highest
    scaled_margin = math.isqrt(
        num_stddevs**2 * n * (n * sum_squares - total**2) // (n - 1)
    )
    return -((scaled_margin - total) // n), (total + scaled_margin) // n


def compute_mix_adjusted_rates(facts: DataFrame) -> DataFrame:
    """Compute each facility's mean predicted rate, both unadjusted and adjusted for measure mix.

    Fits a two-way fixed effects model (facility plus measure) by least squares. Eliminating the
    facility effects leaves six equations in the six measure effects, so a single pass replaces
    alternating between facility and measure means until convergence.
    """
    measure_filters = [
        f"measure_id = {literal(measure_id)}" for measure_id in CODES_BY_STANDARD_ID
    ]
    facilities = checkpoint(
        facts.filter("predicted_readmission_rate IS NOT NULL")
        .selectExpr(
            "facility_id", "measure_id", "double(predicted_readmission_rate) AS rate"
        )
        .groupBy("facility_id")
        .agg(
            *aliased_columns(
                results="count(*)",
                plain_rate="avg(rate)",
                counts=f"array({', '.join(f'double(count_if({predicate}))' for predicate in measure_filters)})",
                sums=f"array({', '.join(f'sum(IF({predicate}, rate, 0))' for predicate in measure_filters)})",
            )
        )
    )
    effects = _fit_measure_effects(facilities, len(measure_filters))
    mix_effect = " + ".join(
        f"counts[{i}] * {effect!r}D" for i, effect in enumerate(effects)
    )
    adjusted_rate = f"plain_rate - ({mix_effect}) / results AS adjusted_rate"
    return facilities.selectExpr("facility_id", "results", "plain_rate", adjusted_rate)


def _fit_measure_effects(facilities: DataFrame, num_measures: int) -> list[float]:
    pairs = list(combinations_with_replacement(range(num_measures), 2))
    overlap_exprs = (f"sum(counts[{i}] * counts[{j}] / results)" for i, j in pairs)
    residual_exprs = (
        f"sum(sums[{i}] - counts[{i}] * plain_rate)" for i in range(num_measures)
    )
    sums = [
        value or 0.0
        for value in facilities.selectExpr(*overlap_exprs, *residual_exprs).first()
    ]

    overlap = np.zeros((num_measures, num_measures))
    for (i, j), value in zip(pairs, sums, strict=False):
        overlap[i, j] = overlap[j, i] = value
    sample_sizes = overlap.sum(axis=1)
    # Effects are identified only up to a constant within each connected component of measures (linked by facilities).
    # Constrain their size-weighted mean to zero, which matches the iterative solution started from zero.
    connected = np.linalg.matrix_power(
        (overlap > 0) | np.eye(num_measures, dtype=bool), num_measures
    )
    weights = np.maximum(sample_sizes, 1)
    centring = connected * np.outer(weights, weights) / (connected @ weights)
    return np.linalg.solve(
        np.diag(sample_sizes) - overlap + centring, sums[len(pairs) :]
    ).tolist()


@query
def condition_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between hospitals' ratios for each pair of conditions."""
    return compute_measure_correlations(read_facts(spark, data_dir))


@query
def clip_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier ratios that pass the range checks, clipping iteratively so extreme values do not mask others."""
    return find_ratio_outliers(read_history(spark, data_dir))


@query
def adjust_for_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust predicted rates so that hospitals reporting different conditions are comparable."""
    return compute_mix_adjusted_rates(read_facts(spark, data_dir))
