"""Dashboard metrics derived from the reports, and related analyses."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardline.catalog import query
from wardline.functions.figures import (
    exact_sum,
    rounded_quotient,
    varies,
    wilson_interval,
)
from wardline.functions.measures import CODES_BY_STANDARD_ID
from wardline.functions.sql import aliased_columns, is_in
from wardline.operators.frames import create_local_df, stack
from wardline.operators.scratch import checkpoint
from wardline.plans.cleaning import get_loadable_results
from wardline.plans.reports import penalized_facilities, get_worst_facilities
from wardline.plans.rules import is_penalized
from wardline.plans.star import Star, build_fact_table, read_facts
from wardline.plans.tallies import (
    AVG_EXCESS_RATIO,
    CONDITION_NAME,
    MEASURE_CODE,
    PENALTY_RATE,
    BASE_AGGREGATES,
    sum_exprs,
    aggregate_facts,
    aggregate_by_facility,
    aggregate_by_state,
)
from wardline.sources.tables import RawTables

HOSPITAL_ATTRIBUTES = (
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "overall_rating",
)


def compute_national_totals(facts: DataFrame) -> DataFrame:
    """Return one row of national totals. The mean and rate are computed over all facts, not from per-condition metrics."""
    per_facility = aggregate_facts(
        facts, "facility_id", suppressed="count_if(is_suppressed)"
    )
    return per_facility.agg(
        *aliased_columns(
            facilities="count(*)", **sum_exprs(*BASE_AGGREGATES, "suppressed")
        )
    ).selectExpr(
        "results",
        "facilities",
        "reported_results AS reported",
        "suppressed",
        "results - reported_results AS not_reported",
        "penalized_results AS penalized",
        AVG_EXCESS_RATIO,
        PENALTY_RATE,
    )


def _filter_by_measures(
    results: DataFrame, measure_codes: Collection[str]
) -> DataFrame:
    measure_ids = (
        measure_id
        for measure_id, code in CODES_BY_STANDARD_ID.items()
        if code in measure_codes
    )
    return (
        results.filter(is_in("measure_id", measure_ids)) if measure_codes else results
    )


def filter_penalized_results(
    star: Star, measure_codes: Collection[str] = (), states: Collection[str] = ()
) -> DataFrame:
    """Return penalized results for the given measures and states. An empty collection disables that filter."""
    facts = _filter_by_measures(star.facts, measure_codes)
    facilities = star.facilities
    if states:
        facilities = facilities.filter(col("state").isin(*states))
    return penalized_facilities(Star(facts, facilities)).selectExpr(
        "facility_id",
        "facility_name",
        "city",
        "state",
        "measure_code",
        "condition_name",
        "excess_readmission_ratio",
        "number_of_readmissions",
        "is_suppressed",
    )


def count_worst_facilities_by_condition(facts: DataFrame) -> DataFrame:
    """Count the worst-performing facilities by their worst condition."""
    worst_facilities = get_worst_facilities(facts).selectExpr(
        "*", "count(*) OVER () AS listed"
    )
    return worst_facilities.groupBy("worst_condition").agg(
        *aliased_columns(
            facilities="count(*)",
            share=rounded_quotient("count(*)", "max(listed)"),
            highest_ratio="max(worst_excess_ratio)",
        )
    )


def compute_condition_spread(facts: DataFrame) -> DataFrame:
    """Compute the mean expected rate and the spread of ratios per condition, over reported facts."""
    agg_exprs = {
        "reported": "count(*)",
        "avg_expected_rate": rounded_quotient(
            exact_sum("expected_readmission_rate"), "count(expected_readmission_rate)"
        ),
        "min_ratio": "min(excess_readmission_ratio)",
        "max_ratio": "max(excess_readmission_ratio)",
        "stddev_ratio": f"stddev_samp(excess_readmission_ratio) * int({varies('excess_readmission_ratio')})",
    }
    per_measure = (
        facts.filter("is_reported")
        .groupBy("measure_id")
        .agg(*aliased_columns(**agg_exprs))
    )
    return per_measure.selectExpr(MEASURE_CODE, CONDITION_NAME, *agg_exprs)


def suppression_share(facts: DataFrame) -> DataFrame:
    """Compute each condition's suppressed share of reported facts, and its counted and unreported shares of all facts."""
    counts = aggregate_facts(
        facts,
        "measure_id",
        suppressed="count_if(is_suppressed)",
        counted="count(number_of_readmissions)",
    )
    return counts.selectExpr(
        MEASURE_CODE,
        CONDITION_NAME,
        "results",
        "reported_results AS reported",
        "suppressed",
        "counted",
        f"{rounded_quotient('suppressed', 'reported_results', precision=18)} AS suppression_share",
        f"{rounded_quotient('counted', 'results')} AS counted_share",
        f"{rounded_quotient('results - reported_results', 'results')} AS unreported_share",
    )


def compute_dashboard_totals(star: Star) -> DataFrame:
    """Compute dashboard metrics per state and measure, per state, per measure, and nationally.

    Facts are pre-aggregated to one row per facility and measure, plus a facility subtotal with a null measure.
    Counting those rows gives exact facility counts at every level without a distinct aggregate.
    """
    per_facility = star.facts.groupingSets(
        [["facility_id", "measure_id"], ["facility_id"]], "facility_id", "measure_id"
    ).agg(*aliased_columns(**BASE_AGGREGATES))
    with_state = per_facility.join(
        star.facilities.select("facility_id", "state"), "facility_id"
    )
    # Grouping sets return no rows for empty input, so add a seed row to guarantee the national total.
    national_seed = create_local_df(with_state.sparkSession, [(0,)], "results bigint")
    totals = (
        stack([with_state, national_seed])
        .groupingSets([["state", "measure_id"], ["measure_id"]], "state", "measure_id")
        .agg(
            *aliased_columns(
                all_states="grouping(state) = 1",
                facilities_with_results="count_if(reported_results > 0)",
                **sum_exprs(*BASE_AGGREGATES),
            )
        )
    )
    return totals.filter("all_states OR results > 0").selectExpr(
        """CASE
            WHEN all_states THEN IF(measure_id IS NULL, 'national', 'measure')
            ELSE IF(measure_id IS NULL, 'state', 'state_measure')
        END AS total_level""",
        "state",
        MEASURE_CODE,
        "results",
        "reported_results",
        "penalized_results",
        "facilities_with_results",
        AVG_EXCESS_RATIO,
        PENALTY_RATE,
    )


def compute_weighted_state_metrics(star: Star) -> DataFrame:
    """Compute discharge-weighted state metrics and the unweighted mean. Only positive discharge counts are used as weights."""
    weight_expr = "IF(number_of_discharges > 0, number_of_discharges, NULL)"
    per_state = aggregate_by_state(
        star,
        weighted_results=f"count({weight_expr})",
        total_discharges=f"sum({weight_expr})",
        penalized_discharges=f"sum(IF({is_penalized()}, {weight_expr}, NULL))",
        weighted_ratios=f"sum(excess_readmission_ratio * {weight_expr})",
    )
    return per_state.selectExpr(
        "state",
        "reported_results",
        AVG_EXCESS_RATIO,
        "weighted_results",
        "total_discharges",
        f"{rounded_quotient('weighted_ratios', 'total_discharges')} AS weighted_excess_ratio",
        f"{rounded_quotient('penalized_discharges', 'total_discharges')} AS weighted_penalty_rate",
    )


def summarize_by_attribute(
    star: Star, attributes: Collection[str] = HOSPITAL_ATTRIBUTES
) -> DataFrame:
    """Compute the mean ratio and penalty rate for each value of the given facility attributes, including null."""
    facilities = aggregate_by_facility(star).selectExpr(
        *BASE_AGGREGATES, *(f"string({attr}) AS {attr}" for attr in attributes)
    )
    per_value = (
        facilities.unpivot(
            list(BASE_AGGREGATES), list(attributes), "trait", "trait_value"
        )
        .groupBy("trait", "trait_value")
        .agg(*aliased_columns(facilities="count(*)", **sum_exprs(*BASE_AGGREGATES)))
    )
    return per_value.selectExpr(
        "trait",
        "trait_value",
        "facilities",
        "reported_results",
        "penalized_results",
        AVG_EXCESS_RATIO,
        PENALTY_RATE,
    )


def compute_rate_confidence_intervals(star: Star, z: float = 1.96) -> DataFrame:
    """Compute the Wilson interval for each state's penalty rate and compare it with the national rate."""
    per_state = checkpoint(
        aggregate_by_state(star).select(
            "state", "reported_results", "penalized_results"
        )
    )
    national_rate = per_state.selectExpr(
        "sum(penalized_results) / sum(reported_results)"
    ).scalar()
    lower_bound, upper_bound = wilson_interval(
        "penalized_results", "reported_results", z
    )
    intervals = per_state.select(
        "*",
        *aliased_columns(rate_low=lower_bound, rate_high=upper_bound),
        national_rate.alias("national"),
    )
    verdict_expr = "CASE WHEN rate_low > national THEN 'above' WHEN rate_high < national THEN 'below' ELSE 'unclear' END"
    return intervals.withColumn("verdict", expr(verdict_expr)).drop("national")


def excess_readmissions(star: Star) -> DataFrame:
    """Estimate the number of predicted readmissions above the expected number, per state.

    Each reported fact with discharges and both rates contributes its discharges times the rate
    difference. `excess_readmissions` sums the positive contributions; `net_readmissions` sums all of them.
    """
    rate_diff_expr = "(predicted_readmission_rate - expected_readmission_rate)"
    weighted_diff_expr = (
        f"IF(number_of_discharges > 0, number_of_discharges * {rate_diff_expr}, NULL)"
    )
    per_state = aggregate_by_state(
        star,
        sized_results=f"count({weighted_diff_expr})",
        total_discharges=f"sum(IF({weighted_diff_expr} IS NULL, NULL, number_of_discharges))",
        excess=f"sum(IF({rate_diff_expr} > 0, {weighted_diff_expr}, NULL))",
        net=f"sum({weighted_diff_expr})",
    )
    return per_state.selectExpr(
        "state",
        "sized_results",
        "total_discharges",
        f"{rounded_quotient('excess', '100', precision=18)} AS excess_readmissions",
        f"{rounded_quotient('net', '100', precision=18)} AS net_readmissions",
    )


@query
def insight_national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national totals, mean ratio and penalty rate."""
    return compute_national_totals(read_facts(spark, data_dir))


@query
def insight_facility_slice(
    spark: SparkSession,
    data_dir: str,
    measure_codes: Collection[str] = ("HF", "HIP-KNEE"),
    states: Collection[str] = ("BD", "ZW", "QV"),
) -> DataFrame:
    """Return the penalized results matching the dashboard's condition and state filters."""
    raw = RawTables(spark, data_dir)
    # Casting leaves measure ids unchanged, so the filter can be pushed down to the scan, before any parsing.
    facts = build_fact_table(
        get_loadable_results(_filter_by_measures(raw.results, measure_codes))
    )
    return filter_penalized_results(
        Star(facts, Star.read(spark, data_dir).facilities), measure_codes, states
    )


@query
def insight_worst_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the 25 worst-performing facilities by their worst condition."""
    return count_worst_facilities_by_condition(read_facts(spark, data_dir))


@query
def insight_condition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected rate and spread of ratios per condition. Low base rates produce more extreme ratios."""
    return compute_condition_spread(read_facts(spark, data_dir))


@query
def insight_suppression_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of readmission counts for each condition."""
    return suppression_share(read_facts(spark, data_dir))


@query
def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics for every combination of state and condition, with all subtotals."""
    return compute_dashboard_totals(Star.read(spark, data_dir))


@query
def volume_weighted_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state metrics weighted by hospital discharge volume."""
    return compute_weighted_state_metrics(Star.read(spark, data_dir))


@query
def penalty_by_hospital_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ratio and penalty rate by hospital type, ownership, emergency service and rating."""
    return summarize_by_attribute(Star.read(spark, data_dir))


@query
def state_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confidence intervals for state penalty rates, so small states are not mistaken for outliers."""
    return compute_rate_confidence_intervals(Star.read(spark, data_dir))


@query
def estimate_excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of excess readmissions per state."""
    return excess_readmissions(Star.read(spark, data_dir))
