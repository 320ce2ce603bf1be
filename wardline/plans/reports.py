"""The four report views that the dashboard reads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from wardline.catalog import query
from wardline.functions.measures import CODES_BY_STANDARD_ID, condition_name
from wardline.functions.sql import literal
from wardline.operators.lookup import lookup
from wardline.operators.picks import SortOrder, get_top_n
from wardline.plans.rules import is_penalized
from wardline.plans.star import Star, read_facts
from wardline.plans.tallies import (
    AVG_EXCESS_RATIO,
    CONDITION_NAME,
    MEASURE_CODE,
    PENALTY_RATE,
    aggregate_facts,
    aggregate_by_state,
)

WORST_FACILITIES_LIMIT = 25

# Maps each measure code to the column holding a facility's highest ratio for that measure.
RATIO_COLUMNS = {
    code: f"ratio_{code.lower().replace('-', '_')}"
    for code in CODES_BY_STANDARD_ID.values()
}

_FACILITY_DETAIL_COLUMNS = (
    "facility_id",
    "facility_name",
    "city",
    "state",
    "hospital_type",
)


def aggregate_facility_ratios(facts: DataFrame) -> DataFrame:
    """Aggregate reported facts by facility into the base aggregates and the highest ratio per measure.

    `worst_excess_ratio` is the maximum across measures, and `worst_measure_code` identifies its
    measure. Ties are broken by the lowest measure id.
    """
    sorted_measures = sorted(CODES_BY_STANDARD_ID.items())
    max_ratio_exprs = {
        RATIO_COLUMNS[
            code
        ]: f"max(IF(measure_id = {literal(measure_id)}, excess_readmission_ratio, NULL))"
        for measure_id, code in sorted_measures
    }
    when_clauses = " ".join(
        f"WHEN {RATIO_COLUMNS[code]} THEN {literal(code)}"
        for _, code in sorted_measures
    )
    ratios = aggregate_facts(
        facts.filter("is_reported"),
        "facility_id",
        worst_excess_ratio="max(excess_readmission_ratio)",
        **max_ratio_exprs,
    )
    return ratios.selectExpr(
        "*", f"CASE worst_excess_ratio {when_clauses} END AS worst_measure_code"
    )


def worst_first_order() -> SortOrder:
    """Return the sort order for the national ranking: worst ratio descending, then facility id."""
    return [desc("worst_excess_ratio"), "facility_id"]


def get_worst_facilities(
    facts: DataFrame, length: int = WORST_FACILITIES_LIMIT
) -> DataFrame:
    """Return the worst `length` rows of `aggregate_facility_ratios`, with `national_rank` and `worst_condition`."""
    top_n = get_top_n(
        aggregate_facility_ratios(facts), worst_first_order(), length, "national_rank"
    )
    return top_n.selectExpr(
        "*", f"{condition_name('worst_measure_code')} AS worst_condition"
    )


def penalized_facilities(star: Star) -> DataFrame:
    """Return facts with a ratio above 1, enriched with facility and condition details."""
    details = star.facilities.selectExpr(*_FACILITY_DETAIL_COLUMNS, "record_source")
    # Spark knows a stored dimension's size and handles join skew itself, so defining the view triggers no job.
    join = DataFrame.join if star.is_stored else lookup
    return join(
        star.facts.filter(is_penalized()), details, ["facility_id"], "inner"
    ).selectExpr(
        *details.columns,
        MEASURE_CODE,
        CONDITION_NAME,
        "excess_readmission_ratio",
        "predicted_readmission_rate",
        "expected_readmission_rate",
        "number_of_discharges",
        "number_of_readmissions",
        "is_suppressed",
    )


def state_summary(star: Star) -> DataFrame:
    """Return counts, mean ratio and penalty rate of reported facts by facility state."""
    return aggregate_by_state(star).selectExpr(
        "state",
        "facilities_with_results",
        "reported_results",
        "penalized_results",
        AVG_EXCESS_RATIO,
        PENALTY_RATE,
    )


def worst_facilities(star: Star, length: int = WORST_FACILITIES_LIMIT) -> DataFrame:
    """Return the facilities with the highest ratios, each listed once with its worst condition."""
    # Only the top `length` rows are broadcast.
    joined = star.facilities.join(
        broadcast(get_worst_facilities(star.facts, length)), "facility_id"
    )
    ranked = joined.selectExpr(
        "bigint(national_rank) AS national_rank",
        *_FACILITY_DETAIL_COLUMNS,
        "worst_condition",
        "worst_excess_ratio",
        AVG_EXCESS_RATIO,
        "reported_results AS reported_measures",
        "penalized_results AS penalized_measures",
    )
    return ranked.orderBy("national_rank").limit(length)


def summarize_measures(facts: DataFrame) -> DataFrame:
    """Summarize coverage, suppression, mean ratio and penalty rate per condition, over all facts."""
    return aggregate_facts(
        facts, "measure_id", suppressed="count_if(is_suppressed)"
    ).selectExpr(
        MEASURE_CODE,
        CONDITION_NAME,
        "results AS facilities",
        "reported_results AS reported",
        "suppressed",
        "results - reported_results AS not_reported",
        AVG_EXCESS_RATIO,
        "penalized_results AS penalized",
        PENALTY_RATE,
    )


# Warehouse views, keyed by the names that the dashboard queries.
VIEWS: dict[str, Callable[[Star], DataFrame]] = {
    "vw_national_measure_summary": lambda star: summarize_measures(star.facts),
    "vw_penalized_facilities": penalized_facilities,
    "vw_state_summary": state_summary,
    "vw_worst_25_facilities": worst_facilities,
}


@query
def report_penalized_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results with more readmissions than expected, with facility and condition details."""
    return penalized_facilities(Star.read(spark, data_dir))


@query
def report_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility and result counts, mean ratio and penalty rate per state."""
    return state_summary(Star.read(spark, data_dir))


@query
def report_worst_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 facilities with the highest ratios nationally."""
    return worst_facilities(Star.read(spark, data_dir))


@query
def report_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reported, suppressed and penalized results per condition."""
    return summarize_measures(read_facts(spark, data_dir))
