"""Base aggregates (counts and sums) used to compute mean ratios and penalty rates.

The aggregates are additive, so facts are pre-aggregated to one row per facility before the
dimension join. This avoids join skew, even if one facility has a third of all facts.
"""

from pyspark.sql import DataFrame

from wardline.functions.figures import exact_sum, rounded_quotient
from wardline.functions.measures import condition_name, standard_code
from wardline.functions.sql import aliased_columns
from wardline.plans.rules import is_penalized
from wardline.plans.star import Star

BASE_AGGREGATES = {
    "results": "count(*)",
    "reported_results": "count(excess_readmission_ratio)",
    "penalized_results": f"count_if({is_penalized()})",
    "ratio_sum": exact_sum("excess_readmission_ratio"),
}

AVG_EXCESS_RATIO = (
    f"{rounded_quotient('ratio_sum', 'reported_results')} AS avg_excess_ratio"
)
PENALTY_RATE = (
    f"{rounded_quotient('penalized_results', 'reported_results')} AS penalty_rate"
)
MEASURE_CODE = f"{standard_code('measure_id')} AS measure_code"
CONDITION_NAME = f"{condition_name(standard_code('measure_id'))} AS condition_name"


def aggregate_facts(facts: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    """Group facts by `keys` and compute the base aggregates plus `extra_aggs`."""
    return facts.groupBy(*keys).agg(*aliased_columns(**BASE_AGGREGATES, **extra_aggs))


def sum_exprs(*columns: str) -> dict[str, str]:
    """Map each column name to an expression that sums it, defaulting to 0 when there are no values."""
    return {name: f"coalesce(sum({name}), 0)" for name in columns}


def aggregate_by_facility(star: Star, **extra_aggs: str) -> DataFrame:
    """Aggregate reported facts by facility and join the facility's attributes."""
    return aggregate_facts(
        star.facts.filter("is_reported"), "facility_id", **extra_aggs
    ).join(star.facilities, "facility_id")


def aggregate_by_state(star: Star, **extra_aggs: str) -> DataFrame:
    """Aggregate reported facts by facility state. `extra_aggs` must be additive (counts or sums)."""
    by_state = aggregate_by_facility(star, **extra_aggs).groupBy("state")
    return by_state.agg(
        *aliased_columns(
            facilities_with_results="count(*)",
            **sum_exprs(*BASE_AGGREGATES, *extra_aggs),
        )
    )
