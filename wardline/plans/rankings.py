"""State and facility rankings, computed without moving all rows to a single partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, desc

from wardline.catalog import query
from wardline.functions.figures import rounded_quotient
from wardline.functions.sql import literal, aliased_columns
from wardline.operators.lookup import lookup
from wardline.operators.ordered import add_row_numbers, add_running_total
from wardline.operators.picks import get_first_per_key, get_top_n_per_group
from wardline.operators.quantiles import describe
from wardline.operators.scratch import checkpoint
from wardline.plans.cleaning import cast_hospitals
from wardline.plans.reports import (
    RATIO_COLUMNS,
    WORST_FACILITIES_LIMIT,
    aggregate_facility_ratios,
    worst_first_order,
)
from wardline.plans.rules import is_penalized
from wardline.plans.star import Star, read_facts
from wardline.plans.tallies import MEASURE_CODE, PENALTY_RATE, aggregate_by_state
from wardline.sources.tables import RawTables


def rank_states(star: Star, min_results: int = 50) -> DataFrame:
    """Rank states by descending penalty rate. `is_thin` flags those with too few results to be reliable."""
    states = aggregate_by_state(star).selectExpr(
        "state", "reported_results", "penalized_results", PENALTY_RATE
    )
    ranked = add_row_numbers(
        states, [desc("penalty_rate"), asc_nulls_last("state")], "state_rank"
    )
    return ranked.selectExpr(
        "state_rank", *states.columns, f"reported_results < {min_results} AS is_thin"
    )


def rank_facilities(star: Star) -> DataFrame:
    """Rank each facility with a reported fact by its worst ratio, nationally and within its state."""
    facilities = (
        aggregate_facility_ratios(star.facts)
        .join(star.facilities, "facility_id")
        .select("facility_id", "state", "worst_measure_code", "worst_excess_ratio")
    )
    ranked = add_row_numbers(facilities, worst_first_order(), "national_rank")
    return add_running_total(ranked, ["state"], ["national_rank"], "1L", "state_rank")


def get_worst_per_state_and_measure(
    star: Star, limit: int = WORST_FACILITIES_LIMIT
) -> DataFrame:
    """Return the `limit` distinct facilities with the highest ratios for each state and measure."""
    stack_args = ", ".join(
        f"{literal(code)}, {column}" for code, column in RATIO_COLUMNS.items()
    )
    ratios = (
        aggregate_facility_ratios(star.facts)
        .join(star.facilities, "facility_id")
        .selectExpr(
            "state",
            "facility_id",
            "facility_name",
            f"stack({len(RATIO_COLUMNS)}, {stack_args}) AS (measure_code, excess_readmission_ratio)",
        )
        .filter("excess_readmission_ratio IS NOT NULL")
    )
    sort_order = [desc("excess_readmission_ratio"), "facility_id"]
    return get_top_n_per_group(
        ratios, ["state", "measure_code"], sort_order, limit, "group_rank"
    ).select(
        "state",
        "measure_code",
        "group_rank",
        "facility_id",
        "facility_name",
        "excess_readmission_ratio",
    )


def build_scorecard(star: Star) -> DataFrame:
    """Return each facility's six ratios, their mean, and the fraction of facilities with a lower mean."""
    ratio_columns = list(RATIO_COLUMNS.values())
    reported_count = " + ".join(
        f"int({column} IS NOT NULL)" for column in ratio_columns
    )
    penalized_count = " + ".join(
        f"IF({is_penalized(column)}, 1, 0)" for column in ratio_columns
    )
    ratio_sum = " + ".join(f"coalesce({column}, 0)" for column in ratio_columns)
    scorecards = checkpoint(
        aggregate_facility_ratios(star.facts).selectExpr(
            "facility_id",
            *ratio_columns,
            f"{reported_count} AS reported_measures",
            f"{penalized_count} AS penalized_measures",
            f"{rounded_quotient(ratio_sum, reported_count)} AS avg_excess_ratio",
        )
    )
    histogram = scorecards.groupBy("avg_excess_ratio").agg(
        *aliased_columns(tied="count(*)")
    )
    percentiles = add_running_total(
        histogram, [], ["avg_excess_ratio"], "tied", "at_most"
    ).selectExpr(
        "avg_excess_ratio",
        f"{rounded_quotient('at_most - tied', str(scorecards.count()))} AS national_percentile",
    )
    return (
        star.facilities.select("facility_id", "facility_name", "state")
        .join(
            lookup(scorecards, percentiles, ["avg_excess_ratio"]), "facility_id", "left"
        )
        .fillna(0, ["reported_measures", "penalized_measures"])
    )


def compare_to_peers(
    facts: DataFrame, hospitals: DataFrame, num_groups: int = 5
) -> DataFrame:
    """Compare each reported fact with the median ratio for its peer group and measure.

    Facilities with a valid dual-eligible share are bucketed by that share into equal-sized peer
    groups, as in the payment rule. `hospitals` must contain typed hospital rows.
    """
    reported = checkpoint(
        facts.filter("is_reported").selectExpr(
            "line_no", "facility_id", MEASURE_CODE, "excess_readmission_ratio"
        )
    )
    shares = (
        get_first_per_key(
            hospitals.select("facility_id", "line_no", "dual_eligible_share"),
            ["facility_id"],
            "line_no",
        )
        .filter("dual_eligible_share BETWEEN 0 AND 1")
        .join(reported.select("facility_id").distinct(), "facility_id")
    )
    ranked = add_row_numbers(
        shares.drop("line_no"), ["dual_eligible_share", "facility_id"], "place"
    )
    peer_group_expr = f"int({num_groups} * (place - 1) DIV {max(ranked.count(), 1)}) + 1 AS peer_group"
    peer_facts = lookup(
        reported,
        ranked.selectExpr("facility_id", peer_group_expr),
        ["facility_id"],
        "inner",
    )
    group_keys = ["peer_group", "measure_code"]
    medians = describe(
        peer_facts, group_keys, "excess_readmission_ratio", {"median": 0.5}
    ).selectExpr(*group_keys, "CAST(median AS DECIMAL(8,5)) AS peer_median")
    # Safe to broadcast: there is only one median per peer group and standard measure.
    return peer_facts.join(broadcast(medians), group_keys).selectExpr(
        *peer_facts.columns,
        "peer_median",
        "excess_readmission_ratio > peer_median AS above_peers",
        f"{is_penalized()} AS is_penalized",
    )


@query
def insight_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by penalty rate, flagging those with fewer than 50 results."""
    return rank_states(Star.read(spark, data_dir))


@query
def rank_all_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each facility by its worst ratio, nationally and within its state."""
    return rank_facilities(Star.read(spark, data_dir))


@query
def worst_per_state_and_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 facilities with the highest ratios for each state and condition."""
    return get_worst_per_state_and_measure(Star.read(spark, data_dir))


@query
def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital with its six ratios and national percentile."""
    return build_scorecard(Star.read(spark, data_dir))


@query
def peer_group_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each result with both its peer group's median and the fixed threshold of 1."""
    return compare_to_peers(
        read_facts(spark, data_dir),
        cast_hospitals(RawTables(spark, data_dir).hospitals),
    )
