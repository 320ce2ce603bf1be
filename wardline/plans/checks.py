"""Data quality checks that list or count issues in the feeds for reporting back to submitters."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wardline.catalog import query
from wardline.functions.figures import rounded_quotient
from wardline.functions.measures import (
    CODES_BY_STANDARD_ID,
    condition_name,
    measure_code,
)
from wardline.functions.sql import any_of, literal, aliased_columns
from wardline.functions.text import normalize_text, strip_id_padding
from wardline.operators.cleaning import nullify_missing, keep
from wardline.operators.constraints import count_violations
from wardline.operators.frames import stack
from wardline.operators.lookup import flag_members, lookup
from wardline.operators.scratch import checkpoint
from wardline.plans.cleaning import cast_hospitals, cast_results
from wardline.plans.history import read_history
from wardline.plans.rules import (
    FACT_KEY,
    IS_LOADABLE,
    VERSION_EXPR,
    violates_any,
    rate_out_of_range,
)
from wardline.plans.star import (
    DATA_CONSTRAINTS,
    DIM_FACILITY,
    DIM_MEASURE,
    FACT_COLUMNS,
    FACT_READMISSION,
    build_facility_dimension,
    build_measure_dimension,
)
from wardline.sources.tables import RawTables

# Maps each range check to its (value expression, violation predicate).
_RANGE_CHECKS = {
    "ratio": ("excess_readmission_ratio", violates_any("ratio")),
    "predicted": (
        "predicted_readmission_rate",
        rate_out_of_range("predicted_readmission_rate"),
    ),
    "expected": (
        "expected_readmission_rate",
        rate_out_of_range("expected_readmission_rate"),
    ),
    "discharges": ("number_of_discharges", violates_any("discharges")),
    "margin": (
        "bigint(number_of_discharges) - number_of_readmissions",
        violates_any("readmissions"),
    ),
}


def validate_deliveries(feed_df: DataFrame, hospitals_df: DataFrame) -> DataFrame:
    """Assign PASS, WARN or FAIL to each delivery in a typed feed. Orphan rows warn; all other violations fail."""
    failure_conditions = {
        "bad_rows": f"NOT {IS_LOADABLE}",
        "bucket_violations": violates_any("bucket"),
        "incomplete_rows": violates_any("incomplete"),
        "range_violations": violates_any("ratio", "rate", "discharges", "readmissions"),
    }
    flags = {**failure_conditions, "bad_windows": violates_any("window")}
    metrics_df = (
        feed_df.select(
            "delivery_id",
            "facility_id",
            "measure_id",
            "start_date",
            "end_date",
            *aliased_columns(**flags),
        )
        .groupBy("delivery_id")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                surplus_rows="count(*) - count(DISTINCT nvl(facility_id, ''), nvl(measure_id, ''))",
                one_window="min(start_date) = max(start_date) AND min(end_date) = max(end_date)",
                **{name: f"count_if({name})" for name in flags},
            )
        )
    )
    facility_counts_df = flag_members(
        feed_df.groupBy("delivery_id", "facility_id").count(),
        hospitals_df,
        "facility_id",
        "is_listed",
    )
    orphan_counts_df = facility_counts_df.groupBy("delivery_id").agg(
        *aliased_columns(orphan_rows="sum(IF(is_listed, 0, count))")
    )
    is_valid_window = "(bad_windows = 0 AND one_window)"
    has_failures = any_of(
        [
            f"NOT {is_valid_window}",
            *(f"{name} > 0" for name in (*failure_conditions, "surplus_rows")),
        ]
    )
    return metrics_df.join(orphan_counts_df, "delivery_id").selectExpr(
        "delivery_id",
        "row_count",
        "bad_rows",
        "bucket_violations",
        "surplus_rows",
        "incomplete_rows",
        "range_violations",
        "orphan_rows",
        f"{is_valid_window} AS window_ok",
        f"CASE WHEN {has_failures} THEN 'FAIL' WHEN orphan_rows > 0 THEN 'WARN' ELSE 'PASS' END AS status",
    )


def audit_constraints(results_df: DataFrame, hospitals_df: DataFrame) -> DataFrame:
    """Count the violations of each warehouse constraint if these typed rows were loaded as is."""
    tables = {
        DIM_FACILITY: hospitals_df,
        DIM_MEASURE: checkpoint(build_measure_dimension(results_df)),
        FACT_READMISSION: results_df,
    }
    return count_violations(tables, DATA_CONSTRAINTS)


def find_duplicate_keys(feed_df: DataFrame) -> DataFrame:
    """Find duplicate fact keys in a typed feed. `versions` is 1 when the duplicates have the same fact values."""
    # Three distinct counts in one aggregate would shuffle every row four times, at its full width.
    per_delivery_df = (
        feed_df.groupBy(*FACT_KEY, "delivery_id", "record_id", "issued_at")
        .count()
        .groupBy(*FACT_KEY, "delivery_id")
        .agg(
            *aliased_columns(
                stored_rows="sum(count)",
                records="count(*)",
                latest=f"max({VERSION_EXPR})",
            )
        )
    )
    versions_df = (
        feed_df.select(*FACT_COLUMNS)
        .distinct()
        .selectExpr(*FACT_KEY, "true AS is_version")
    )
    agg_exprs = aliased_columns(
        stored_rows="sum(stored_rows)",
        records="sum(records)",
        deliveries="count(delivery_id)",
        versions="count(is_version)",
        latest_record_id="max(latest).record_id",
    )
    return (
        stack([per_delivery_df, versions_df])
        .groupBy(*FACT_KEY)
        .agg(*agg_exprs)
        .filter("stored_rows > 1")
    )


def orphan_facilities(feed_df: DataFrame, hospitals_df: DataFrame) -> DataFrame:
    """Find feed facilities missing from the hospital file, suggesting a probable ID by ignoring padding."""
    hospital_ids_df = (
        hospitals_df.filter("facility_id IS NOT NULL").select("facility_id").distinct()
    )
    # `min_by` on strings needs a sort aggregate, so first hash-aggregate to one row per facility, name and state.
    variants_df = (
        feed_df.filter("facility_id IS NOT NULL")
        .groupBy("facility_id", "facility_name", "state")
        .agg(*aliased_columns(row_count="count(*)", record_id="min(record_id)"))
    )
    first_value_exprs = {
        name: f"min_by({name}, record_id)" for name in ("facility_name", "state")
    }
    facilities_df = variants_df.groupBy("facility_id").agg(
        *aliased_columns(row_count="sum(row_count)", **first_value_exprs)
    )
    # Avoid an anti join: Spark may push it below the aggregates, shuffling all rows of a facility stuck resubmitting to one task.
    flagged_df = facilities_df.join(
        hospital_ids_df.selectExpr("*", "true AS is_listed"), "facility_id", "left"
    )
    orphans_df = flagged_df.filter("is_listed IS NULL").drop("is_listed")
    unpadded_id = aliased_columns(bare_id=strip_id_padding("facility_id"))
    probable_ids_df = hospital_ids_df.groupBy(*unpadded_id).agg(
        *aliased_columns(probable_id="min(facility_id)")
    )
    joined_df = orphans_df.select("*", *unpadded_id).join(
        probable_ids_df, "bare_id", "left"
    )
    return joined_df.drop("bare_id")


def unknown_measures(feed_df: DataFrame) -> DataFrame:
    """Find non-standard measure IDs and classify each as missing, an alias of a known code, or unknown."""
    invalid_ids_df = (
        feed_df.filter(violates_any("measure"))
        .groupBy("measure_id")
        .agg(
            *aliased_columns(
                measure_code=measure_code("measure_id"),
                row_count="count(*)",
                first_record_id="min(record_id)",
            )
        )
    )
    problem_expr = f"""CASE
        WHEN measure_id IS NULL THEN 'missing'
        WHEN {condition_name("measure_code")} IS NULL THEN 'unknown'
        ELSE 'alias'
    END"""
    return invalid_ids_df.selectExpr(
        "measure_id",
        "measure_code",
        f"{problem_expr} AS problem",
        "row_count",
        "first_record_id",
    )


def value_ranges(results_df: DataFrame) -> DataFrame:
    """Return the value count, violation count, min and max for each measure and range check. Nulls pass."""
    check_exprs = {rule: f"""struct(
            count({value_expr}) AS checked,
            count_if({is_violation}) AS violations,
            double(min({value_expr})) AS min_value,
            double(max({value_expr})) AS max_value
        )""" for rule, (value_expr, is_violation) in _RANGE_CHECKS.items()}
    return (
        results_df.groupBy("measure_id")
        .agg(*aliased_columns(**check_exprs))
        .unpivot("measure_id", list(check_exprs), "rule_name", "outcome")
        .selectExpr(
            "measure_id",
            "rule_name",
            "outcome.*",
            "IF(outcome.violations = 0, 'PASS', 'FAIL') AS status",
        )
    )


def find_inconsistent_ratios(
    feed_df: DataFrame, tolerance: Decimal = Decimal("0.001")
) -> DataFrame:
    """Find records whose ratio is not within `tolerance` of predicted rate / expected rate. Values are not corrected."""
    implied_ratio = rounded_quotient(
        "predicted_readmission_rate", "expected_readmission_rate", precision=12
    )
    inconsistent_df = keep(
        feed_df.selectExpr("*", f"{implied_ratio} AS implied_ratio"),
        f"""is_reported AND NOT {violates_any("incomplete")}
            AND (implied_ratio IS NULL OR abs(implied_ratio - excess_readmission_ratio) > {tolerance:f})""",
    )
    output_cols = (
        "record_id",
        "facility_id",
        "measure_id",
        "excess_readmission_ratio",
        "implied_ratio",
    )
    return inconsistent_df.select(*output_cols).distinct()


def facility_conflicts(results_df: DataFrame, facilities_df: DataFrame) -> DataFrame:
    """Find facility names and states in typed results that differ from the facility dimension.

    A conflict is cosmetic if the values differ only in spaces or ASCII letter case.
    """
    reference_df = facilities_df.selectExpr(
        "facility_id", "facility_name AS known_name", "state AS known_state"
    )
    joined_df = lookup(
        results_df.select("facility_id", "facility_name", "state"),
        reference_df,
        ["facility_id"],
        "inner",
    )
    unpivoted_df = joined_df.selectExpr(
        "facility_id",
        """stack(2, 'facility_name', facility_name, known_name, 'state', state, known_state)
            AS (column_name, result_value, facility_value)""",
    )
    conflicts_df = unpivoted_df.filter(
        "result_value IS NOT NULL AND NOT result_value <=> facility_value"
    )
    return conflicts_df.groupBy(*unpivoted_df.columns).agg(
        *aliased_columns(
            row_count="count(*)",
            is_cosmetic=f"{normalize_text('result_value')} <=> {normalize_text('facility_value')}",
        )
    )


def measure_gaps(history_df: DataFrame) -> DataFrame:
    """Find the facilities and reporting windows that are missing at least one measure.

    Facilities are expected to submit all six measures, even if unreported. A gap therefore indicates
    a lost or unloadable row, which row-level checks on the remaining data cannot detect.
    """
    missing_code_exprs = (
        f"IF(bool_or(measure_id = {literal(measure_id)}), NULL, {literal(code)})"
        for measure_id, code in CODES_BY_STANDARD_ID.items()
    )
    agg_exprs = aliased_columns(
        measures="count(*)",
        missing_codes=f"concat_ws(',', {', '.join(missing_code_exprs)})",
    )
    return (
        history_df.groupBy("facility_id", "start_date")
        .agg(*agg_exprs)
        .filter("missing_codes <> ''")
    )


def find_unsuppressed_small_counts(
    results_df: DataFrame, min_count: int = 11
) -> DataFrame:
    """Check each measure for published counts between 1 and `min_count - 1`.

    Such counts could identify a patient and should be suppressed. Small readmission counts FAIL.
    Small discharge counts WARN, since they only reveal an upper bound on readmissions.
    """
    small_count_exprs = {
        f"small_{name}": f"count_if(number_of_{name} BETWEEN 1 AND {min_count - 1})"
        for name in ("readmissions", "discharges")
    }
    agg_exprs = aliased_columns(
        counted="count(number_of_readmissions)",
        suppressed="count_if(is_suppressed)",
        **small_count_exprs,
    )
    status_expr = "CASE WHEN small_readmissions > 0 THEN 'FAIL' WHEN small_discharges > 0 THEN 'WARN' ELSE 'PASS' END"
    return (
        results_df.groupBy("measure_id")
        .agg(*agg_exprs)
        .selectExpr("*", f"{status_expr} AS status")
    )


@query
def quality_gate_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery independently so that valid batches can load while failed ones are held back."""
    raw_tables = RawTables(spark, data_dir)
    return validate_deliveries(
        cast_results(raw_tables.result_feed), nullify_missing(raw_tables.hospitals)
    )


@query
def audit_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse constraint violations that loading the feeds as is would cause."""
    raw_tables = RawTables(spark, data_dir)
    return audit_constraints(
        cast_results(raw_tables.result_feed), cast_hospitals(raw_tables.hospital_feed)
    )


@query
def find_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fact keys in the feed, distinguishing resubmissions from conflicting values."""
    return find_duplicate_keys(cast_results(RawTables(spark, data_dir).result_feed))


@query
def find_orphan_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities that submit results but are missing from the hospital file."""
    raw_tables = RawTables(spark, data_dir)
    return orphan_facilities(
        nullify_missing(raw_tables.result_feed), nullify_missing(raw_tables.hospitals)
    )


@query
def find_unknown_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measure IDs in the feed that would block a load."""
    return unknown_measures(nullify_missing(RawTables(spark, data_dir).result_feed))


@query
def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run range checks per measure on the feed's unrounded values."""
    return value_ranges(
        cast_results(RawTables(spark, data_dir).result_feed, unrounded=True)
    )


@query
def check_ratio_against_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published ratios in the feed that are inconsistent with their predicted and expected rates."""
    return find_inconsistent_ratios(
        cast_results(RawTables(spark, data_dir).result_feed)
    )


@query
def find_facility_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility names and states that differ between the results and the facility dimension."""
    raw_tables = RawTables(spark, data_dir)
    results_df = nullify_missing(raw_tables.results)
    return facility_conflicts(
        results_df,
        build_facility_dimension(results_df, cast_hospitals(raw_tables.hospitals)),
    )


@query
def find_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities and reporting windows where a measure has no loadable row in either the file or the feed."""
    return measure_gaps(read_history(spark, data_dir))


@query
def check_small_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed for unsuppressed patient counts below 11, which should not be exported."""
    return find_unsuppressed_small_counts(
        cast_results(RawTables(spark, data_dir).result_feed)
    )
