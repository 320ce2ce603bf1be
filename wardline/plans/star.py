"""The star schema: readmission facts with a facility and a measure dimension."""

import logging
import threading
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession

from wardline.catalog import query
from wardline.functions import cells
from wardline.functions.measures import condition_name, measure_code
from wardline.functions.sql import literal, aliased_columns, is_in
from wardline.layouts import RESULTS
from wardline.operators.cleaning import keep
from wardline.operators.constraints import ForeignKey, RowCheck, UniqueKey, any_null
from wardline.operators.frames import stack
from wardline.operators.picks import get_first_per_key
from wardline.operators.scratch import checkpoint
from wardline.plans.cleaning import get_loadable_results, cast_hospitals, cast_results
from wardline.plans.rules import FACT_KEY, IS_LOADABLE, RATING_OUT_OF_RANGE
from wardline.sources.reports import write_report
from wardline.sources.tables import RawTables

log = logging.getLogger(__name__)

DIM_FACILITY = "dim_facility"
DIM_MEASURE = "dim_measure"
FACT_READMISSION = "fact_readmission"
TABLE_KEYS = {
    DIM_FACILITY: ("facility_id",),
    DIM_MEASURE: ("measure_id",),
    FACT_READMISSION: FACT_KEY,
}

# The two values of `record_source`: a row from the hospital file, or one derived from the results.
SOURCE_HOSPITAL_FILE = "hospital_info"
SOURCE_RESULTS = "hrrp_fallback"

# Fact table columns, in schema order.
FACT_COLUMNS = (
    *FACT_KEY,
    "end_date",
    "number_of_discharges",
    "number_of_readmissions",
    "excess_readmission_ratio",
    "predicted_readmission_rate",
    "expected_readmission_rate",
    "footnote",
    "is_suppressed",
    "is_reported",
)

# Integrity constraints that the data must satisfy.
DATA_CONSTRAINTS = (
    UniqueKey("facility_pk", DIM_FACILITY, TABLE_KEYS[DIM_FACILITY]),
    RowCheck("facility_not_null", DIM_FACILITY, any_null("facility_name", "state")),
    RowCheck("rating_check", DIM_FACILITY, RATING_OUT_OF_RANGE),
    RowCheck(
        "measure_not_null", DIM_MEASURE, any_null("measure_code", "condition_name")
    ),
    UniqueKey("measure_code_unique", DIM_MEASURE, ["measure_code"], primary=False),
    UniqueKey("fact_pk", FACT_READMISSION, FACT_KEY),
    RowCheck("fact_not_null", FACT_READMISSION, any_null(*FACT_KEY, "end_date")),
    ForeignKey("fact_facility_fk", FACT_READMISSION, "facility_id", DIM_FACILITY),
    ForeignKey(
        "fact_measure_fk",
        FACT_READMISSION,
        "measure_id",
        DIM_MEASURE,
        "condition_name IS NOT NULL",
    ),
)

# Invariants that only a bug in building the tables could violate.
BUILD_CONSTRAINTS = (
    RowCheck(
        "record_source_check",
        DIM_FACILITY,
        f"{is_in('record_source', (SOURCE_HOSPITAL_FILE, SOURCE_RESULTS))} IS NOT TRUE",
    ),
    UniqueKey("measure_pk", DIM_MEASURE, TABLE_KEYS[DIM_MEASURE]),
    RowCheck(
        "flags_not_null", FACT_READMISSION, any_null("is_suppressed", "is_reported")
    ),
)

_MAX_CODES_IN_MESSAGE = 20


@dataclass(frozen=True)
class Star:
    """The fact table and its facility dimension. Each fact matches exactly one facility row.

    `is_stored` indicates that both are plain Parquet tables, so Spark knows their sizes.
    """

    facts: DataFrame
    facilities: DataFrame
    is_stored: bool = False

    @staticmethod
    def from_typed(results: DataFrame, hospitals: DataFrame) -> "Star":
        """Build the star schema from typed rows. The facts are the loadable results, including duplicates."""
        return Star(
            build_fact_table(keep(results, IS_LOADABLE)),
            build_facility_dimension(results, hospitals),
        )

    @staticmethod
    def read(spark: SparkSession, data_dir: str) -> "Star":
        """Build the star schema from the current results and hospital files in `data_dir`."""
        raw = RawTables(spark, data_dir)
        return Star.from_typed(cast_results(raw.results), cast_hospitals(raw.hospitals))

    def tables(self) -> dict[str, DataFrame]:
        """Return the three warehouse tables by name, dimensions first."""
        return {
            DIM_FACILITY: self.facilities,
            DIM_MEASURE: build_measure_dimension(self.facts),
            FACT_READMISSION: self.facts,
        }


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts in `data_dir` with their `line_no`, for analyses that need no facility details."""
    return get_loadable_results(RawTables(spark, data_dir).results)


def build_fact_table(results: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the twelve fact columns from typed results, cast to their warehouse types, plus `extra_exprs`."""
    column_types = {field.name: field.kind.value for field in RESULTS.fields}
    return results.selectExpr(
        *(
            f"CAST({name} AS {column_types.get(name, 'boolean')}) AS {name}"
            for name in FACT_COLUMNS
        ),
        *extra_exprs,
    )


def build_observed_facts(results: DataFrame, left_out: Observation) -> DataFrame:
    """Build facts from typed results. The first action records the unloadable count as `rows` in `left_out`."""
    flagged = build_fact_table(results, f"{IS_LOADABLE} AS is_loadable")
    return (
        flagged.observe(left_out, *aliased_columns(rows="count_if(NOT is_loadable)"))
        .filter("is_loadable")
        .drop("is_loadable")
    )


def to_facility_rows(hospitals: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project typed hospital rows to the facility dimension schema, plus `extra_exprs`."""
    return hospitals.selectExpr(
        "facility_id",
        "facility_name",
        "city",
        "state",
        "zip_code",
        "county",
        "hospital_type",
        "hospital_ownership",
        "emergency_services <=> 'Yes' AS emergency_services",
        "overall_rating",
        f"{literal(SOURCE_HOSPITAL_FILE)} AS record_source",
        *extra_exprs,
    )


def to_fallback_facility_rows(results: DataFrame, *extra_exprs: str) -> DataFrame:
    """Derive fallback facility rows from the facility id, name and state in typed results."""
    source_expr = f"{literal(SOURCE_RESULTS)} AS record_source"
    return results.selectExpr(
        "facility_id", "facility_name", "state", source_expr, *extra_exprs
    )


def build_facility_dimension(results: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Keep the first hospital row per facility id, falling back to the first result to avoid orphaned facts."""
    # Aggregating strings needs a sort, so hash-aggregate to one row per facility id, name and state first.
    variants = results.groupBy("facility_id", "facility_name", "state").agg(
        *aliased_columns(line_no="min(line_no)")
    )
    candidates = stack(
        [
            to_facility_rows(
                hospitals, "false AS is_fallback", "line_no AS hospital_line"
            ),
            to_fallback_facility_rows(
                variants, "true AS is_fallback", "line_no AS result_line"
            ),
        ]
    )
    sort_columns = ("is_fallback", "hospital_line", "result_line")
    valid_candidates = candidates.filter("facility_id IS NOT NULL")
    return get_first_per_key(
        valid_candidates, ["facility_id"], f"struct({', '.join(sort_columns)})"
    ).drop(*sort_columns)


def build_measure_dimension(results: DataFrame) -> DataFrame:
    """Build one row per distinct measure id. The condition name is null for unknown codes."""
    measure_ids = keep(
        results.select("measure_id").distinct(), f"NOT {cells.is_missing('measure_id')}"
    )
    with_codes = measure_ids.selectExpr(
        "measure_id", f"{measure_code('measure_id')} AS measure_code"
    )
    return with_codes.selectExpr(
        "*", f"{condition_name('measure_code')} AS condition_name"
    )


def report_unknown_codes(measures: DataFrame, report_folder: str | None) -> str | None:
    """Write a report of the unknown codes blocking a load and return an error message, or None if all are known."""
    unknown = keep(measures, "condition_name IS NULL").select("measure_code")
    if unknown.isEmpty():
        return None
    path, codes = write_report(unknown.distinct(), report_folder, "unknown-codes")
    preview = ", ".join(
        repr(code)
        for (code,) in codes.orderBy("measure_code").take(_MAX_CODES_IN_MESSAGE)
    )
    return (
        f"unknown measure codes: {preview} ({codes.count():,} in all, listed in {path})"
    )


@query
def dim_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facility dimension, with fallback rows for facilities found only in the results."""
    return Star.read(spark, data_dir).facilities


@query
def dim_measure(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Return each measure id in the results with its code and condition, and report unknown codes."""
    measures = checkpoint(build_measure_dimension(RawTables(spark, data_dir).results))
    if error_message := report_unknown_codes(measures, report_folder):
        log.warning("a load would be refused for %s", error_message)
    return measures


@query
def fact_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loadable results as facts, including duplicates. Logs the unloadable count after the first action."""
    left_out = Observation()
    facts = build_observed_facts(
        cast_results(RawTables(spark, data_dir).results), left_out
    )
    threading.Thread(
        target=_log_unloadable_count,
        args=[left_out],
        name="unloadable-results",
        daemon=True,
    ).start()
    return facts


def _log_unloadable_count(left_out: Observation) -> None:
    # `Observation.get` blocks until an action runs, and raises if the session stops first.
    with suppress(Py4JError):
        count = left_out.get["rows"]
        log.log(
            logging.WARNING if count else logging.INFO,
            "%d result rows are not loadable",
            count,
        )
