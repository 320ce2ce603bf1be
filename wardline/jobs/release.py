"""Incrementally load a new release's CSV files into an existing warehouse, reconciling every input line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardline.catalog import query
from wardline.functions.sql import aliased_columns
from wardline.jobs.warehouse import FACT_PARTITION, write_star
from wardline.layouts import DATA_SETS, HOSPITALS, RESULTS
from wardline.operators.frames import stack
from wardline.operators.lookup import lookup
from wardline.operators.parallel import run_in_parallel
from wardline.operators.picks import get_first_per_key
from wardline.operators.scratch import new_scratch_path, written
from wardline.plans.cleaning import cast_hospitals, cast_results
from wardline.plans.history import deduplicate_facts
from wardline.plans.landing import parse_dataset_rows
from wardline.plans.rules import (
    FACT_KEY,
    HOSPITAL_RULES,
    RESULT_RULES,
    violated_rules_expr,
)
from wardline.plans.star import (
    DIM_FACILITY,
    DIM_MEASURE,
    FACT_READMISSION,
    Star,
    dim_facility,
    to_facility_rows,
    build_fact_table,
    to_fallback_facility_rows,
    build_measure_dimension,
    read_facts,
)
from wardline.sources.csv_lines import belongs_to
from wardline.sources.snapshots import Draft, RowCountMismatchError, Snapshot
from wardline.sources.tables import RawTables

REJECTED_LINES_TABLE = "release_lines_set_aside"
_LINE_COLUMNS = ("object_key", "line_id", "is_broken")
_OUTCOMES = ("broken", "invalid", "repeated", "loaded")


def load_release(lines: DataFrame, root: str) -> DataFrame:
    """Publish the valid, new lines of a bucket's result and hospital files, and return a per-file reconciliation report.

    Hospitals are upserted into the facility dimension. A result is appended as a fact unless its key
    already exists or appeared on an earlier line, so existing facts never change and a rerun adds nothing.
    Rejected lines are written to `release_lines_set_aside` with their reasons.
    """
    spark = lines.sparkSession
    draft = Snapshot.latest(spark, root).draft()
    results, hospitals = run_in_parallel(
        spark,
        lambda: _classify_result_lines(lines, draft),
        lambda: _classify_hospital_lines(lines),
    )
    classified = stack([results, hospitals])
    rejected = classified.filter("outcome <> 'loaded'").select(
        "object_key",
        "line_id",
        "outcome",
        *aliased_columns(reasons="IF(outcome = 'invalid', reasons, outcome)"),
    )
    new_facts, new_hospitals = (
        df.filter("outcome = 'loaded'") for df in (results, hospitals)
    )
    expected_count = draft.row_count(FACT_READMISSION) + new_facts.count()
    run_in_parallel(
        spark,
        lambda: _add_facts(draft, new_facts),
        lambda: draft.replace(
            DIM_FACILITY,
            _merge_facilities(draft.read(DIM_FACILITY), new_hospitals, new_facts),
        ),
        lambda: draft.replace(
            DIM_MEASURE,
            build_measure_dimension(stack([draft.read(DIM_MEASURE), new_facts])),
        ),
        lambda: draft.replace(REJECTED_LINES_TABLE, rejected),
    )
    if (actual_count := draft.row_count(FACT_READMISSION)) != expected_count:
        draft.discard()
        raise RowCountMismatchError(
            f"{FACT_READMISSION}: expected {expected_count:,} rows but found {actual_count:,}"
        )
    return _build_reconciliation_report(lines, classified, draft.commit())


def _classify_result_lines(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    typed = cast_results(parse_dataset_rows(lines, RESULTS))
    facts = build_fact_table(
        typed,
        *_LINE_COLUMNS,
        "facility_name",
        "state",
        f"{violated_rules_expr(RESULT_RULES)} AS reasons",
    )
    return _classify_lines(facts, list(FACT_KEY), snapshot.read(FACT_READMISSION))


def _classify_hospital_lines(lines: DataFrame) -> DataFrame:
    typed = cast_hospitals(parse_dataset_rows(lines, HOSPITALS))
    return _classify_lines(
        to_facility_rows(
            typed, *_LINE_COLUMNS, f"{violated_rules_expr(HOSPITAL_RULES)} AS reasons"
        ),
        ["facility_id"],
    )


def _classify_lines(
    df: DataFrame, key_columns: list[str], existing: DataFrame | None = None
) -> DataFrame:
    """Add each line's `outcome`. The first valid line for each key not in `existing` is marked as loaded."""
    df = written(df)
    valid = df.filter("NOT is_broken AND reasons = ''")
    first_lines = valid.groupBy(*key_columns).agg(
        *aliased_columns(first_line="min(line_id)")
    )
    joined = lookup(
        valid,
        (
            first_lines
            if existing is None
            else first_lines.join(existing, key_columns, "left_anti")
        ),
        key_columns,
    )
    classified_valid = joined.withColumn(
        "outcome", expr("IF(line_id = first_line, 'loaded', 'repeated')")
    ).drop("first_line")
    classified_invalid = df.selectExpr(
        "*", "IF(is_broken, 'broken', 'invalid') AS outcome"
    ).filter("is_broken OR reasons <> ''")
    return written(stack([classified_valid, classified_invalid]))


def _add_facts(draft: Draft, facts: DataFrame) -> None:
    schema = draft.schemas[FACT_READMISSION]
    draft.replace(
        FACT_READMISSION, build_fact_table(facts).to(schema), FACT_PARTITION, only=()
    )


def _merge_facilities(
    existing: DataFrame, hospitals: DataFrame, facts: DataFrame
) -> DataFrame:
    """Upsert facilities by id, preferring the new hospital row, then the existing row, then a fallback from the first new fact."""
    sources = (hospitals, existing, to_fallback_facility_rows(facts, "line_id"))
    candidates = stack(
        df.withColumn("precedence", lit(precedence))
        for precedence, df in enumerate(sources)
    )
    return get_first_per_key(
        candidates, ["facility_id"], "struct(precedence, line_id)"
    ).select(*existing.columns)


def _build_reconciliation_report(
    lines: DataFrame, classified: DataFrame, snapshot: Snapshot
) -> DataFrame:
    header_is_empty = "min(line_id) <=> min(IF(line_text = '', line_id, NULL))"
    line_count_exprs = aliased_columns(
        line_count="count(*) - 1",
        empty_lines=f"count_if(line_text = '') - int({header_is_empty})",
    )
    file_stats = (
        lines.filter(" OR ".join(map(belongs_to, DATA_SETS)))
        .groupBy("object_key")
        .agg(*line_count_exprs)
    )
    outcome_count_exprs = {
        f"{outcome}_lines": f"count_if(outcome = '{outcome}')" for outcome in _OUTCOMES
    }
    ratio_sum = "sum(IF(outcome = 'loaded', excess_readmission_ratio, 0))"
    outcome_stats = classified.groupBy("object_key").agg(
        *aliased_columns(**outcome_count_exprs, ratio_sum=ratio_sum)
    )
    fact_count, facility_count = map(
        snapshot.row_count, (FACT_READMISSION, DIM_FACILITY)
    )
    return file_stats.join(outcome_stats, "object_key", "left").selectExpr(
        *file_stats.columns,
        *(f"nvl({name}, 0) AS {name}" for name in outcome_count_exprs),
        "CAST(nvl(ratio_sum, 0) AS DECIMAL(22,4)) AS ratio_sum",
        f"IF({belongs_to(RESULTS)}, {fact_count}L, {facility_count}L) AS stored_rows",
    )


@query
def load_new_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current files with deduplicated facts, add the raw zone as a new release, and return its reconciliation report."""
    root = new_scratch_path(spark, "warehouse")
    draft = Snapshot.latest(spark, root).draft()
    write_star(
        draft,
        Star(
            deduplicate_facts(read_facts(spark, data_dir)),
            dim_facility(spark, data_dir),
        ).tables(),
    )
    draft.commit()
    return load_release(RawTables(spark, data_dir).landing_lines, root)
