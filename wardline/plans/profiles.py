"""Profile the raw tables to find the data quality issues that cleaning must handle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from wardline.catalog import query
from wardline.functions import cells
from wardline.functions.figures import rounded_quotient
from wardline.functions.sql import literal, map_literals, aliased_columns, is_in
from wardline.functions.text import normalize_numeric_id
from wardline.layouts import HOSPITALS, RESULTS, FieldType, Layout
from wardline.operators import profiling
from wardline.operators.cleaning import nullify_missing, keep
from wardline.operators.frames import create_local_df, stack
from wardline.operators.picks import get_top_n
from wardline.plans.cleaning import cast_results
from wardline.plans.rules import violates_any
from wardline.sources.tables import RawTables

# Join key comparison modes: (name, result id is read as a number, hospital id is read as a number).
_KEY_MODES = (
    ("text", False, False),
    ("results_numeric", True, False),
    ("both_numeric", True, True),
)


def first_rows(raw_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows in file order, numbered by `row_no`, with missing values set to null."""
    preview = get_top_n(raw_df, ["line_no"], num_rows, "row_no")
    return nullify_missing(preview.select("row_no", *raw_df.columns))


def count_footnotes(results: DataFrame) -> DataFrame:
    """Count the total, reported and suppressed rows of typed results per footnote, including null."""
    return results.groupBy("footnote").agg(
        *aliased_columns(
            row_count="count(*)",
            reported_rows="count_if(is_reported)",
            suppressed_rows="count_if(is_suppressed)",
        )
    )


def reporting_windows(results: DataFrame) -> DataFrame:
    """Return each start and end date pair in typed results, with row and facility counts and a validity flag."""
    windows = results.groupBy("start_date", "end_date").agg(
        *aliased_columns(row_count="count(*)", facilities="count(DISTINCT facility_id)")
    )
    start_expr, end_expr = (
        f"coalesce(string({column}), 'unknown')"
        for column in ("start_date", "end_date")
    )
    return windows.selectExpr(
        "*",
        f"NOT {violates_any('window')} AS is_valid",
        f"concat({start_expr}, ' to ', {end_expr}, ' (', format_number(row_count, 0), ' rows)') AS detail",
    )


def compute_key_match_rates(
    tables: dict[str, DataFrame], hospitals: DataFrame
) -> DataFrame:
    """Compute the share of rows in each raw table whose facility id is in the hospital file.

    Rates are computed with ids kept as strings, and with leading zeros stripped on one or both sides.
    Row counts are aggregated by id before the join, which is null-safe: a null id matches only a null id.
    """
    facility_id_expr = f"{cells.text('facility_id')} AS id"
    modes = create_local_df(
        hospitals.sparkSession,
        [(table, *mode) for table in tables for mode in _KEY_MODES],
        "table_name string, key_mode string, strips_result boolean, strips_hospital boolean",
    )
    id_counts = (
        _union_with_table_name(
            **{
                table: raw_df.selectExpr(facility_id_expr)
                for table, raw_df in tables.items()
            }
        )
        .groupBy("table_name", "id")
        .agg(*aliased_columns(rows="count(*)"))
        .join(broadcast(modes), "table_name")
        .withColumn("id", expr(f"IF(strips_result, {normalize_numeric_id('id')}, id)"))
    )
    hospital_ids = (
        hospitals.selectExpr(facility_id_expr)
        .selectExpr(
            f"stack(2, false, id, true, {normalize_numeric_id('id')}) AS (is_stripped, listed_id)"
        )
        .distinct()
    )
    joined = id_counts.join(
        hospital_ids, expr("strips_hospital = is_stripped AND id <=> listed_id"), "left"
    )
    totals = (
        stack([joined, modes.selectExpr("*", "0L AS rows")])
        .groupBy("table_name", "key_mode")
        .agg(
            *aliased_columns(
                row_count="sum(rows)",
                matched_rows="sum(IF(is_stripped IS NULL, 0, rows))",
            )
        )
    )
    return totals.selectExpr(
        "*", f"{rounded_quotient('matched_rows', 'row_count')} AS match_rate"
    )


def find_nullified_values(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Find the distinct raw values that cast to null, and classify each as missing, sentinel or malformed."""
    non_text_fields = [
        field for field in layout.fields if field.kind is not FieldType.TEXT
    ]
    is_missing = cells.is_missing("cell_text")
    null_checks = (
        f"WHEN {literal(field.name)} THEN {cells.parse_cell('cell_text', field.kind)} IS NULL"
        for field in non_text_fields
    )
    sentinel = map_literals(
        "column_name",
        {field.name: field.sentinel for field in non_text_fields if field.sentinel},
    )
    # Non-missing values of text columns are dropped before the shuffle; each remaining distinct value is parsed once after it.
    value_counts = profiling.count_cell_values(raw_df, layout.columns).filter(
        f"{is_in('column_name', (field.name for field in non_text_fields))} OR {is_missing}"
    )
    return keep(
        value_counts, f"CASE column_name {' '.join(null_checks)} ELSE true END"
    ).selectExpr(
        "column_name",
        "cell_text",
        f"""CASE
            WHEN {is_missing} THEN 'missing' WHEN cell_text = {sentinel} THEN 'sentinel' ELSE 'malformed'
        END AS cell_class""",
        "row_count",
    )


def _union_with_table_name(**tables: DataFrame) -> DataFrame:
    return stack(
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )


@query
def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the results file."""
    return first_rows(RawTables(spark, data_dir).results)


@query
def profile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, missing and distinct values, and inferred column types of the results and hospital files."""
    raw = RawTables(spark, data_dir)
    return _union_with_table_name(
        readmission_results=profiling.profile_columns(raw.results, RESULTS.columns),
        hospital_info=profiling.profile_columns(raw.hospitals, HOSPITALS.columns),
    )


@query
def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each feed column to expose sentinels and hot keys."""
    return profiling.get_top_values(
        RawTables(spark, data_dir).result_feed, RESULTS.columns
    )


@query
def profile_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each footnote occurs, and how often it accompanies a reported result."""
    return count_footnotes(cast_results(RawTables(spark, data_dir).results))


@query
def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the feed's numeric columns."""
    columns = [
        field.name
        for field in RESULTS.fields
        if field.kind in (FieldType.COUNT, FieldType.DECIMAL)
    ]
    return profiling.summarize_numeric_columns(
        RawTables(spark, data_dir).result_feed, columns
    )


@query
def profile_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of results that match a hospital, with and without leading zeros in the join key."""
    raw = RawTables(spark, data_dir)
    return compute_key_match_rates(
        {"readmission_results": raw.results, "result_feed": raw.result_feed},
        raw.hospitals,
    )


@query
def profile_reporting_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting windows in the feed, with their row and facility counts."""
    return reporting_windows(cast_results(RawTables(spark, data_dir).result_feed))


@query
def profile_leading_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of losing leading zeros if facility ids and ZIP codes were read as numbers."""
    raw = RawTables(spark, data_dir)
    columns = ["facility_id", "zip_code"]
    return _union_with_table_name(
        hospital_info=profiling.profile_leading_zero_loss(raw.hospitals, columns),
        hospital_feed=profiling.profile_leading_zero_loss(raw.hospital_feed, columns),
    )


@query
def profile_unusable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values in both feeds that cleaning nullifies or rejects."""
    raw = RawTables(spark, data_dir)
    return _union_with_table_name(
        result_feed=find_nullified_values(raw.result_feed, RESULTS),
        hospital_feed=find_nullified_values(raw.hospital_feed, HOSPITALS),
    )
