"""Read and validate the CSV files in the raw zone, regardless of column order."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wardline.catalog import query
from wardline.functions import cells
from wardline.functions.sql import literal, aliased_columns
from wardline.layouts import DATA_SETS, HOSPITALS, RESULTS, Layout
from wardline.operators.picks import get_top_n_per_group
from wardline.operators.quantiles import describe
from wardline.operators.scratch import checkpoint, written
from wardline.plans.cleaning import cast_hospitals
from wardline.sources.csv_lines import CsvLines, belongs_to, inferred_type
from wardline.sources.reports import write_report
from wardline.sources.tables import RawTables

log = logging.getLogger(__name__)

ID_HEADERS = ("Facility ID", "ZIP Code")


def select_dataset_files(lines: DataFrame, *layouts: Layout) -> CsvLines:
    """Filter a bucket's lines to the files that belong to the given datasets."""
    return CsvLines(lines.filter(" OR ".join(map(belongs_to, layouts))))


def parse_dataset_rows(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each data line of a dataset into string columns, flagging malformed lines."""
    return select_dataset_files(lines, layout).read(layout.columns_by_header)


def build_layout_report(lines: DataFrame) -> DataFrame:
    """Validate each file's header and lines against its dataset's layout.

    A file is readable if it has no missing headers and no malformed lines. Extra columns, short lines
    and empty lines are reported but do not fail validation.
    """
    when_clauses = (
        f"WHEN {belongs_to(layout)} THEN array({', '.join(map(literal, layout.columns_by_header))})"
        for layout in DATA_SETS
    )
    files = (
        select_dataset_files(lines, *DATA_SETS)
        .structure()
        .selectExpr("*", f"CASE {' '.join(when_clauses)} END AS expected")
    )
    return files.selectExpr(
        "object_key",
        "array_join(sort_array(array_except(expected, header)), '|') AS missing_headers",
        "array_join(sort_array(array_except(header, expected)), '|') AS extra_headers",
        "data_lines",
        "empty_lines",
        "short_lines",
        "broken_lines",
    ).selectExpr("*", "missing_headers = '' AND broken_lines = 0 AS readable")


def report_malformed_lines(files: CsvLines, report_folder: str | None) -> None:
    """Write any malformed lines and their source files to a report under `report_folder`, and log its path."""
    malformed_lines = checkpoint(files.broken())
    line_count, file_count = malformed_lines.selectExpr(
        "count(*)", "count(DISTINCT object_key)"
    ).first()
    if line_count:
        report = write_report(malformed_lines, report_folder, "broken-lines")
        log.warning(
            "left out %d broken lines of %d files; they are listed in %s",
            line_count,
            file_count,
            report.path,
        )


def profile_files(files: CsvLines) -> DataFrame:
    """Profile each file's columns: inferred type, row and missing counts, top ten values and numeric statistics.

    Cells are first aggregated into counts per distinct value, and all statistics are derived from those counts.
    """
    keys = ["object_key", "column_no"]
    is_present = f"NOT {cells.is_missing('cell_text')}"
    value_counts = written(
        files.cells()
        .groupBy(*keys, "cell_text")
        .agg(*aliased_columns(times="count(*)"))
    )
    column_stats = value_counts.groupBy(*keys).agg(
        *aliased_columns(
            inferred_type=inferred_type("cell_text"),
            row_count="sum(times)",
            missing_count=f"sum(IF({is_present}, 0, times))",
        )
    )
    ranked_values = get_top_n_per_group(
        value_counts.filter(is_present), keys, [desc("times"), "cell_text"], 10, "place"
    )
    top_values = ranked_values.groupBy(*keys).agg(
        *aliased_columns(
            top="sort_array(collect_list(struct(place, cell_text, times)))"
        )
    )
    numeric_stats = describe(
        value_counts,
        keys,
        cells.number("cell_text"),
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        "times",
    )
    file_columns = files.headers.selectExpr(
        "object_key", "posexplode(header) AS (place, column_name)"
    ).selectExpr("object_key", "place + 1 AS column_no", "column_name")
    profiles = (
        file_columns.join(column_stats, keys, "left")
        .join(top_values, keys, "left")
        .join(numeric_stats, keys, "left")
    )
    return profiles.select(
        *file_columns.columns,
        *aliased_columns(
            inferred_type="nvl(inferred_type, 'empty')",
            row_count="nvl(row_count, 0)",
            missing_count="nvl(missing_count, 0)",
            top_values="nvl(top.cell_text, array())",
            top_counts="nvl(top.times, array())",
            number_count="nvl(value_count, 0)",
        ),
        *numeric_stats.drop(*keys, "value_count").columns,
    )


def _read_all_csv_files(spark: SparkSession, data_dir: str) -> CsvLines:
    return CsvLines(
        RawTables(spark, data_dir).landing_lines.filter("endswith(object_key, '.csv')")
    )


@query
def read_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all results files in the raw zone as strings, flagging malformed lines."""
    return parse_dataset_rows(RawTables(spark, data_dir).landing_lines, RESULTS)


@query
def read_hospitals_csv(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Read all hospital files in the raw zone into typed columns. Malformed lines are dropped and reported."""
    files = select_dataset_files(RawTables(spark, data_dir).landing_lines, HOSPITALS)
    report_malformed_lines(files, report_folder)
    raw_hospitals = files.read(HOSPITALS.columns_by_header, with_broken=False)
    return cast_hospitals(raw_hospitals).select("line_id", *HOSPITALS.columns)


@query
def read_csv_inferred(
    spark: SparkSession, data_dir: str, text_headers: Collection[str] = ID_HEADERS
) -> DataFrame:
    """Read every CSV file in the bucket with schema inference, keeping ids as strings."""
    return _read_all_csv_files(spark, data_dir).read_inferred(text_headers)


@query
def profile_unknown_csv(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Profile the columns of every CSV file in the bucket without assuming a layout. Malformed lines are reported."""
    files = _read_all_csv_files(spark, data_dir)
    report_malformed_lines(files, report_folder)
    return profile_files(files)


@query
def check_csv_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header and line structure before cleaning."""
    return build_layout_report(RawTables(spark, data_dir).landing_lines)
