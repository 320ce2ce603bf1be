"""Clean both raw data sets and write them to the processed layer as Parquet."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from wardline.functions.sql import identifier, aliased_columns
from wardline.layouts import DATA_SETS, HOSPITALS, RESULTS, Layout
from wardline.operators.cleaning import nullify_missing, malformed
from wardline.operators.frames import create_local_df
from wardline.operators.parallel import run_in_parallel
from wardline.plans.cleaning import FLAG_COLUMNS, to_processed_schema, cast_results
from wardline.sources.csv_files import CsvFiles
from wardline.sources.reports import write_report
from wardline.sources.staging import StagedOutputs

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """output_name string, column_name string, row_count bigint, null_count bigint,
    malformed_count bigint, written boolean"""


class ProcessedTables(NamedTuple):
    """The processed layer: typed results with `has_malformed`, and hospitals as cleaned strings."""

    results: DataFrame
    hospitals: DataFrame


@dataclass(frozen=True)
class TransformResult:
    """Null and malformed value counts per output and column, and whether the outputs were overwritten."""

    report: DataFrame
    row_counts: dict[str, int]
    with_broken_lines: list[Layout]
    succeeded: bool


def transform(
    spark: SparkSession, raw_dir: str, processed_dir: str, *, lenient: bool = False
) -> TransformResult:
    """Read both data sets' CSV files by header and write them as `write_processed` does.

    Corrupt lines are listed with their file and line number in a report under `processed_dir`.
    """
    csv_files = {layout: CsvFiles(spark, raw_dir, layout) for layout in DATA_SETS}
    result = _process(
        spark,
        {layout: files.consume for layout, files in csv_files.items()},
        processed_dir,
        lenient,
    )
    for layout in result.with_broken_lines:
        report = write_report(
            csv_files[layout].broken_lines(), processed_dir, f"broken-{layout.name}"
        )
        first = report.rows.orderBy("object_key", "line_number").first()
        log.error(
            "%s is broken at line %d; all such lines are in %s",
            first.object_key,
            first.line_number,
            report.path,
        )
    return result


def write_processed(
    results_df: DataFrame, hospitals_df: DataFrame, path: str, *, lenient: bool = False
) -> TransformResult:
    """Clean raw rows and write them to `<path>/results` and `<path>/hospitals`, keeping every row and column.

    A malformed results value or a corrupt line leaves both existing outputs unchanged. If `lenient`,
    they are overwritten anyway and the results include `has_malformed`, so the load can reject those rows.
    Metrics are collected during the write, so the input is read only once.
    """
    sources = {
        RESULTS: lambda write: write(results_df),
        HOSPITALS: lambda write: write(hospitals_df),
    }
    return _process(results_df.sparkSession, sources, path, lenient)


def _process(
    spark: SparkSession, sources: Mapping[Layout, Callable], path: str, lenient: bool
) -> TransformResult:
    """Clean and stage each source, then publish the outputs if they are valid or `lenient` is set.

    Like `CsvFiles.consume`, each source passes its raw DataFrame to a write callback and returns its result.
    """
    drop_columns = ["is_broken"] if lenient else ["is_broken", "has_malformed"]

    def write(layout: Layout, raw_df: DataFrame) -> _CellCounts:
        if layout is RESULTS:
            counts = _CellCounts(
                [*raw_df.columns, *FLAG_COLUMNS],
                {field.name: malformed(field) for field in RESULTS.fields},
            )
            df = to_processed_schema(
                counts.observe(
                    cast_results(
                        nullify_missing(raw_df, leaving=RESULTS.columns), unrounded=True
                    )
                )
            )
        else:
            counts = _CellCounts(raw_df.columns, {})
            df = counts.observe(nullify_missing(raw_df))
        df.drop(*drop_columns).write.parquet(
            (staged / layout.name).path, mode="overwrite"
        )
        return counts

    with StagedOutputs(spark, path) as staged:
        write_tasks = (
            partial(source, partial(write, layout))
            for layout, source in sources.items()
        )
        metrics = dict(
            zip(
                (layout.name for layout in sources),
                run_in_parallel(spark, *write_tasks),
                strict=True,
            )
        )
        errors = [
            f"{name}: {error}"
            for name, counts in metrics.items()
            for error in counts.faults()
        ]
        if written := lenient or not errors:
            staged.publish(*metrics)

    for error in errors:
        log.log(logging.WARNING if written else logging.ERROR, error)
    row_counts = {name: counts.rows for name, counts in metrics.items()}
    log.info("%s %s", "wrote" if written else "refused", row_counts)
    report_rows = [
        (name, *stats, written)
        for name, counts in metrics.items()
        for stats in counts.per_column()
    ]
    corrupt_data_sets = [layout for layout in sources if metrics[layout.name].broken]
    return TransformResult(
        create_local_df(spark, report_rows, _REPORT_SCHEMA),
        row_counts,
        corrupt_data_sets,
        written,
    )


def read_processed(spark: SparkSession, path: str) -> ProcessedTables:
    """Read the tables written by `write_processed`."""
    results_df, hospitals_df = (
        spark.read.parquet(f"{path}/{layout.name}") for layout in DATA_SETS
    )
    if "has_malformed" not in results_df.columns:
        results_df = results_df.withColumn("has_malformed", lit(False))
    return ProcessedTables(results_df, hospitals_df)


class _CellCounts:
    """Data quality metrics for one output, collected by an `Observation` during the write."""

    def __init__(self, columns: list[str], malformed_conditions: dict[str, str]):
        self._columns = [
            name for name in columns if name not in ("line_no", "is_broken")
        ]
        self._observation = Observation()
        null_exprs = (f"count_if({identifier(name)} IS NULL)" for name in self._columns)
        malformed_exprs = (
            f"count_if({malformed_conditions.get(name, 'false')})"
            for name in self._columns
        )
        self._aggregates = aliased_columns(
            rows="count(*)",
            broken=f"count_if({'is_broken' if 'is_broken' in columns else 'false'})",
            nulls=f"array({', '.join(null_exprs)})",
            malformed=f"array({', '.join(malformed_exprs)})",
        )

    def observe(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, *self._aggregates)

    @property
    def rows(self) -> int:
        return self._observation.get["rows"]

    @property
    def broken(self) -> int:
        return self._observation.get["broken"]

    def per_column(self) -> list[tuple[str, int, int, int]]:
        """Return (name, row count, null count, malformed count) for each column."""
        metrics = self._observation.get
        counts = zip(self._columns, metrics["nulls"], metrics["malformed"], strict=True)
        return [
            (name, metrics["rows"], null_count, malformed_count)
            for name, null_count, malformed_count in counts
        ]

    def faults(self) -> list[str]:
        errors = [
            f"{count:,} malformed cells in {name}"
            for name, _, _, count in self.per_column()
            if count
        ]
        if self.broken:
            errors.append(f"{self.broken:,} broken lines")
        return errors
