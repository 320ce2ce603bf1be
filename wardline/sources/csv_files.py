"""Read CSV files of any size as text, resolving columns by each file's header rather than by position.

All files are parsed with the grammar in `wardline.functions.csv_text` and can be split across tasks.
"""

from collections.abc import Callable
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from wardline.functions.csv_text import has_odd_quotes
from wardline.functions.sql import identifier, aliased_columns
from wardline.layouts import Layout
from wardline.operators.frames import create_local_df
from wardline.operators.scratch import written
from wardline.sources.csv_lines import CsvLines, normalize_column_names, parse_headers
from wardline.sources.csv_records import (
    LINE_NUMBER,
    assemble_records,
    strip_carriage_returns,
)
from wardline.sources.files import Location
from wardline.sources.lines import TextObjects
from wardline.sources.snapshots import RowCountMismatchError

Result = TypeVar("Result")

_FIRST_LINES_SCHEMA = "object_key string, line_text string"


class UnreadableInputError(Exception):
    """Raised when a dataset is missing or lacks a required column."""


def read_csv_files_recursive(spark: SparkSession, folder: str) -> CsvLines:
    """Recursively read all CSV files in a folder, regardless of layout."""
    return CsvLines(assemble_records(_objects(Location(spark, folder), "").lines))


class CsvFiles:
    """Reader for the CSV files in `<raw_folder>/<dataset>/`.

    Rows contain `line_no`, the layout's columns, any extra columns, and `is_broken`. `line_no` is
    the source column of that name if present, otherwise a value that sorts in file order. `is_broken`
    flags a malformed record (invalid quoting or more fields than its header), whose values are null.
    """

    def __init__(self, spark: SparkSession, raw_folder: str, layout: Layout):
        self._spark = spark
        self._layout = layout
        self._read = Observation()
        self._objects = _objects(Location(spark, raw_folder), layout.name)

    def read(self) -> DataFrame:
        """Return one row per record, materialized in the shared scratch folder to avoid reparsing."""
        return self.consume(written)

    def consume(self, action: Callable[[DataFrame], Result]) -> Result:
        """Run `action` on the parsed rows. It must scan all rows once and be safe to rerun.

        Unless a file preview shows otherwise, the first attempt assumes one record per line and
        validates that in the same scan. If a line has unbalanced quotes or repeats the header,
        the action runs on reassembled records, which are reconciled against the input line count.
        """
        previews = self._objects.beginnings
        first_lines = {key: preview.first_line for key, preview in previews.items()}
        header_df = strip_carriage_returns(
            create_local_df(self._spark, first_lines.items(), _FIRST_LINES_SCHEMA)
        )
        if not any(preview.has_odd_quotes for preview in previews.values()):
            line_metrics = Observation()
            counts = aliased_columns(
                headers="count_if(line_text = first_line)",
                odd=f"count_if({has_odd_quotes('line_text')})",
            )
            data_lines_df = self._objects.lines.observe(line_metrics, *counts).filter(
                "line_text <> first_line"
            )
            result = action(
                self._rows(strip_carriage_returns(data_lines_df), header_df)
            )
            if not line_metrics.get["odd"] and line_metrics.get["headers"] == len(
                first_lines
            ):
                return result

        records_df = self._records
        record_metrics = Observation()
        if any(line.count('"') % 2 for line in first_lines.values()):
            header_df = records_df.filter(f"{LINE_NUMBER} = 1")
        data_df = records_df.observe(
            record_metrics, *aliased_columns(lines="sum(line_count)")
        ).filter(f"{LINE_NUMBER} > 1")
        result = action(self._rows(data_df, header_df))
        if (actual := record_metrics.get["lines"]) != (
            expected := self._read.get["lines"]
        ):
            raise RowCountMismatchError(
                f"{self._layout.name}: read {expected:,} lines, but the records hold {actual:,}"
            )
        return result

    def broken_lines(self) -> DataFrame:
        """Return the `object_key`, `line_number` and `line_text` of every malformed record."""
        return (
            CsvLines(self._records)
            .broken()
            .selectExpr("object_key", f"{LINE_NUMBER} AS line_number", "line_text")
        )

    @cached_property
    def _records(self) -> DataFrame:
        return assemble_records(
            self._objects.lines.observe(self._read, *aliased_columns(lines="count(*)"))
        )

    def _rows(self, data_df: DataFrame, header_df: DataFrame) -> DataFrame:
        sentinel_id = lit(-1)
        csv_lines = CsvLines(
            data_df,
            parse_headers(
                header_df.withColumn("line_id", sentinel_id), number_repeats=True
            ),
        )
        file_headers = sorted(
            csv_lines.headers.select("object_key", "header").collect()
        )
        for object_key, header in file_headers:
            if missing := [
                field.header
                for field in self._layout.fields
                if field.required and field.header not in header
            ]:
                raise UnreadableInputError(f"{object_key} lacks the columns {missing}")
        headers = dict.fromkeys(name for _, header in file_headers for name in header)
        column_names = normalize_column_names(
            headers, {"line_no": "line_no", **self._layout.columns_by_header}
        )
        parsed_df = csv_lines.read({header: column_names[header] for header in headers})

        declared_columns = self._layout.columns
        extra_columns = parsed_df.drop(
            "line_id", "object_key", "line_no", "is_broken", *declared_columns
        ).columns
        return parsed_df.selectExpr(
            (
                "bigint(line_no) AS line_no"
                if "line_no" in parsed_df.columns
                else "line_id AS line_no"
            ),
            *(
                name if name in parsed_df.columns else f"string(NULL) AS {name}"
                for name in declared_columns
            ),
            *map(identifier, extra_columns),
            "is_broken",
        )


def _objects(root: Location, folder: str) -> TextObjects:
    objects = TextObjects(root, [folder])
    if not objects.files:
        raise UnreadableInputError(f"no CSV files in {(root / folder).path}")
    return objects
