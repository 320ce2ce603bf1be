"""Parse CSV objects from a DataFrame of lines, using each object's own header.

Spark's CSV source applies one file's header to all files and silently repairs invalid quoting.
This module joins the headers onto the lines instead, so column order can vary between files,
files can be split across tasks, and malformed lines are reported.
"""

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions import cells
from wardline.functions.csv_text import split_record
from wardline.functions.sql import identifier, literal, aliased_columns
from wardline.layouts import FieldType, Layout
from wardline.operators.cleaning import keep
from wardline.operators.lookup import lookup
from wardline.operators.picks import get_first_per_key
from wardline.operators.scratch import checkpoint

# Parsers for the inferable column types, narrowest first. Integers longer than 38 digits stay
# text, because casting to double would lose precision and make distinct values compare equal.
_PARSERS = {
    "integer": lambda cell: f"CASE WHEN {cells.is_integer(cell)} THEN try_cast({cell} AS BIGINT) END",
    "long integer": lambda cell: f"CASE WHEN {cells.is_integer(cell)} THEN try_cast({cell} AS DECIMAL(38)) END",
    "float": lambda cell: rf"CASE WHEN {cell} NOT RLIKE r'^[^.]*\d{{39}}' THEN {cells.number(cell)} END",
    "date": lambda cell: cells.parse_cell(cell, FieldType.DATE),
    "boolean": lambda cell: f"CASE lower({cell}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "text": cells.text,
}


def belongs_to(layout: Layout) -> str:
    """Build a SQL predicate that checks whether `object_key` is one of this dataset's files."""
    return f"(startswith(object_key, {literal(layout.prefix)}) AND endswith(object_key, '.csv'))"


def normalize_column_names(
    headers: Iterable[str], known_names: Mapping[str, str]
) -> dict[str, str]:
    """Return `known_names` extended with a unique snake_case column name for each unmapped header."""
    column_names = dict(known_names)
    used_names = {
        "line_id",
        "line_no",
        "object_key",
        "is_broken",
        *column_names.values(),
    }
    for header in headers:
        if header not in column_names:
            name = re.sub(r"[\W_]+", "_", header.lower()).strip("_") or "unnamed"
            while name in used_names:
                name += "_"
            column_names[header] = name
            used_names.add(name)
    return column_names


def parse_headers(
    first_lines_df: DataFrame, *, number_repeats: bool = False
) -> DataFrame:
    """Parse each object's first line into `header_id` and `header`. A malformed header has no fields.

    With `number_repeats`, duplicate names become `<name>.1` and so on, so that no column is lost.
    """
    strip_bom_expr = r"regexp_replace(line_text, r'^\uFEFF', '') AS text"
    parsed_df = first_lines_df.selectExpr(
        "object_key", "line_id AS header_id", strip_bom_expr
    ).selectExpr(
        "object_key",
        "header_id",
        f"coalesce({split_record('text')}, array()) AS header",
    )
    suffix_expr = (
        "nullif(array_size(filter(slice(header, 1, place), other -> other = name)), 0)"
    )
    suffixed_header = expr(
        f"transform(header, (name, place) -> concat_ws('.', name, {suffix_expr}))"
    )
    return (
        parsed_df.withColumn("header", suffixed_header) if number_repeats else parsed_df
    )


def inferred_type(cell: str) -> str:
    """Build a SQL aggregate that infers the narrowest type that fits all non-missing values without loss."""
    non_missing_count = f"count_if(NOT {cells.is_missing(cell)})"
    when_clauses = (
        f"WHEN count({parse(cell)}) THEN '{type_name}'"
        for type_name, parse in _PARSERS.items()
    )
    return f"CASE {non_missing_count} WHEN 0 THEN 'empty' {' '.join(when_clauses)} END"


class CsvLines:
    """Parser for CSV objects with one record per line. Each object's first line is its header.

    A line is malformed if it has a quote anywhere but around a field, or more fields than its
    header. Pass the output of `parse_headers` as `headers` to avoid scanning for the first lines.
    """

    def __init__(self, lines: DataFrame, headers: DataFrame | None = None):
        self._lines = lines.select("line_id", "object_key", "line_text")
        if headers is None:
            headers = checkpoint(
                parse_headers(get_first_per_key(self._lines, ["object_key"], "line_id"))
            )
        self.headers = headers

    def layouts(self) -> list[tuple[str, list[str]]]:
        """Return a (first object key, header) pair for each distinct header, sorted by key."""
        layouts_df = self.headers.groupBy("header").agg(
            *aliased_columns(object_key="min(object_key)")
        )
        return sorted(layouts_df.select("object_key", "header").collect())

    def read(
        self, columns: Mapping[str, str], *, with_broken: bool = True
    ) -> DataFrame:
        """Return one row per non-empty data line, with `line_id`, `object_key`, the columns, and `is_broken`.

        `columns` maps headers to column names; duplicate headers resolve to the first occurrence. Values
        are strings, or null if missing, not in the header, past the end of a short line, or malformed.
        """
        positions = ", ".join(
            f"int(array_position(header, {literal(header)})) - 1" for header in columns
        )
        records_df = self._records(f"array({positions}) AS places").filter(
            "line_text <> ''"
        )
        projected_df = (
            records_df if with_broken else keep(records_df, "NOT is_broken")
        ).selectExpr(
            "line_id",
            "object_key",
            *(
                f"IF(is_broken, NULL, get(fields, places[{index}])) AS _{index}"
                for index in range(len(columns))
            ),
            "is_broken",
        )
        return projected_df.selectExpr(
            "line_id",
            "object_key",
            *(
                f"{cells.text(f'_{index}')} AS {identifier(name)}"
                for index, name in enumerate(columns.values())
            ),
            "is_broken",
        )

    def read_inferred(self, text_headers: Collection[str] = ()) -> DataFrame:
        """Read the well-formed lines, casting each column to the narrowest type that fits all its values.

        Columns listed in `text_headers` remain strings, which preserves leading zeros in IDs.
        """
        columns = normalize_column_names(
            (name for _, header in self.layouts() for name in header), {}
        )
        values_df = (
            self.cells()
            .filter("is_first_of_name")
            .select("column_name", "cell_text")
            .distinct()
        )
        types = dict(
            values_df.groupBy("column_name")
            .agg(*aliased_columns(kind=inferred_type("cell_text")))
            .collect()
        )
        cast_exprs = {
            name: _PARSERS.get(
                "text" if header in text_headers else types.get(header), cells.text
            )(identifier(name))
            for header, name in columns.items()
        }
        return self.read(columns, with_broken=False).select(
            "line_id", "object_key", *aliased_columns(**cast_exprs)
        )

    def cells(self) -> DataFrame:
        """Explode non-empty, well-formed lines into cells: `object_key`, `column_no`, `column_name`, `cell_text`.

        Short lines are padded with nulls. `is_first_of_name` is false for later occurrences of a header name.
        """
        columns_expr = """transform(header, (name, place) -> struct(
            place + 1 AS column_no, name AS column_name, array_position(header, name) > place AS is_first_of_name))"""
        valid_df = keep(
            self._records(f"{columns_expr} AS columns").filter("line_text <> ''"),
            "NOT is_broken",
        )
        exploded_df = valid_df.selectExpr(
            "object_key", "inline(arrays_zip(columns, fields)) AS (column, cell_text)"
        )
        return exploded_df.select("object_key", "column.*", "cell_text")

    def broken(self) -> DataFrame:
        """Return the `object_key`, `line_id` and `line_text` of every malformed line, including headers."""
        records_df = self._records(with_headers=True).filter("line_text <> ''")
        malformed_df = keep(records_df, "IF(line_id = header_id, width = 0, is_broken)")
        return malformed_df.select("object_key", "line_id", "line_text")

    def structure(self) -> DataFrame:
        """Return each object's `header` and counts of `data_lines`, `empty_lines`, `short_lines`, `broken_lines`."""
        counts_df = (
            self._records()
            .groupBy("object_key")
            .agg(
                *aliased_columns(
                    data_lines="count_if(line_text <> '')",
                    empty_lines="count_if(line_text = '')",
                    short_lines="count_if(line_text <> '' AND NOT is_broken AND array_size(fields) < width)",
                    broken_lines="count_if(line_text <> '' AND is_broken)",
                )
            )
        )
        return (
            self.headers.drop("header_id")
            .join(counts_df, "object_key", "left")
            .fillna(0, counts_df.columns[1:])
        )

    def _records(self, *header_exprs: str, with_headers: bool = False) -> DataFrame:
        headers_df = self.headers.selectExpr(
            "object_key", "header_id", "array_size(header) AS width", *header_exprs
        )
        joined_df = lookup(self._lines, headers_df, ["object_key"])
        filtered_df = (
            joined_df if with_headers else joined_df.filter("line_id <> header_id")
        )
        parsed_df = filtered_df.selectExpr(
            "*", f"{split_record('line_text')} AS fields"
        )
        return parsed_df.selectExpr(
            "*", "fields IS NULL OR array_size(fields) > width AS is_broken"
        )
