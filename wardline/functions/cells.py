"""SQL expressions for strict parsing of raw string cells.

Spark's built-in casts are either too lenient (`1e3`, `1.5F`, `NaN`) or too strict (`200.0` as a count),
so each cast is guarded by a regex. The regex also filters out the common `N/A` value before `try_cast`,
which throws an expensive internal exception on failure. Nothing here depends on ANSI mode or the time zone.
"""

from wardline.functions.sql import is_in
from wardline.layouts import Field, FieldType

# Missing-value markers written by spreadsheet and DataFrame tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DIGITS = r"\d++"
_INTEGER = r" *+[+-]?+\d++ *+"
_WHOLE_NUMBER = r" *+[+-]?+\d++(?:\.0++)?+ *+"
_NUMBER = r" *+[+-]?+\d++(?:\.\d++)?+ *+"
_DATE_FROM_1900 = r"\d\d?+/\d\d?+/(?:19|[2-9]\d)\d\d"


def _matches(cell: str, pattern: str) -> str:
    return rf"({cell} RLIKE r'^{pattern}\z')"


def is_missing(cell: str) -> str:
    """Check whether the cell is null, empty, or an exact match for a missing-value token."""
    return f"({cell} IS NULL OR {is_in(cell, MISSING_TOKENS)})"


def is_digits(cell: str) -> str:
    """Check whether the cell contains only ASCII digits."""
    return _matches(cell, _DIGITS)


def is_integer(cell: str) -> str:
    """Check whether the cell is an integer of any size, with no decimal point."""
    return _matches(cell, _INTEGER)


def is_number(cell: str) -> str:
    """Check whether the cell is numeric, allowing a sign, a fractional part and surrounding spaces."""
    return _matches(cell, _NUMBER)


def text(cell: str) -> str:
    """Return the cell unchanged, or null if it is missing."""
    return f"CASE WHEN NOT {is_in(cell, MISSING_TOKENS)} THEN {cell} END"


def number(cell: str) -> str:
    """Cast the cell to a double, or return null if it is not numeric."""
    return f"CASE WHEN {is_number(cell)} THEN CAST({cell} AS DOUBLE) END"


def parse_cell(cell: str, field_type: FieldType) -> str:
    """Parse the cell as `field_type`, or return null if it is missing, malformed or overflows the type."""
    match field_type:
        case FieldType.TEXT:
            return text(cell)
        case FieldType.COUNT | FieldType.CODE:
            pattern = _WHOLE_NUMBER
            cast_input = f"substring_index({cell}, '.', 1)"
        case FieldType.DECIMAL:
            pattern, cast_input = _NUMBER, cell
        case FieldType.DATE:
            year = f"substring_index({cell}, '/', -1)"
            month_and_day = f"replace(substring_index({cell}, '/', 2), '/', '-')"
            pattern = _DATE_FROM_1900
            cast_input = f"concat({year}, '-', {month_and_day})"
    return f"CASE WHEN {_matches(cell, pattern)} THEN try_cast({cast_input} AS {field_type.value}) END"


def is_malformed(cell: str, parsed_value: str, field: Field) -> str:
    """Check whether `cell` parsed to null even though it is neither missing nor a sentinel."""
    if field.kind is FieldType.TEXT:
        return "false"
    null_tokens = (
        (*MISSING_TOKENS, field.sentinel) if field.sentinel else MISSING_TOKENS
    )
    return f"({parsed_value} IS NULL AND {cell} IS NOT NULL AND NOT {is_in(cell, null_tokens)})"
