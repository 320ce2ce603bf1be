"""Cast raw string columns to the types defined by a layout, without shuffling or dropping rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from wardline.functions import cells
from wardline.functions.sql import any_of, identifier
from wardline.layouts import Field, FieldType, Layout


def nullify_missing(raw_df: DataFrame, leaving: Collection[str] = ()) -> DataFrame:
    """Replace missing values with null in string columns not listed in `leaving`. Other values are unchanged."""
    select_exprs = []
    for field in raw_df.schema:
        name = identifier(field.name)
        should_clean = (
            isinstance(field.dataType, StringType) and field.name not in leaving
        )
        select_exprs.append(f"{cells.text(name)} AS {name}" if should_clean else name)
    return raw_df.selectExpr(*select_exprs)


def cast_columns(
    raw_df: DataFrame, layout: Layout, *, unrounded: bool = False
) -> DataFrame:
    """Cast each column in the layout to its declared type; other columns pass through.

    Missing, sentinel and malformed values become null. Original values are preserved in
    `raw_<column>`, and `has_malformed` flags rows with any malformed value. With `unrounded`,
    decimals are returned as doubles instead of being rounded to a fixed scale.
    """
    fields = {field.name: field for field in layout.fields}
    passthrough_columns = [
        identifier(name) for name in raw_df.columns if name not in fields
    ]
    parsed_df = raw_df.selectExpr(
        *passthrough_columns,
        *(
            f"{cells.parse_cell(name, field.kind)} AS {name}"
            for name, field in fields.items()
        ),
        *(f"{name} AS {raw_name(name)}" for name in fields),
    )
    return parsed_df.selectExpr(
        *passthrough_columns,
        *(
            _unrounded_expr(field) if unrounded else field.name
            for field in layout.fields
        ),
        *map(raw_name, fields),
        f"{any_of(map(malformed, layout.fields))} AS has_malformed",
    )


def raw_name(column: str) -> str:
    """Return the name under which `cast_columns` preserves a column's raw values."""
    return f"raw_{column}"


def raw_column_exprs(layout: Layout) -> list[str]:
    """Return expressions that restore the original columns from the output of `cast_columns`."""
    return [f"{raw_name(name)} AS {name}" for name in layout.columns]


def malformed(field: Field) -> str:
    """Return a predicate that checks whether `field` is malformed in the output of `cast_columns`."""
    return cells.is_malformed(raw_name(field.name), field.name, field)


def keep(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    Spark would push a plain filter below the projection, inlining the parsing expression at every
    column reference. That parses values repeatedly and makes the generated method too large for the
    JIT compiler. A filter on a generator's output cannot be pushed down.
    """
    return (
        df.selectExpr("*", f"explode(array({condition})) AS _keep")
        .filter("_keep")
        .drop("_keep")
    )


def _unrounded_expr(field: Field) -> str:
    if field.kind is not FieldType.DECIMAL:
        return field.name
    raw_column = raw_name(field.name)
    double_expr = f"double({raw_name(field.name)})"
    # The double nearest to 1.00004999999999999999 is 1.00005. The next double toward zero rounds like the raw string.
    has_rounding_mismatch = f"octet_length({raw_column}) > 15 AND NOT try_cast({double_expr} AS {field.kind.value}) <=> {field.name}"
    return f"""CASE
        WHEN {field.name} IS NULL THEN NULL WHEN {has_rounding_mismatch} THEN {double_expr} * {1 - 2**-52!r}D ELSE {double_expr}
    END AS {field.name}"""
