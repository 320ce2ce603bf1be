"""Column profiling for tables of string columns. All columns are profiled in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from wardline.functions import cells
from wardline.functions.sql import identifier, aliased_columns
from wardline.functions.text import normalize_numeric_id
from wardline.operators.cleaning import nullify_missing
from wardline.operators.frames import create_local_df
from wardline.operators.picks import get_top_n_per_group
from wardline.operators.quantiles import describe

_IS_PRESENT = f"NOT {cells.is_missing('cell_text')}"


def count_cell_values(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the value counts of each column as `column_name`, `cell_text` and `row_count`."""
    unpivoted_df = raw_df.unpivot([], list(columns), "column_name", "cell_text")
    return unpivoted_df.groupBy("column_name", "cell_text").agg(
        *aliased_columns(row_count="count(*)")
    )


def profile_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position, row count, missing count, distinct count and inferred type."""
    stats_df = (
        count_cell_values(raw_df, columns)
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                missing_count=f"sum(IF({_IS_PRESENT}, 0, row_count))",
                distinct_count=f"count_if({_IS_PRESENT})",
                integers=f"count_if({cells.is_integer('cell_text')})",
                numbers=f"count_if({cells.is_number('cell_text')})",
            )
        )
    )
    return _include_all_columns(
        stats_df, columns, zero_filled=stats_df.columns[1:]
    ).selectExpr(
        "column_name",
        "column_no",
        "row_count",
        "missing_count",
        "distinct_count",
        """CASE distinct_count
            WHEN 0 THEN 'empty' WHEN integers THEN 'integer' WHEN numbers THEN 'float' ELSE 'text'
        END AS inferred_type""",
    )


def get_top_values(
    raw_df: DataFrame, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return each column's most frequent non-missing values, breaking ties in ascending string order."""
    counts_df = count_cell_values(raw_df, columns).filter(_IS_PRESENT)
    top_df = get_top_n_per_group(
        counts_df,
        ["column_name"],
        [desc("row_count"), "cell_text"],
        limit,
        "value_rank",
    )
    return top_df.selectExpr("column_name", "value_rank", "cell_text", "row_count")


def summarize_numeric_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each column's numeric values."""
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    summary_df = describe(
        count_cell_values(raw_df, columns),
        ["column_name"],
        cells.number("cell_text"),
        quartiles,
        "row_count",
    )
    return _include_all_columns(summary_df, columns, zero_filled=["value_count"]).drop(
        "column_no"
    )


def profile_leading_zero_loss(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, per column, the cells a numeric cast would change and the distinct values it would merge."""
    counts_df = count_cell_values(raw_df, columns).filter(_IS_PRESENT)
    loss_stats_df = (
        counts_df.selectExpr(
            "*",
            f"IF({cells.is_digits('cell_text')}, {normalize_numeric_id('cell_text')}, NULL) AS number",
        )
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                digit_cells="sum(IF(number IS NULL, 0, row_count))",
                other_cells="sum(IF(number IS NULL, row_count, 0))",
                changed_cells="sum(IF(number <> cell_text, row_count, 0))",
                merged_values="count(number) - count(DISTINCT number)",
            )
        )
    )
    return _include_all_columns(
        loss_stats_df, columns, zero_filled=loss_stats_df.columns[1:]
    ).drop("column_no")


def find_frequent_values(
    raw_df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find values that make up at least `1 / inverse_support` of a column's non-missing cells, in one scan.

    Each column uses a frequent-items sketch that never undercounts, and overcounts by less than 5% of
    that threshold. There are no false negatives, and any false positives are close to the threshold.
    """
    top_k = 2 * inverse_support
    sketches = {
        name: f"struct(count({quoted_name}) AS cells, approx_top_k({quoted_name}, {top_k}, {60 * inverse_support}) AS top)"
        for name, quoted_name in zip(columns, map(identifier, columns), strict=True)
    }
    return (
        nullify_missing(raw_df)
        .select(*aliased_columns(**sketches))
        .unpivot([], list(columns), "column_name", "sketch")
        .selectExpr(
            "column_name",
            "inline(sketch.top) AS (cell_text, approx_count)",
            "sketch.cells AS column_cells",
        )
        .filter(
            f"cell_text IS NOT NULL AND approx_count * {inverse_support} >= column_cells"
        )
    )


def _include_all_columns(
    profile_df: DataFrame, columns: Sequence[str], zero_filled: list[str]
) -> DataFrame:
    """Return a profile row for every column, including those with no values to profile."""
    columns_df = create_local_df(
        profile_df.sparkSession,
        enumerate(columns, 1),
        "column_no int, column_name string",
    )
    # Safe to broadcast: a profile has at most one row per column.
    return columns_df.join(broadcast(profile_df), "column_name", "left").fillna(
        0, zero_filled
    )
