"""Row numbers, running totals and lagged values for groups too large for one task.

A window function processes each group in a single task. These operators instead range-partition a
large group into consecutive slices. Each slice is scanned independently and then combined with the
aggregate of the preceding slices, which needs only one summary row per slice.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, expr, lead, lit, spark_partition_id, struct

from wardline.operators.picks import SortOrder
from wardline.operators.scratch import checkpoint
from wardline.operators.skew import HotKeys, find_hot_keys
from wardline.session import get_shuffle_partitions

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def add_row_numbers(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers in the given sort order. The result is checkpointed.

    Tied rows get consecutive numbers, and even a long run of ties is distributed across tasks.
    """
    return add_row_numbers_and_count(df, order_by, output_col)[0]


def add_row_numbers_and_count(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Return the result of `add_row_numbers` and the total row count, without an extra scan."""
    sorted_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_IN_PARTITION} AS _place"
        )
        .drop("_origin")
    )
    slice_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=1,
    )
    row_number_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _place"
    )
    return sorted_df.withColumn(output_col, expr(row_number_expr)).drop(
        "_slice", "_place"
    ), sum(slice_sizes.values())


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_expr: str,
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value_expr` within each group, including the current row.

    `order_by` must be unique within a group. With empty `keys`, all rows form one group. Pass
    `hot_keys` to skip skew detection on `df` when they are known from a cheaper DataFrame.
    """
    scanned_df = _prefix_scan(df, keys, order_by, "sum({})", value_expr, hot_keys)
    total_expr = (
        f"coalesce(_earlier_slices, 0) + coalesce(_earlier_rows, 0) + {value_expr}"
    )
    return scanned_df.withColumn(output_col, expr(total_expr)).drop(
        "_earlier_slices", "_earlier_rows"
    )


def add_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_expr: str,
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the last non-null `value_expr` preceding each row in its group. See `add_running_total` for arguments.

    Equivalent to `lag` when the value is never null, such as a struct.
    """
    scanned_df = _prefix_scan(
        df, keys, order_by, "last({}, true)", value_expr, hot_keys
    )
    previous_expr = "coalesce(_earlier_rows, _earlier_slices)"
    return scanned_df.withColumn(output_col, expr(previous_expr)).drop(
        "_earlier_slices", "_earlier_rows"
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_template: str,
    value_expr: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Aggregate `value_expr` over the preceding rows in each row's slice, and over its group's preceding slices."""
    if hot_keys is None:
        hot_keys = find_hot_keys(df, keys)
    if not keys:
        return _scan_slices(
            _range_partition(df, order_by, hot_keys.tasks),
            keys,
            order_by,
            agg_template,
            value_expr,
        )
    non_skewed_df = df.filter(f"NOT {hot_keys.is_hot}") if hot_keys else df
    preceding_rows_agg = expr(agg_template.format(value_expr)).over(
        _build_window_spec(keys, order_by, last=-1)
    )
    scanned_df = non_skewed_df.withColumns(
        {"_earlier_rows": preceding_rows_agg, "_earlier_slices": lit(None)}
    )
    if not hot_keys:
        return scanned_df
    partitioned_df = _range_partition(
        df.filter(hot_keys.is_hot), [*keys, *order_by], hot_keys.tasks
    )
    return scanned_df.unionByName(
        _scan_slices(partitioned_df, keys, order_by, agg_template, value_expr)
    )


def _range_partition(df: DataFrame, order_by: SortOrder, num_tasks: int) -> DataFrame:
    """Add a `_slice` ID that is non-decreasing in sort order, and put each slice in its own partition."""
    num_partitions = max(2, min(num_tasks, get_shuffle_partitions(df.sparkSession)))
    partitioned_df = df.repartitionByRange(num_partitions, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    return partitioned_df.repartitionById(num_partitions, "_slice")


def _scan_slices(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_template: str,
    value_expr: str,
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    agg_expr = expr(agg_template.format(value_expr))
    # Range boundaries are sampled, so checkpoint to ensure both reads below see the same slices.
    scanned_df = checkpoint(
        partitioned_df.withColumns(
            {
                "_earlier_rows": agg_expr.over(
                    _build_window_spec(slice_keys, order_by, last=-1)
                ),
                "_so_far": agg_expr.over(
                    _build_window_spec(slice_keys, order_by, last=0)
                ),
                "_is_last": lead(lit(False), 1, True).over(
                    Window.partitionBy(*slice_keys).orderBy(*order_by)
                ),
            }
        )
    ).withColumn("_slice_id", struct(*slice_keys))
    preceding_slices_agg = expr(agg_template.format("_so_far")).over(
        _build_window_spec(keys, ["_slice"], last=-1)
    )
    prefixes_df = scanned_df.filter("_is_last").select(
        "_slice_id", preceding_slices_agg.alias("_earlier_slices")
    )
    # Safe to broadcast: one row per group slice, bounded by the number of shuffle partitions plus hot keys.
    return scanned_df.join(broadcast(prefixes_df), "_slice_id").drop(
        "_slice", "_slice_id", "_so_far", "_is_last"
    )


def _build_window_spec(
    keys: Sequence[str], order_by: SortOrder, last: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last)
    )
