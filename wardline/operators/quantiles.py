"""Distributed exact quantiles that, unlike `percentile`, do not buffer a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardline.functions.sql import aliased_columns
from wardline.operators.lookup import lookup
from wardline.operators.ordered import add_running_total
from wardline.operators.scratch import checkpoint


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    quantiles: Mapping[str, float],
    weight_expr: str = "1",
) -> DataFrame:
    """Compute summary statistics of each group's non-null values, using `weight_expr` as a frequency weight.

    Returns `value_count`, `mean_value`, `stddev_value` (sample standard deviation), `min_value`, `max_value`,
    and one column per named quantile, linearly interpolated between the two adjacent values.
    """
    histogram_df = checkpoint(
        df.selectExpr(
            *keys, f"double({value_expr}) AS value", f"{weight_expr} AS weight"
        )
        .groupBy(*keys, "value")
        .agg(*aliased_columns(weight="sum(IF(value IS NULL, 0, weight))"))
        .filter("weight > 0")
    )
    totals_df = histogram_df.groupBy(*keys).agg(
        *aliased_columns(n="sum(weight)", mean="sum(value * weight) / sum(weight)")
    )
    cumulative_df = lookup(
        add_running_total(histogram_df, keys, ["value"], "weight", "values_so_far"),
        totals_df,
        keys,
    )
    stddev_expr = (
        "sqrt(try_divide(sum(weight * (value - mean) * (value - mean)), max(n) - 1))"
    )
    return cumulative_df.groupBy(*keys).agg(
        *aliased_columns(
            value_count="max(n)",
            mean_value="max(mean)",
            stddev_value=f"IF(max(n) > 1 AND min(value) = max(value), 0D, {stddev_expr})",
            min_value="min(value)",
            **{name: _quantile_expr(fraction) for name, fraction in quantiles.items()},
            max_value="max(value)",
        )
    )


def _quantile_expr(fraction: float) -> str:
    position = f"{fraction!r}D * (n - 1)"
    lower = f"min(IF(values_so_far > floor({position}), value, NULL))"
    upper = f"min(IF(values_so_far > ceil({position}), value, NULL))"
    interpolated = (
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
    return f"IF({lower} = {upper}, {lower}, {interpolated})"
