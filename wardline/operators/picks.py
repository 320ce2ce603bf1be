"""Select the first, last or top N rows per key. All operators reduce before the shuffle, so they tolerate skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from wardline.functions.sql import identifier, aliased_columns

SortOrder = Sequence[Column | str]


def get_first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` value for each key. Tied rows must be identical.

    Each column is aggregated separately so that Spark can prune columns not used downstream.
    """
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = {name: f"min_by({identifier(name)}, _order)" for name in value_cols}
    return (
        df.selectExpr("*", f"{order_by} AS _order")
        .groupBy(*keys)
        .agg(*aliased_columns(**agg_exprs))
    )


def get_last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` value for each key.

    Aggregating one struct is faster for wide rows but prevents column pruning, so select the needed columns first.
    """
    value_cols_sql = ", ".join(
        identifier(name) for name in df.columns if name not in keys
    )
    last_df = df.groupBy(*keys).agg(
        *aliased_columns(_row=f"max_by(struct({value_cols_sql}), {order_by})")
    )
    return last_df.selectExpr(*keys, "_row.*")


def get_top_n(
    df: DataFrame, order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1 in `rank_col`. The limit is applied before ranking."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark pushes limits of up to 1,000 down to each task before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_col} <= {limit}")
