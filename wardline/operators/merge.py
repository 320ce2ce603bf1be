"""Upserts between two DataFrames that each have one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.operators.frames import stack


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    update_condition: str = "true",
    audit_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace or insert whole rows of `target_df` by key, including null values. Rows are never deleted.

    A matched row is replaced only if `update_condition`, a predicate on the `incoming` and `previous` structs, is true.
    Columns missing from either side are filled with null. Returns all columns, `previous`, and `merge_action`:
    kept, inserted, updated, or unchanged if the rows are equal apart from `audit_cols`.
    """
    schema = stack([target_df, updates_df]).schema.toNullable()
    value_cols = [name for name in schema.names if name not in keys]
    row_struct = f"struct({', '.join(value_cols)})"
    previous_df, incoming_df = (df.to(schema) for df in (target_df, updates_df))
    joined_df = previous_df.selectExpr(*keys, f"{row_struct} AS previous").join(
        incoming_df.selectExpr(*keys, f"{row_struct} AS incoming"), list(keys), "full"
    )
    is_unchanged = " AND ".join(
        f"previous.{name} <=> incoming.{name}"
        for name in value_cols
        if name not in audit_cols
    )
    action_expr = f"""CASE
        WHEN previous IS NULL THEN 'inserted'
        WHEN incoming IS NULL OR ({update_condition}) IS NOT TRUE THEN 'kept'
        WHEN {is_unchanged} THEN 'unchanged'
        ELSE 'updated'
    END"""
    merge_exprs = (
        (
            name
            if name in keys
            else f"IF(merge_action = 'kept', previous.{name}, incoming.{name}) AS {name}"
        )
        for name in schema.names
    )
    return joined_df.selectExpr("*", f"{action_expr} AS merge_action").selectExpr(
        *merge_exprs, "merge_action", "previous"
    )
