"""Validate raw rows and split them into accepted and rejected DataFrames.

Each output scans the input independently, which is cheaper than materializing a shared typed copy.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from wardline.layouts import HOSPITALS, RESULTS, Layout
from wardline.operators.cleaning import keep, raw_column_exprs, raw_name
from wardline.plans.cleaning import cast_hospitals, cast_results
from wardline.plans.rules import (
    HOSPITAL_RULES,
    IS_LOADABLE,
    RESULT_RULES,
    violated_rules_expr,
    satisfies_all,
)

# Tables where jobs write rejected results.
QUARANTINE = "quarantine"
REJECTED_RESULTS = "rejected_results"


class ValidationResult(NamedTuple):
    """Each input row is in exactly one of `accepted` (typed values) or `rejected` (raw values plus `reasons`)."""

    accepted: DataFrame
    rejected: DataFrame


def validate_results(raw: DataFrame, accept: str = IS_LOADABLE) -> ValidationResult:
    """Split raw results by evaluating the `accept` predicate on their typed values."""
    return _split_by_validity(raw, cast_results(raw), RESULTS, RESULT_RULES, accept)


def validate_hospitals(raw: DataFrame) -> ValidationResult:
    """Split raw hospital rows by whether they violate any rule."""
    return _split_by_validity(
        raw,
        cast_hospitals(raw),
        HOSPITALS,
        HOSPITAL_RULES,
        satisfies_all(HOSPITAL_RULES),
    )


def _split_by_validity(
    raw: DataFrame, typed: DataFrame, layout: Layout, rules: dict[str, str], accept: str
) -> ValidationResult:
    metadata_columns = [name for name in raw.columns if name not in layout.columns]
    return ValidationResult(
        keep(typed, accept).drop("has_malformed", *map(raw_name, layout.columns)),
        keep(typed, f"NOT ({accept})").selectExpr(
            *metadata_columns,
            *raw_column_exprs(layout),
            f"{violated_rules_expr(rules)} AS reasons",
        ),
    )
