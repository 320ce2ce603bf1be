"""Validation rules for typed rows, shared by the quality gate, the quarantine and the loads."""

from wardline.functions.measures import is_standard
from wardline.functions.sql import any_of
from wardline.layouts import HOSPITALS
from wardline.operators.cleaning import malformed

FACT_KEY = ("facility_id", "measure_id", "start_date")

# The latest feed record has the highest version. A null `issued_at` sorts first.
VERSION_EXPR = "struct(issued_at, record_id)"


def is_penalized(ratio: str = "excess_readmission_ratio") -> str:
    """Build a predicate for excess readmissions. This is a proxy for the peer-based payment rule."""
    return f"({ratio} > 1.0000)"


def rate_out_of_range(rate: str) -> str:
    """Build a predicate for a percentage below 0 or above 100."""
    return f"({rate} < 0 OR {rate} > 100)"


# Maps each rule name to its violation predicate. A predicate that evaluates to null is not a violation.
RESULT_RULES = {
    "malformed": "has_malformed",
    "facility": "facility_id IS NULL",
    "measure": f"NOT {is_standard('measure_id')}",
    "window": "(start_date < end_date) IS NOT TRUE",
    "bucket": "int(number_of_readmissions IS NOT NULL) + int(is_suppressed) + int(NOT is_reported) <> 1",
    "incomplete": "is_reported AND (predicted_readmission_rate IS NULL OR expected_readmission_rate IS NULL)",
    "ratio": "excess_readmission_ratio <= 0",
    "rate": any_of(
        map(
            rate_out_of_range,
            ("predicted_readmission_rate", "expected_readmission_rate"),
        )
    ),
    "discharges": "number_of_discharges < 0",
    "readmissions": "number_of_readmissions > number_of_discharges",
}


def violates_any(*rule_names: str) -> str:
    """Build a predicate for results that violate any of the named rules. Never evaluates to null."""
    return any_of(RESULT_RULES[name] for name in rule_names)


def satisfies_all(rules: dict[str, str]) -> str:
    """Build a predicate for rows that violate none of the rules. Never evaluates to null."""
    return f"NOT {any_of(rules.values())}"


def violated_rules_expr(rules: dict[str, str]) -> str:
    """Build an expression for the comma-separated names of a row's violated rules, empty if there are none."""
    name_exprs = (
        f"IF({predicate}, '{name}', NULL)" for name, predicate in rules.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


# A loadable result conforms to the fact table schema. It may still violate the range and bucket rules.
IS_LOADABLE = f"(NOT {violates_any('malformed', 'facility', 'measure')} AND start_date IS NOT NULL AND end_date IS NOT NULL)"

RATING_OUT_OF_RANGE = "(overall_rating < 1 OR overall_rating > 5)"
RATING_MALFORMED = malformed(
    next(field for field in HOSPITALS.fields if field.name == "overall_rating")
)
HOSPITAL_RULES = {
    "facility": "facility_id IS NULL",
    "name": "facility_name IS NULL",
    "state": "state IS NULL",
    "rating": any_of([RATING_MALFORMED, RATING_OUT_OF_RANGE]),
}
