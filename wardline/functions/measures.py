"""SQL expressions that map measure ids to short codes and condition names."""

from wardline.functions.sql import map_literals, is_in

# The prefix and suffix of a published measure id, and the six measure codes with their condition names.
ID_PREFIX = "READM-30-"
ID_SUFFIX = "-HRRP"
CONDITION_NAMES = {
    "AMI": "Heart attack",
    "CABG": "Coronary artery bypass graft surgery",
    "COPD": "Chronic obstructive pulmonary disease",
    "HF": "Heart failure",
    "HIP-KNEE": "Hip/knee replacement",
    "PN": "Pneumonia",
}

CODES_BY_STANDARD_ID = {
    f"{ID_PREFIX}{code}{ID_SUFFIX}": code for code in CONDITION_NAMES
}


def is_standard(measure_id: str) -> str:
    """Check whether the id is one of the six that the warehouse accepts. Never returns null."""
    return f"coalesce({is_in(measure_id, CODES_BY_STANDARD_ID)}, false)"


def measure_code(measure_id: str) -> str:
    """Extract the code from any measure id by stripping the prefix and then the suffix, each at most once."""
    return rf"regexp_replace(regexp_replace({measure_id}, '^{ID_PREFIX}', ''), r'{ID_SUFFIX}\z', '')"


def standard_code(measure_id: str) -> str:
    """Look up the code for an id known to be standard, avoiding the regex cost of `measure_code`."""
    return map_literals(measure_id, CODES_BY_STANDARD_ID)


def condition_name(code: str) -> str:
    """Return the condition name for a measure code, or null for an unknown code."""
    return map_literals(code, CONDITION_NAMES)
