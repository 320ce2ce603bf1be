"""SQL expressions that normalize names and ids for comparison."""

from string import ascii_lowercase, ascii_uppercase


def normalize_text(text: str) -> str:
    """Remove spaces and uppercase ASCII letters. Accented letters keep their case."""
    return f"translate({text}, '{ascii_lowercase} ', '{ascii_uppercase}')"


def normalize_numeric_id(raw_id: str) -> str:
    """Strip leading zeros from an all-digit id, keeping at least one digit. Other ids are unchanged."""
    return rf"regexp_replace({raw_id}, r'^0+(?=\d+\z)', '')"


def strip_id_padding(raw_id: str) -> str:
    """Trim surrounding spaces from an id, then strip all leading zeros."""
    return f"trim(LEADING '0' FROM trim(BOTH ' ' FROM {raw_id}))"
