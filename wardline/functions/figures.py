"""SQL expressions for exact arithmetic on published metrics, and dates independent of the session time zone."""

_SECONDS_PER_DAY = 24 * 60 * 60


def rounded_quotient(numerator: str, denominator: str, precision: int = 7) -> str:
    """Divide and round to four decimal places, half away from zero. Return null for a zero denominator.

    Decimal `/` and `avg` apply their own rounding first, which can turn 1.000049998 into 1.0001.
    Truncating the quotient to five decimal places avoids this double rounding.
    """
    truncated = (
        f"(CAST({numerator} AS DECIMAL(31,4)) * 100000 DIV ({denominator})) * 0.00001"
    )
    return f"CASE WHEN ({denominator}) <> 0 THEN CAST({truncated} AS DECIMAL({precision},4)) END"


def exact_sum(value: str) -> str:
    """Sum decimals of scale 4, using the widest type that Spark still accumulates as a long."""
    return f"sum(CAST({value} AS DECIMAL(8,4)))"


def varies(value: str) -> str:
    """Check whether a group has multiple distinct values. The variance of equal doubles may not be exactly 0."""
    return f"(min({value}) < max({value}))"


def wilson_interval(successes: str, trials: str, z: float) -> tuple[str, str]:
    """Return the lower and upper bounds of the Wilson score interval for a proportion."""
    k = f"double({successes})"
    n = f"double({trials})"
    z_squared = f"{z * z!r}D"
    centre = f"{k} + {z_squared} / 2"
    margin = f"{z!r}D * sqrt({k} * ({n} - {k}) / {n} + {z_squared} / 4)"
    return (
        f"IF({successes} = 0, 0D, ({centre} - {margin}) / ({n} + {z_squared}))",
        f"IF({successes} = {trials}, 1D, ({centre} + {margin}) / ({n} + {z_squared}))",
    )


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
