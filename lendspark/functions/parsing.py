"""Turning the text-coded loan fields into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fractional part.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def extract_number(col) -> Column:
    """The first run of digits as a double: ' 36 months' is 36, '10+ years' is 10,
    '< 1 year' is 1; no digits or NULL gives NULL."""
    digits = F.regexp_extract(_c(col), r"([0-9]+)", 1)
    return F.when(digits != "", digits.cast("double"))


def strip_rate(col) -> Column:
    """Rate text with surrounding white space and every trailing '%' removed."""
    trimmed = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"%+$", "")


def rate_is_valid(col) -> Column:
    """True when the stripped rate is a plain decimal number; NULL for a NULL rate."""
    return strip_rate(col).rlike(PLAIN_DECIMAL)


def parse_percent(col) -> Column:
    """Interest rate in percentage points; text that is not a plain number is NULL."""
    s = strip_rate(col)
    return F.when(s.rlike(PLAIN_DECIMAL), s.cast("double"))


def nan_to_null(col) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)


def log1p_clipped(col) -> Column:
    """ln(1 + max(x, 0)); NULL stays NULL (greatest() would turn it into 0)."""
    c = _c(col)
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c))


def parsed_loan_fields(prefix: str = "") -> dict[str, Column]:
    """The parsed numeric fields of a loan row, by output name."""
    inc = nan_to_null(prefix + "annual_inc")
    return {
        "term_months": extract_number(prefix + "term"),
        "emp_years": extract_number(prefix + "emp_length"),
        "int_rate_pct": parse_percent(prefix + "int_rate"),
        "annual_inc_clean": inc,
        "log_annual_inc": log1p_clipped(inc),
    }
