"""Numeric column expressions: numbers held as text, percentages, money.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Types of the order and revenue measures.
UNITS = "decimal(18,0)"
MONEY = "decimal(19,4)"
TOTAL_MONEY = "decimal(38,4)"
TOTAL_UNITS = "decimal(38,0)"

# Whole digits, optionally followed by ".0": the only readable form of a
# number imported as text (after trimming spaces).
WHOLE_NUMBER_TEXT = r"^[0-9]+(\.0)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_whole_number(c: Column | str) -> Column:
    """Read a whole number stored as text.

    Surrounding spaces are trimmed, ``'123.0'`` reads 123, blank text and NULL
    give NULL. Any other text (and numbers beyond 64 bits) also gives NULL;
    loads that must reject such text use :func:`is_unreadable_number`.
    """
    t = F.trim(_col(c))
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER_TEXT), digits.try_cast("bigint")).cast("bigint")


def is_unreadable_number(c: Column | str) -> Column:
    """True when the text is neither NULL, blank, nor a readable whole number."""
    t = F.trim(_col(c))
    return (t != F.lit("")) & text_whole_number(c).isNull()


def is_blank_text(c: Column | str) -> Column:
    """True when the text is empty after trimming spaces (NULL is not blank)."""
    return F.trim(_col(c)) == F.lit("")


def round_half_away(x: Column | str, digits: int) -> Column:
    """Round a double half away from zero, on the binary value.

    ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` rounds the double that was
    computed rather than its shortest decimal spelling, so ratios that land a
    hair below a tie are not pushed up.
    """
    x = _col(x)
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def percent(a: Column | str, b: Column | str) -> Column:
    """``a / b * 100`` as a double; NULL when either is NULL or ``b`` is 0."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return F.try_divide(a, F.when(b != 0, b)) * 100.0


def percent_2dp(a: Column | str, b: Column | str) -> Column:
    """:func:`percent` rounded half away from zero to two decimals."""
    return round_half_away(percent(a, b), 2)


def whole_units(c: Column | str) -> Column:
    """Units sold rounded half away from zero to a whole ``decimal(18,0)``."""
    return F.round(_col(c), 0).cast(UNITS)
