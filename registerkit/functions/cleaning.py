"""Column expressions that turn register text into typed values.

All of them are plain Spark SQL expressions, so they run inside whole-stage code
generation and behave the same whether ANSI mode is on or off: bad text becomes
NULL through ``try_cast`` instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from registerkit.schema import MAX_YEAR, MIN_YEAR

# Characters deleted from number text: ASCII whitespace and the no-break space.
_NUMBER_SPACES = " \t\n\x0b\f\r\u00a0"
# Building ids: optional sign, digits, optionally a dot and more digits.
_ID_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """Trim U+0020 spaces at both ends; an empty result becomes NULL.

    Tabs, no-break spaces, case and all other characters are kept.
    """
    return F.nullif(F.btrim(_c(col), F.lit(" ")), F.lit(""))


def normalize_number(col: Column | str) -> Column:
    """Delete ASCII whitespace and U+00A0, then read every comma as a decimal dot."""
    return F.translate(_c(col), f",{_NUMBER_SPACES}", ".")


def parse_double(col: Column | str) -> Column:
    """Number text to double; ``NaN`` stays NaN, anything else unreadable is NULL."""
    return normalize_number(col).try_cast("double")


def parse_truncated(col: Column | str, dtype: str = "int") -> Column:
    """Number text read as a double and truncated toward zero to ``dtype``.

    NULL when the text is not a number, is NaN, or falls outside the type's range.
    """
    return parse_double(col).try_cast(dtype)


def parse_id(col: Column | str) -> Column:
    """Building id text to a long, keeping every digit of large ids.

    Accepts an optional sign, digits, and optionally a dot followed by digits
    (``5 000 123``, ``5000123.0``); the integer part is the id. Anything else,
    and ids beyond the long range, give NULL.
    """
    digits = F.regexp_extract(normalize_number(col), _ID_PATTERN, 1)
    return digits.try_cast("long")


def null_outside(col: Column | str, low: int = MIN_YEAR, high: int = MAX_YEAR) -> Column:
    """Keep a value from ``low`` to ``high`` inclusive; anything else becomes NULL."""
    c = _c(col)
    return F.when(c.between(low, high), c)


def parse_year(col: Column | str, low: int = MIN_YEAR, high: int = MAX_YEAR) -> Column:
    """Year built: truncated number text, kept only within the plausible range."""
    return null_outside(parse_truncated(col, "int"), low, high)


def bucket_floor(col: Column | str, width: int = 10) -> Column:
    """Round down to a multiple of ``width`` (1969 gives 1960); NULL stays NULL."""
    c = _c(col)
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("int")


def is_blank_text(col: Column | str) -> Column:
    """True for NULL or text made only of U+0020 spaces (the empty string included)."""
    return blank_to_null(col).isNull()


def usable_double(col: Column | str) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)
