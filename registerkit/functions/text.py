"""Text normalisation expressions for addresses, region names and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode whitespace (Unicode White_Space, which includes U+00A0).
_WHITESPACE_RUN = r"(?U)\s+"
# Anything that is neither a letter nor a digit separates description terms.
_TERM_SEPARATOR = r"[^\p{L}\p{N}]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def collapse_whitespace(col: Column | str) -> Column:
    """Replace every run of whitespace (U+00A0 included) with one space."""
    return F.regexp_replace(_c(col), _WHITESPACE_RUN, " ")


def normalize_address(col: Column | str) -> Column:
    """Lower-case, collapse whitespace runs to one space and trim: ``A  b `` gives ``a b``."""
    return F.nullif(F.btrim(collapse_whitespace(F.lower(_c(col))), F.lit(" ")), F.lit(""))


def fold_name(col: Column | str) -> Column:
    """Lower-case and collapse whitespace runs, for case-insensitive name matching."""
    return collapse_whitespace(F.lower(_c(col)))


def terms(col: Column | str) -> Column:
    """Lower-cased terms of a text, split at every non-letter, non-digit character."""
    pieces = F.split(F.lower(_c(col)), _TERM_SEPARATOR)
    return F.filter(pieces, lambda t: t != F.lit(""))
