"""Strict field parsing for `::`-delimited lines, as built-in column expressions.

Everything here stays inside whole-stage codegen: no Python runs per row.
A field that fails its check becomes NULL, and callers treat a NULL in a
required field as a bad line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"
# Characters stripped around each field of a log line: space, tab, carriage return.
LINE_BLANKS = " \t\r"
# Characters stripped around a typed-in score: space and tab.
ENTRY_BLANKS = " \t"

# Optional sign and ASCII digits (range is checked by the cast).  Anchored
# with \z, since $ would also match before a final line terminator.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits, optional fraction of one or more digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = FIELD_SEPARATOR) -> Column:
    """Split on a literal separator (escaped, since `split` takes a regex)."""
    import re
    return F.split(_as_col(line), re.escape(sep))


def field(fields: Column, index: int) -> Column:
    """Zero-based field, NULL when the line is too short (never throws)."""
    return F.get(fields, index)


def strip(c: Column | str, chars: str = LINE_BLANKS) -> Column:
    """Remove the given characters from both ends."""
    return F.btrim(_as_col(c), F.lit(chars))


def strict_int(c: Column | str) -> Column:
    """Signed 32-bit integer written as optional sign and ASCII digits, else NULL."""
    c = _as_col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """Signed 64-bit integer written as optional sign and ASCII digits, else NULL."""
    c = _as_col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def strict_decimal(c: Column | str) -> Column:
    """Decimal number (sign, digits, optional fraction) as double, else NULL.

    Exponents, NaN, infinities and bare fractions such as `.5` are rejected.
    """
    c = _as_col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
