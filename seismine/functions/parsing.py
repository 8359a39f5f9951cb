"""Column expressions that turn catalog text into typed values, or NULL when a value is invalid.

All of them are built-in expressions (regular expressions and ``try_cast``), so decoding stays in
whole-stage generated code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number between optional white space: optional sign, digits with an optional
# fraction (or a bare fraction), and an optional exponent. "NaN", "Infinity", "7,5" and "4.5.1"
# do not match.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An integer written with digits only and an optional sign; "2020.0" does not match.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def strip(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs and line breaks)."""
    return F.trim(col, F.lit(" \t\n\r\f\u000b"))


def finite_double(col: Column) -> Column:
    """Parse text as a finite double; NULL for empty, non-numeric, NaN or infinite values.

    One pattern match per value decides validity; the cast (which ignores surrounding white
    space) then cannot yield NaN, and only an exponent too large gives an infinity.
    """
    value = strip(col).try_cast("double")
    return F.when(col.rlike(DECIMAL_PATTERN), F.when(F.abs(value) < F.lit(float("inf")), value))


def plain_int(col: Column) -> Column:
    """Parse text as a 32-bit integer of digits; NULL for anything else, including overflow."""
    return F.when(col.rlike(INTEGER_PATTERN), strip(col).try_cast("int"))


def is_finite(col: Column) -> Column:
    """True when a double column holds a finite, non-NULL number."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))
