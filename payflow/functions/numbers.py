"""Numeric parsing, rounding and rate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payflow.functions.text import col_of, strip

AMOUNT_TYPE = "decimal(18,4)"
_PLAIN_DECIMAL = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"
_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_amount(c: str | Column) -> Column:
    """Stripped text read as a plain decimal (no grouping, exponent or junk)."""
    v = strip(c)
    return F.when(v.rlike(_PLAIN_DECIMAL), v.try_cast(AMOUNT_TYPE))


def parse_attempt(c: str | Column, allowed=(1, 2, 3)) -> Column:
    """Attempt number when the stripped text is a number equal to an allowed value.

    '2.0' reads as 2; '2.5', '2d' and 'x' give null. The regex guard keeps
    Java-style suffixes such as '2d' away from the double cast.
    """
    v = strip(c)
    d = F.when(v.rlike(_NUMBER), v.try_cast("double"))
    return F.when(d.isin([float(a) for a in allowed]), d.cast("int"))


def round2(x: str | Column) -> Column:
    """Round a double to 2 places as round(x * 100) / 100, halves away from zero.

    Rounding the scaled binary double (rather than its decimal text) matches
    what SQL engines that round doubles natively return.
    """
    return F.round(col_of(x).cast("double") * F.lit(100.0), 0) / F.lit(100.0)


def pct(n: str | Column, d: str | Column) -> Column:
    """n as a percentage of d in double arithmetic, rounded to 2 places; null when d = 0."""
    return round2(F.try_divide(col_of(n).cast("double") * F.lit(100.0), col_of(d).cast("double")))


def ratio(n: str | Column, d: str | Column) -> Column:
    """Unrounded n / d in double arithmetic; null when d is 0 or null."""
    return F.try_divide(col_of(n).cast("double"), col_of(d).cast("double"))
