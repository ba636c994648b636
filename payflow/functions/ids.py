"""Identifier checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payflow.functions.text import col_of

_HEX32 = r"\A[0-9a-fA-F]{32}\z"


def _uuid_digits(c: str | Column) -> Column:
    """The text without every 'urn:' and 'uuid:', the outer braces and all hyphens."""
    v = F.replace(col_of(c), F.lit("urn:"), F.lit(""))
    v = F.replace(v, F.lit("uuid:"), F.lit(""))
    v = F.regexp_replace(v, r"\A[{}]+|[{}]+\z", "")
    return F.replace(v, F.lit("-"), F.lit(""))


def is_uuid(c: str | Column) -> Column:
    """True when the text is a UUID in any accepted spelling.

    After removing every 'urn:' and 'uuid:', the outer braces and all
    hyphens, exactly 32 hex digits in any case must remain; spaces, newlines
    or any other character fail. Null input gives false.
    """
    return F.coalesce(_uuid_digits(c).rlike(_HEX32), F.lit(False))


def canonical_uuid(c: str | Column) -> Column:
    """UUIDs in lower case with hyphens after digits 8, 12, 16 and 20; other text as it is."""
    hyphens = F.regexp_replace(F.lower(_uuid_digits(c)), r"\A(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(is_uuid(c), hyphens).otherwise(col_of(c))
