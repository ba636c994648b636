"""Text cleaning expressions shared by every table.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw text that stands for a missing value in the landing exports.
NULL_TOKENS = ["", "NULL", "null", "NaN", "nan"]

# Characters that Python's str.strip() and str.split() treat as whitespace:
# ASCII tab to carriage return, the file/group/record/unit separators, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. Written out so Java and RE2 regex engines agree.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same characters as a plain string, for trimming without a regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column) -> Column:
    """Null for the landing system's null-like tokens, the text otherwise."""
    c = col_of(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def strip(c: str | Column) -> Column:
    """Remove all outer Unicode whitespace (Spark's trim only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def enum(c: str | Column, allowed: Iterable[str], fallback: str = "unknown") -> Column:
    """Lower-cased stripped value when it is one of `allowed`, else `fallback`."""
    v = F.lower(strip(c))
    return F.when(v.isin(list(allowed)), v).otherwise(F.lit(fallback))


def fixed_code(c: str | Column, length: int, fallback: str) -> Column:
    """Upper-cased stripped value when it has exactly `length` characters."""
    v = F.upper(strip(c))
    return F.when(F.length(v) == length, v).otherwise(F.lit(fallback))


def title_case(c: str | Column) -> Column:
    """A letter is upper-case when not preceded by a letter, lower-case otherwise.

    Splitting in front of every letter that follows a non-letter leaves pieces
    that start with their only capital, so `initcap` per piece gives the
    Python-style result: o'neil -> O'Neil, 3m -> 3M.
    """
    pieces = F.split(col_of(c), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def clean_company_name(c: str | Column) -> Column:
    """Runs of . _ , - become a space, whitespace collapses, strip, title case."""
    v = F.regexp_replace(col_of(c), r"[._,\-]+", " ")
    v = F.regexp_replace(v, f"{WHITESPACE_CLASS}+", " ")
    return title_case(strip(v))
