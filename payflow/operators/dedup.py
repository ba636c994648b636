"""Keep one row per key: the earliest by a time column, ties broken by the rest.

The ordering is total (time nulls last, then every other column nulls
last), so the winner does not depend on partitioning or arrival order.

`row_number() == 1` lets Catalyst insert a partial WindowGroupLimit before
the shuffle, so each map task forwards at most one row per key and a key
holding a large share of the rows (such as the null-key group) does not
land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def copy_order(time_col: str | Column, tie_cols: list[str]) -> list[Column]:
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return [t.asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_cols]


def rank_copies(df: DataFrame, key: str | list[str], order: list[Column], name: str = "copy_rank") -> DataFrame:
    """Number the copies of each key from 1 in `order` (null keys form one group)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order)))


def first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row of each key in `order`; null keys form one group."""
    rn = "__copy_rank"
    return rank_copies(df, key, order, rn).filter(F.col(rn) == 1).drop(rn)


def losing_copies(df: DataFrame, winners: DataFrame) -> DataFrame:
    """Rows of `df` that lost the one-row-per-key choice, repeats kept.

    A multiset difference: exact copies of a winner appear once less than in
    the input. It groups on all columns, so no key is gathered into one task.
    """
    return df.exceptAll(winners.select(*df.columns))
