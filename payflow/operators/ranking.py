"""Ranking within groups without gathering a group into one task.

`rank_within` numbers rows inside groups in a total order. A plain window
would sort each group in a single task, which fails when one group holds a
large share of the data. Instead the rows are range-partitioned on
(group, order), which splits a big group over several tasks; each task
numbers its slice, a small table of slice sizes per (task, group) gives each
slice its offset, and a join adds the offset back. The slice table has at
most one row per task and group, so its size is bounded by the partition
count, not by the data. The sliced rows are checkpointed (to the session's
checkpoint directory) so that every later use sees the same slices.

`top_k_within` keeps the first k rows per group; `row_number() <= k` lets
Catalyst limit each group map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__slice"
_LOCAL = "__local_rank"
_OFFSET = "__offset"


def rank_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    name: str = "rank",
    running_sums: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add `name`, the 1-based row number within `keys` in `order` (a total order).

    `running_sums` maps an output name to a numeric column; each output is the
    sum of that column over the group's rows up to and including this one.
    """
    running_sums = running_sums or {}
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn(
        _PID, F.spark_partition_id()
    )
    w = Window.partitionBy(_PID, *keys).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn(_LOCAL, F.row_number().over(w)).withColumns(
        {f"__run_{o}": F.sum(c).over(running) for o, c in running_sums.items()}
    )
    # The slice of a row comes from a sampled range partitioning; checkpointing
    # fixes it once, so the slice sizes and the rows cannot disagree when a
    # stage is recomputed (after a lost executor or in a second branch).
    local = local.checkpoint(eager=True)
    slices = local.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(f"__tot_{o}") for o, c in running_sums.items()]
    )
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        _PID,
        *keys,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET),
        *[F.sum(f"__tot_{o}").over(before).alias(f"__off_{o}") for o in running_sums],
    )
    lo, of = local.alias("__l"), offsets.alias("__o")
    on = reduce(lambda a, b: a & b, [F.col(f"__l.{c}").eqNullSafe(F.col(f"__o.{c}")) for c in [_PID, *keys]])
    return lo.join(of, on, "inner").select(
        *[F.col(f"__l.{c}").alias(c) for c in df.columns],
        (F.col(f"__l.{_LOCAL}") + F.col(f"__o.{_OFFSET}")).alias(name),
        *[
            (F.col(f"__l.__run_{o}") + F.coalesce(F.col(f"__o.__off_{o}"), F.lit(0))).alias(o)
            for o in running_sums
        ],
    )


def top_k_within(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first `k` rows of each group in `order`, numbered 1..k as `name`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def max_before(df: DataFrame, order_col: str, value_col: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add `name`: the largest `value_col` among rows with a strictly smaller `order_col`.

    Works like `rank_within` without groups: rows are first reduced to one
    per distinct `order_col` value, range-partitioned, given a running
    maximum within each slice plus the maximum of all earlier slices, and
    joined back. Null when no earlier row has a value.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("__v"))
    ranged = per_key.repartitionByRange(n, F.col(order_col)).withColumn(_PID, F.spark_partition_id())
    earlier_in_slice = Window.partitionBy(_PID).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__in_slice", F.max("__v").over(earlier_in_slice)).checkpoint(eager=True)
    slices = local.groupBy(_PID).agg(F.max("__v").alias("__slice_max"))
    earlier_slices = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(_PID, F.max("__slice_max").over(earlier_slices).alias("__carried"))
    keyed = local.join(offsets, _PID, "inner").select(
        order_col, F.greatest(F.col("__in_slice"), F.col("__carried")).alias(name)
    )
    return df.join(keyed, order_col, "left")
