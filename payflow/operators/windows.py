"""Time-window operators that stay distributed.

`trailing_sums` computes, for each row, sums over the rows whose time lies
in `[t - width, t)` (optionally within groups). A window without a partition
key would put every row in one task; instead rows are bucketed by
`floor(t / width)` and each row is also copied into the next bucket, so a
window partitioned by bucket sees everything a trailing range can reach.
The copy doubles the (already aggregated) input and spreads it over
`span / width` buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_sums(
    df: DataFrame,
    time_col: str,
    width: int,
    sums: dict[str, str],
    keys: list[str] | None = None,
    include_current: bool = False,
) -> DataFrame:
    """Add, per row, sums of columns over rows with time in [t - width, t).

    `time_col` is an integral time (for example epoch hours or day numbers).
    With `include_current`, the range is [t - width + 1, t] instead.
    `sums` maps an output name to the summed column. Output sums are null
    when no row falls in the range.
    """
    keys = keys or []
    bucket = F.floor(F.col(time_col) / F.lit(width)).cast("long")
    tagged = df.withColumn("__bucket", bucket)
    own = tagged.withColumn("__target", F.col("__bucket")).withColumn("__own", F.lit(True))
    carried = tagged.withColumn("__target", F.col("__bucket") + 1).withColumn("__own", F.lit(False))
    both = own.unionByName(carried)
    lo, hi = (-(width - 1), 0) if include_current else (-width, -1)
    w = Window.partitionBy(*keys, "__target").orderBy(F.col(time_col)).rangeBetween(lo, hi)
    out = both.withColumns({name: F.sum(F.col(c)).over(w) for name, c in sums.items()})
    return out.filter(F.col("__own")).drop("__bucket", "__target", "__own")


def with_previous(
    df: DataFrame, keys: list[str], time_col: str, tie_cols: list[str], columns: dict[str, str]
) -> DataFrame:
    """Add columns of the row before each one, within `keys` and ordered by time, then `tie_cols`.

    `columns` maps output names to columns of the earlier row; they are null for the first row of a group.
    Groups are cut by UTC day, so a busy one spreads over many tasks. Within a day the previous row is the
    one before; a day's first row takes the last row of the latest earlier day, from a table of one row per
    group and day.
    """
    day, order = "__day", [time_col, *tie_cols]
    dated = df.withColumn(day, F.to_date(time_col))
    within = Window.partitionBy(*keys, day).orderBy(*order)
    earlier = F.struct(*[F.col(c).alias(name) for name, c in columns.items()])
    rows = dated.withColumn("__previous", F.lag(earlier).over(within))
    lasts = dated.groupBy(*keys, day).agg(F.max(F.struct(*order, earlier.alias("__row"))).alias("__last"))
    carried = lasts.select(*keys, day, F.lag("__last.__row").over(Window.partitionBy(*keys).orderBy(day)).alias("__carried"))
    joined = rows.join(carried.filter("__carried is not null"), [*keys, day], "left")
    previous = joined.withColumn("__previous", F.coalesce("__previous", "__carried"))
    return previous.select(*df.columns, *[F.col(f"__previous.{name}").alias(name) for name in columns])
