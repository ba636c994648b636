"""Where each member of a group stands among the others, without comparing them pair by pair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.functions import pct
from payflow.operators.ranking import rank_within


def share_of_lower_peers(df: DataFrame, key: str, groups: list[str], measures: dict[str, str]) -> DataFrame:
    """For each `key`, the number of `peers` in its group and the percentage of them with a lower value.

    `measures` maps output names to numeric columns. All measures go through one pass: the members are counted
    per group, measure and distinct value, running sums over the values (split over tasks, see
    `rank_within`) say how many are lower, and members look their value up. Equal values get equal
    percentages; without peers they are null. Group columns are never null.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value")) for m, c in measures.items()])
    long = df.select(key, *groups, F.explode(values).alias("__v")).select(key, *groups, "__v.*")
    per_value = long.groupBy(*groups, "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_within(per_value, [*groups, "measure"], [F.col("value")], running_sums={"upto": "n"})
    lower = ranked.select(*groups, "measure", "value", (F.col("upto") - F.col("n")).alias("lower"))
    sizes = df.groupBy(*groups).agg((F.count(F.lit(1)) - 1).alias("peers"))
    found = long.join(lower, [*groups, "measure", "value"]).groupBy(key, *groups)
    wide = found.agg(*[F.max(F.when(F.col("measure") == m, F.col("lower"))).alias(m) for m in measures]).join(sizes, groups)
    return reduce(lambda out, m: out.withColumn(m, pct(m, "peers")), measures, wide).select(key, *groups, "peers", *measures)
