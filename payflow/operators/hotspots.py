"""Groups of rows, by combinations of their traits, in which an outcome is unusually frequent.

Rows are counted once per full combination of traits. Only these counts, whose number is bounded by the
traits' values, are copied into every smaller combination (grouping sets), so the work on many events is one
aggregation with map-side combine.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.functions import ratio


def frequent_outcomes(
    counts: DataFrame, traits: list[str], total: str, hits: str, most_traits: int = 3, min_rows: int = 100, times: int = 2
) -> DataFrame:
    """Combinations of one to `most_traits` traits whose share of hits is over `times` the overall one.

    `counts` has a row per combination of all `traits` (never null) with the number of rows and of hits.
    Shares are compared as whole products, without rounding. Returns conditions (`a=1 & b=2`, in the order
    of `traits`), trait_count, `total`, `hits` and lift, the group's share divided by the overall one.
    """
    sets = [s for n in range(most_traits + 1) for s in combinations(traits, n)]
    fixed = [F.when(F.grouping(t) == 0, F.concat(F.lit(f"{t}="), F.col(t).cast("string"))) for t in traits]
    groups = counts.groupingSets(sets, *traits).agg(
        F.array_compact(F.array(*fixed)).alias("fixed"), F.sum(total).alias(total), F.sum(hits).alias(hits)
    )
    overall = counts.agg(F.struct(F.sum(total).alias("all_rows"), F.sum(hits).alias("all_hits"))).scalar()
    groups = groups.withColumn("__overall", overall).select("*", "__overall.*")

    def product(a: str, b: str):
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")

    often = product(hits, "all_rows") > product("all_hits", total) * F.lit(times)
    return groups.filter((F.size("fixed") > 0) & (F.col(total) >= min_rows) & often).select(
        F.array_join("fixed", " & ").alias("conditions"),
        F.size("fixed").alias("trait_count"),
        total,
        hits,
        (ratio(hits, total) / ratio("all_hits", "all_rows")).alias("lift"),
    )
