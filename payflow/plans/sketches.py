"""Approximate and sampled measures with bounded memory per task.

These use Spark's mergeable summaries: Greenwald-Khanna quantile summaries
for percentiles, a frequent-items summary for heavy hitters and, where the
groups are large, HyperLogLog++ for distinct counts. Each summary is built
per partition and merged, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.functions import hour_start, hours_between
from payflow.plans.common import clean_layer

QUANTILE_ACCURACY = 10_000


def approx_distinct_clients_by_hour(spark: SparkSession, raw_dir: str, rsd: float | None = None) -> DataFrame:
    """Events and the number of distinct client ids per UTC creation hour.

    By default the count comes from a two-step aggregation: (hour, client)
    pairs are combined map-side and then counted per hour. That is exact and
    costs one shuffle of distinct pairs, which is small because an hour holds
    few clients compared with its events. A HyperLogLog++ sketch (`rsd` set)
    has no shuffle of pairs but, in hours with a handful of clients, a single
    register collision already exceeds a 10% error, so it is only offered
    for hours with very many clients.
    """
    _, events, _ = clean_layer(spark, raw_dir).tables()
    hour = hour_start("created_at").alias("timestamp")
    if rsd is not None:
        return events.groupBy(hour).agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("client_id", rsd).cast("double").alias("approx_clients"),
        )
    pairs = events.groupBy(hour, "client_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("timestamp").agg(
        F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).cast("double").alias("approx_clients")
    )


def approx_amount_quantiles_by_client(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per client id."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    priced = events.filter(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = priced.groupBy("client_id").agg(F.count(F.lit(1)).alias("amounts"), q.alias("__q"))
    return g.select(
        "client_id",
        "amounts",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def approx_delay_percentiles_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 95th percentile completion delay (hours) per event type."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    both = events.filter(F.col("created_at").isNotNull() & F.col("completed_at").isNotNull())
    delay = hours_between("created_at", "completed_at")
    q = F.percentile_approx(delay, [0.5, 0.95], QUANTILE_ACCURACY)
    g = both.groupBy("type").agg(F.count(F.lit(1)).alias("events_with_delay"), q.alias("__q"))
    return g.select(
        "type", "events_with_delay", F.col("__q")[0].alias("p50_delay_hours"), F.col("__q")[1].alias("p95_delay_hours")
    )


def heavy_hitter_clients(
    spark: SparkSession, raw_dir: str, min_share: float = 0.01, floor_share: float = 0.005
) -> DataFrame:
    """Clients sending at least `min_share` of all events, found with bounded memory.

    A frequent-items pass with support `floor_share` keeps at most
    1 / floor_share candidates per partition and returns a superset of the
    clients above that share. The candidates (a list with that proven bound)
    are broadcast, their events counted exactly, and clients at or above the
    midpoint between the two shares reported: every client at `min_share`
    appears and none below `floor_share` does.
    """
    _, events, _ = clean_layer(spark, raw_dir).tables()
    ids = events.select("client_id")
    candidates = ids.freqItems(["client_id"], support=floor_share)
    cand = candidates.select(F.explode("client_id_freqItems").alias("client_id"))
    n = ids.agg(F.count(F.lit(1))).scalar()
    counts = ids.join(F.broadcast(cand), "client_id", "left_semi").groupBy("client_id").agg(
        F.count(F.lit(1)).cast("double").alias("approx_events")
    )
    cut = (min_share + floor_share) / 2
    return counts.filter(F.col("approx_events") >= F.lit(cut) * n)


def stratified_event_sample(spark: SparkSession, raw_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of clean events, drawn within each client.

    Each event is kept when a hash of (seed, client_id, event_id) falls below
    `fraction`, so the same seed gives the same rows whatever the
    partitioning, retries or arrival order, and each client's events are
    sampled independently at the same rate.
    """
    _, events, _ = clean_layer(spark, raw_dir).tables()
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("client_id"), F.col("event_id")), F.lit(1 << 30))
    keep = bucket < F.lit(int(fraction * (1 << 30)))
    return events.filter(keep).select("event_id", "client_id", "created_at", "amount", "status")
