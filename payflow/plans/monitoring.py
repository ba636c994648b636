"""Monitoring jobs over the payment tables: hotspots, restated figures, repeated payments, peers and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payflow.functions import micros_between, pct, ratio
from payflow.functions.times import MICROS_PER_SECOND
from payflow.operators import reports as rep
from payflow.operators.history import events_by_knowledge
from payflow.operators.hotspots import frequent_outcomes
from payflow.operators.peers import share_of_lower_peers
from payflow.operators.windows import with_previous
from payflow.plans.common import clean_layer, use_utc
from payflow.schemas import EVENTS
from payflow.sources.raw import raw_table_path, read_raw

TRAITS = ["type", "currency", "origin_country", "destination_country", "sector", "contract_tier", "hour"]


def failure_hotspots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Combinations of up to three traits under which payments fail more than twice as often as overall."""
    clients, events, _ = clean_layer(spark, raw_dir).tables()
    own = ["client_id", *TRAITS[:4], "hour"]
    # Counting per client first leaves little of a busy client to the join.
    per_client = events.withColumn("hour", F.hour("created_at")).groupBy(*own).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "failed").alias("failed_events")
    )
    joined = per_client.join(clients.select("client_id", "sector", "contract_tier"), "client_id", "left")
    counts = joined.fillna("unknown", subset=["sector", "contract_tier"]).groupBy(*TRAITS).agg(
        F.sum("events").alias("events"), F.sum("failed_events").alias("failed_events")
    )
    return frequent_outcomes(counts, TRAITS, "events", "failed_events")


def report_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each day's events, volume and failures as known one day after the day ended, and in the end."""
    use_utc(spark)
    known = events_by_knowledge(read_raw(spark, raw_table_path(raw_dir, EVENTS), EVENTS))

    def figures(flag: str) -> dict[str, Column]:
        failed = F.count_if(F.col(flag) & (F.col("status") == "failed"))
        volume = F.coalesce(F.sum(F.when(F.col(flag), F.col("amount"))).cast("double"), F.lit(0.0))
        return {"events": F.count_if(flag), "volume": volume, "failed": failed}

    early, final = figures("early"), figures("final")
    columns = [f[m].alias(f"{name}_{m}") for m in early for name, f in (("early", early), ("final", final))]
    return known.groupBy("event_date").agg(*columns)


ALIKE = ["client_id", "type", "amount", "currency", "origin_country", "destination_country"]


def suspected_double_payments(spark: SparkSession, raw_dir: str, hours: int = 24) -> DataFrame:
    """Payments that follow an alike one (same client, direction, amount, currency and corridor) within a day."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    paid = events.filter((F.col("amount") > 0) & (F.col("status") != "failed"))
    before = {"previous_event_id": "event_id", "previous_created_at": "created_at"}
    paired = with_previous(paid.select("event_id", "created_at", *ALIKE), ALIKE, "created_at", ["event_id"], before)
    apart = micros_between("previous_created_at", "created_at") / F.lit(MICROS_PER_SECOND)
    return paired.withColumn("seconds_apart", apart).filter(F.col("seconds_apart") <= hours * 3600).select(
        "event_id", "previous_event_id", "client_id", "type", "amount", "currency", "seconds_apart"
    )


def client_peer_benchmark(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where each active client stands among the clients of its sector and contract tier."""
    summary = rep.client_summary(*clean_layer(spark, raw_dir).tables_with_totals()).filter("total_events > 0")
    measures = {
        "volume_percentile": "total_volume",
        "fail_rate_percentile": "fail_rate",
        "delay_percentile": "avg_delay_hours",
        "retry_rate_percentile": "retry_rate",
    }
    return share_of_lower_peers(summary, "client_id", ["sector", "contract_tier"], measures)


def retry_attempt_latency(spark: SparkSession, raw_dir: str, band_minutes: int = 15) -> DataFrame:
    """Per attempt number and latency band: retries, their mean wait since the attempt before, and successes."""
    _, events, retries = clean_layer(spark, raw_dir).tables_with_totals()
    before = {"previous_time": "retry_time"}
    ordered = with_previous(retries, ["original_event_id"], "retry_time", ["retry_attempt", "retry_id"], before)
    created = events.filter("retries > 0").select(F.col("event_id").alias("original_event_id"), "created_at")
    waits = ordered.join(created, "original_event_id").withColumn(
        "micros", micros_between(F.coalesce("previous_time", "created_at"), "retry_time")
    )
    below = F.pmod(F.col("micros"), F.lit(band_minutes * 60_000_000))
    band = (F.col("micros") - below) / F.lit(60_000_000)
    n, successes = F.count(F.lit(1)), F.count_if(F.col("retry_status") == "success")
    mean = F.sum(F.col("micros").cast("decimal(38,0)")).cast("double") / n / F.lit(60 * MICROS_PER_SECOND)
    return waits.groupBy("retry_attempt", band.cast("long").alias("band_start_minutes")).agg(
        n.alias("retries"), mean.alias("avg_latency_minutes"), successes.alias("successes"), pct(successes, n).alias("success_rate")
    )


def client_status_drift(spark: SparkSession, raw_dir: str, sharp: float = 25.0, min_events: int = 20) -> DataFrame:
    """Each client's weekly status mix and how far it moved since the client's last active week."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    statuses = ["completed", "failed", "processing", "created", "unknown"]
    week = F.to_date(F.date_trunc("week", "created_at"))
    weekly = events.groupBy("client_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(F.col("status") == s).alias(s) for s in statuses]
    )
    last = Window.partitionBy("client_id").orderBy("week_start")  # one row per week
    moved = sum((F.abs(ratio(s, "events") - ratio(F.lag(s).over(last), F.lag("events").over(last))) for s in statuses), F.lit(0.0))
    out = weekly.withColumns({"drift": F.round(moved * 50.0, 6), "earlier": F.lag("events").over(last)})
    enough = (F.col("events") >= min_events) & (F.col("earlier") >= min_events)
    return out.select(
        "client_id",
        "week_start",
        "events",
        *[pct(s, "events").alias(f"{s}_share") for s in statuses],
        "drift",
        F.coalesce((F.col("drift") >= sharp) & enough, F.lit(False)).alias("sharp_change"),
    )


def client_currency_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per client and currency: events, amount and its share of the client's volume; nothing is converted."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    amount = F.coalesce(F.sum("amount").cast("decimal(38,4)"), F.lit(0).cast("decimal(38,4)"))
    out = events.groupBy("client_id", "currency").agg(F.count(F.lit(1)).alias("events"), amount.alias("total_amount"))
    volume = F.sum("total_amount").over(Window.partitionBy("client_id"))  # one row per currency
    share = F.try_divide(F.col("total_amount").cast("double") * 100.0, volume.cast("double"))
    return out.withColumn("volume_share", share)


def error_code_by_corridor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failed events per corridor and error code, as shares of the corridor's events and of all events."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    corridor = ["origin_country", "destination_country"]
    counts = events.groupBy(*corridor, F.when(F.col("status") == "failed", F.col("error_code")).alias("error_code")).agg(
        F.count(F.lit(1)).alias("failed_events")
    )
    # From here on rows are bounded by corridors and codes.
    everything = counts.agg(F.sum("failed_events")).scalar()
    n_corridor = F.sum("failed_events").over(Window.partitionBy(*corridor))
    n_code = F.sum("failed_events").over(Window.partitionBy("error_code"))
    out = counts.withColumns({"corridor_events": n_corridor, "of_code": n_code}).filter("error_code is not null")
    return out.select(
        *corridor,
        "error_code",
        "failed_events",
        "corridor_events",
        pct("failed_events", "corridor_events").alias("corridor_rate"),
        pct(F.col("of_code"), everything).alias("overall_rate"),
    )
