"""The two headline reports: per-client summary and hourly event series.

Both aggregate first and join afterwards: event measures come straight from
the scan in one `groupBy().agg()` with map-side partial aggregation, so the
busiest client or hour is combined before the shuffle, and only the events
that were retried meet their retries. The
client-level and hour-level results are small relative to the events and
are joined last; adaptive execution picks a broadcast at run time when
their measured size allows it.

Volume adds every currency and status together, `unknown` rows stay in the
denominators, and completion delay takes any status and may be negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.functions import hour_start, micros_between, pct, round2
from payflow.functions.times import MICROS_PER_HOUR
from payflow.operators.retries import retried_events

CLIENT_SUMMARY_COLUMNS = [
    "client_id",
    "client_name",
    "sector",
    "contract_tier",
    "sign_up_date",
    "total_events",
    "total_volume",
    "avg_transaction_amount",
    "completed_events",
    "failed_events",
    "processing_events",
    "created_events",
    "total_retries",
    "successful_retries",
    "failed_retries",
    "pay_in_ratio",
    "pay_out_ratio",
    "fail_rate",
    "avg_delay_hours",
    "retry_rate",
]

EVENT_TIME_SERIES_COLUMNS = [
    "transaction_date",
    "transaction_hour",
    "timestamp",
    "total_events",
    "total_volume",
    "pay_in_volume",
    "pay_out_volume",
    "pay_in_count",
    "pay_out_count",
    "failure_rate",
    "pay_in_ratio",
    "completed_count",
    "failed_count",
    "processing_count",
    "events_with_retries",
    "total_retries",
    "successful_retries",
    "retry_rate",
]


def mean_delay_hours(created: str = "created_at", completed: str = "completed_at") -> Column:
    """Mean of completed - created in hours over rows having both.

    Delays are summed as exact microseconds in a decimal, so the mean does not
    depend on summation order and cannot overflow.
    """
    micros = micros_between(created, completed).cast("decimal(38,0)")
    total = F.sum(micros)
    n = F.count(micros)
    return F.try_divide(total.cast("double"), n.cast("double")) / F.lit(MICROS_PER_HOUR)


def client_measures(events: DataFrame, retries: DataFrame, key: str = "client_id") -> DataFrame:
    """All per-client event and retry measures; retry counts are null for clients without retries."""
    status = F.col("status")
    n = F.count(F.lit(1))
    volume = F.sum("amount").cast("double")
    measures = events.groupBy(key).agg(
        n.alias("total_events"),
        volume.alias("total_volume"),
        F.try_divide(volume, F.count("amount").cast("double")).alias("avg_transaction_amount"),
        F.count_if(status == "completed").alias("completed_events"),
        F.count_if(status == "failed").alias("failed_events"),
        F.count_if(status == "processing").alias("processing_events"),
        F.count_if(status == "created").alias("created_events"),
        pct(F.count_if(F.col("type") == "pay_in"), n).alias("pay_in_ratio"),
        pct(F.count_if(F.col("type") == "pay_out"), n).alias("pay_out_ratio"),
        pct(F.count_if(status == "failed"), n).alias("fail_rate"),
        round2(mean_delay_hours()).alias("avg_delay_hours"),
    )
    retried = retried_events(events, retries, key).groupBy(key).agg(
        F.count(F.lit(1)).alias("retried"),
        F.sum("retries").cast("long").alias("total_retries"),
        F.sum("successful_retries").cast("long").alias("successful_retries"),
        F.sum("failed_retries").cast("long").alias("failed_retries"),
    )
    out = measures.join(retried, key, "left")
    return out.withColumn("retry_rate", pct(F.coalesce("retried", F.lit(0)), "total_events")).drop("retried")


def client_summary(clients: DataFrame, events: DataFrame, retries: DataFrame) -> DataFrame:
    """One row per clean client with volume, status mix, failure, delay and retries.

    Events of clients without an account and retries of unknown events are
    left out. Every null measure becomes 0 except `retry_rate`, which is null
    exactly when the client has no events.
    """
    measures = client_measures(events, retries)
    report = clients.select("client_id", "client_name", "sector", "contract_tier", "sign_up_date").join(
        measures, "client_id", "left"
    )
    zero_filled = [c for c in CLIENT_SUMMARY_COLUMNS[5:] if c != "retry_rate"]
    return report.fillna(0, subset=zero_filled).select(*CLIENT_SUMMARY_COLUMNS)


def sort_client_summary() -> list[Column]:
    """Largest volume first, then by client."""
    return [F.col("total_volume").desc(), F.col("client_id").asc_nulls_last()]


def directional_volume(direction: str) -> Column:
    """Sum of amounts of one direction, 0 for the others; null only if every term is null."""
    term = F.when(F.col("type") == direction, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,4)"))
    return F.sum(term).cast("double")


def event_period_measures(events: DataFrame, period: Column, name: str) -> DataFrame:
    """Event measures of the time series for each period of creation time."""
    status = F.col("status")
    n = F.count(F.lit(1))
    return events.groupBy(period.alias(name)).agg(
        n.alias("total_events"),
        F.sum("amount").cast("double").alias("total_volume"),
        directional_volume("pay_in").alias("pay_in_volume"),
        directional_volume("pay_out").alias("pay_out_volume"),
        F.count_if(F.col("type") == "pay_in").alias("pay_in_count"),
        F.count_if(F.col("type") == "pay_out").alias("pay_out_count"),
        pct(F.count_if(status == "failed"), n).alias("failure_rate"),
        pct(F.count_if(F.col("type") == "pay_in"), n).alias("pay_in_ratio"),
        F.count_if(status == "completed").alias("completed_count"),
        F.count_if(status == "failed").alias("failed_count"),
        F.count_if(status == "processing").alias("processing_count"),
    )


def retry_period_measures(retries: DataFrame, period: Column, name: str) -> DataFrame:
    """All and successful retries per period of retry time, orphans included."""
    return retries.groupBy(period.alias(name)).agg(
        F.count(F.lit(1)).alias("total_retries"),
        F.count_if(F.col("retry_status") == "success").alias("successful_retries"),
    )


def period_series(events: DataFrame, retries: DataFrame, period_of, name: str) -> DataFrame:
    """Event measures by creation period joined to retry counts by retry period.

    Periods come from the events only: retries in a period without events are
    lost, and retried events are counted in their creation period.
    """
    ev = event_period_measures(events, period_of("created_at"), name)
    retried = retried_events(events, retries, "created_at").groupBy(period_of("created_at").alias(name))
    ev = ev.join(retried.agg(F.count(F.lit(1)).alias("events_with_retries")), name, "left")
    rt = retry_period_measures(retries, period_of("retry_time"), name)
    out = ev.join(rt, name, "left").fillna(0, subset=["events_with_retries", "total_retries", "successful_retries"])
    return out.withColumn("retry_rate", pct("events_with_retries", "total_events"))


def event_time_series(events: DataFrame, retries: DataFrame) -> DataFrame:
    """One row per UTC hour with a clean event: volume, direction, status and retries."""
    out = period_series(events, retries, hour_start, "timestamp")
    out = out.withColumns(
        {
            "transaction_date": F.to_date("timestamp"),
            "transaction_hour": F.hour("timestamp").cast("long"),
        }
    )
    return out.select(*EVENT_TIME_SERIES_COLUMNS)


def daily_series(events: DataFrame, retries: DataFrame) -> DataFrame:
    """The hourly report's measures per UTC day, from event and retry rows."""
    out = period_series(events, retries, F.to_date, "transaction_date")
    return out.select(*[c for c in EVENT_TIME_SERIES_COLUMNS if c not in ("transaction_hour", "timestamp")])


def hourly_avg_delay(events: DataFrame) -> DataFrame:
    """Unrounded mean completion delay per UTC creation hour."""
    return events.groupBy(hour_start("created_at").alias("timestamp")).agg(
        mean_delay_hours().alias("avg_delay_hours")
    )
