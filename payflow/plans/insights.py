"""Insight jobs over the clean layer: KPIs, retries, clients, time and risk.

Every job aggregates before it joins, keeps all measures of one grouping in
one `agg`, and uses a window only over already aggregated rows that are
bounded per partition (days of a client, hours of a day) or behind a
map-side group limit (top k).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payflow.functions import hour_start, hours_between, micros_between, pct, ratio
from payflow.functions.times import MICROS_PER_HOUR
from payflow.operators import reports as rep
from payflow.operators.quality import one_row
from payflow.operators.ranking import rank_within, top_k_within
from payflow.operators.retries import events_with_retry_totals, retried_events
from payflow.operators.sessions import session_summary
from payflow.operators.windows import trailing_sums
from payflow.plans.common import clean_layer

def is_failed() -> Column:
    return F.col("status") == "failed"


def volume_or_zero(c: str | Column = "amount") -> Column:
    """Exact sum of non-null amounts as double, 0 when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col).cast("double"), F.lit(0.0))


def _tables(spark: SparkSession, raw_dir: str):
    return clean_layer(spark, raw_dir).tables_with_totals()


# --- dashboard and pooled performance -------------------------------------


def headline_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row: events, active clients, failure rate, retried share, retry success, first-try completion."""
    clients, events, retries = _tables(spark, raw_dir)
    completed = F.count_if(F.col("status") == "completed")
    of_events = events.agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if(is_failed()).alias("failed"), completed.alias("completed")
    )
    of_retried = retried_events(events, retries, "status").agg(
        F.count(F.lit(1)).alias("retried"),
        F.sum("retries").alias("matched_retries"),
        F.sum("successful_retries").alias("matched_successes"),
        completed.alias("completed_later"),
    )
    ev = of_events.withColumn("of_retried", one_row(of_retried)).select("*", "of_retried.*")
    ev = ev.withColumn("first_try", F.col("completed") - F.col("completed_later"))
    active = clients.join(events.select("client_id").distinct(), "client_id", "left_semi").agg(
        F.count(F.lit(1))
    )
    return ev.select(
        "total_events",
        active.scalar().alias("active_clients"),
        pct("failed", "total_events").alias("fail_rate"),
        pct("retried", "total_events").alias("retried_share"),
        pct("matched_successes", "matched_retries").alias("retry_success_rate"),
        pct("first_try", "total_events").alias("first_try_success_share"),
    )


def _client_totals(events: DataFrame, retries: DataFrame) -> DataFrame:
    """Per client: events, exact volume, failed and retried events."""
    totals = events.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("volume"), F.count_if(is_failed()).alias("failed")
    )
    retried = retried_events(events, retries, "client_id").groupBy("client_id").agg(F.count(F.lit(1)).alias("retried"))
    return totals.join(retried, "client_id", "left").fillna(0, subset=["retried"])


def _pooled_performance(spark: SparkSession, raw_dir: str, attribute: str) -> DataFrame:
    clients, events, retries = _tables(spark, raw_dir)
    per_client = clients.select("client_id", attribute).join(_client_totals(events, retries), "client_id", "left")
    return per_client.groupBy(attribute).agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.col("n") > 0).alias("active_clients"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_events"),
        volume_or_zero("volume").alias("total_volume"),
        pct(F.sum("failed"), F.sum("n")).alias("fail_rate"),
        pct(F.sum("retried"), F.sum("n")).alias("retry_rate"),
    )


def sector_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Volume, failure and retry rate per client sector from pooled counts."""
    return _pooled_performance(spark, raw_dir, "sector")


def tier_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Volume, failure and retry rate per contract tier from pooled counts."""
    return _pooled_performance(spark, raw_dir, "contract_tier")


# --- retries ---------------------------------------------------------------


def retry_effectiveness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Retries, successes and success rate per attempt number (orphans included)."""
    _, _, retries = _tables(spark, raw_dir)
    g = retries.groupBy("retry_attempt").agg(
        F.count(F.lit(1)).alias("retries"), F.count_if(F.col("retry_status") == "success").alias("successes")
    )
    return g.withColumn("success_rate", pct("successes", "retries"))


def retry_time_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Retries and success rate per UTC hour of day of the retry."""
    _, _, retries = _tables(spark, raw_dir)
    g = retries.groupBy(F.hour("retry_time").alias("retry_hour")).agg(
        F.count(F.lit(1)).alias("retries"), F.count_if(F.col("retry_status") == "success").alias("successes")
    )
    return g.withColumn("success_rate", pct("successes", "retries"))


def retry_success_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pearson correlation of client retry rate and retry success rate, clients with retries."""
    clients, events, retries = _tables(spark, raw_dir)
    s = rep.client_summary(clients, events, retries).filter(F.col("total_retries") > 0)
    x = F.col("retry_rate")
    y = F.col("successful_retries") * F.lit(100.0) / F.col("total_retries")
    g = s.agg(
        F.count(F.lit(1)).alias("clients"),
        F.corr(x, y).alias("r"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
    )
    defined = (F.col("clients") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return g.select("clients", F.when(defined, F.col("r")).alias("correlation"))


def multi_attempt_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events retried at least twice, with the retry count and the latest outcome."""
    _, _, retries = _tables(spark, raw_dir)
    g = retries.groupBy("original_event_id").agg(
        F.count(F.lit(1)).alias("retries"),
        F.max("retry_time").alias("last_retry_time"),
        F.max_by("retry_status", F.struct("retry_time", "retry_id")).alias("last_status"),
    )
    return g.filter(F.col("retries") >= 2)


def recovery_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of retried events with a successful retry, per client id and type."""
    _, events, retries = _tables(spark, raw_dir)
    retried = events_with_retry_totals(events, retries).filter(F.col("retries") > 0)
    g = retried.groupBy("client_id", "type").agg(
        F.count(F.lit(1)).alias("retried_events"),
        F.count_if(F.col("successful_retries") > 0).alias("recovered_events"),
    )
    return g.withColumn("recovery_rate", pct("recovered_events", "retried_events"))


def retry_latency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours from creation to the first retry and to the first successful retry."""
    _, events, retries = _tables(spark, raw_dir)
    retried = events_with_retry_totals(events, retries).filter(F.col("retries") > 0)
    return retried.select(
        "event_id",
        "client_id",
        F.col("retries").cast("long").alias("retries"),
        hours_between("created_at", "first_retry_time").alias("first_retry_hours"),
        hours_between("created_at", "first_success_time").alias("first_success_hours"),
    )


def attempt_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per event type: events, failed, retried, second and third attempts, recovered."""
    _, events, retries = _tables(spark, raw_dir)
    totals = events.groupBy("type").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_failed()).alias("failed_events")
    )
    retried = retried_events(events, retries, "type").groupBy("type").agg(
        F.count(F.lit(1)).alias("retried_events"),
        F.count_if(F.col("max_attempt") >= 2).alias("reached_attempt_2"),
        F.count_if(F.col("max_attempt") >= 3).alias("reached_attempt_3"),
        F.count_if(F.col("successful_retries") > 0).alias("recovered_events"),
    )
    return totals.join(retried, "type", "left").fillna(0)


def error_code_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failed events per error code, clients affected and retry recovery."""
    _, events, retries = _tables(spark, raw_dir)
    failed = events_with_retry_totals(events.filter(is_failed()), retries)
    g = failed.groupBy("error_code").agg(
        F.count(F.lit(1)).alias("failed_events"),
        F.count_distinct("client_id").alias("clients"),
        F.count_if(F.col("retries") > 0).alias("retried_events"),
        F.count_if(F.col("successful_retries") > 0).alias("recovered_events"),
    )
    return g.withColumn("recovery_rate", pct("recovered_events", "failed_events"))


def duplicate_payment_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Completed payments that also have a successful retry (possible double payment)."""
    _, events, retries = _tables(spark, raw_dir)
    completed = events.filter(F.col("status") == "completed")
    risky = events_with_retry_totals(completed, retries).filter(F.col("successful_retries") > 0)
    return risky.select(
        "event_id",
        "client_id",
        "amount",
        "currency",
        F.col("successful_retries").cast("long").alias("successful_retries"),
        "first_success_time",
    )


# --- time profiles -----------------------------------------------------------


def _fail_profile(df: DataFrame, keys: list[Column]) -> DataFrame:
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        volume_or_zero().alias("total_volume"),
        F.count_if(is_failed()).alias("failed_events"),
    )
    return g.withColumn("fail_rate", pct("failed_events", "events"))


def hour_type_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events, volume and failure rate per UTC hour of day and event type."""
    _, events, _ = _tables(spark, raw_dir)
    return _fail_profile(events, [F.hour("created_at").alias("hour_of_day"), F.col("type")])


def hour_of_week_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events, volume and failures by UTC weekday (1 = Monday) and hour."""
    _, events, _ = _tables(spark, raw_dir)
    weekday = (F.weekday("created_at") + 1).cast("int").alias("weekday")
    return _fail_profile(events, [weekday, F.hour("created_at").alias("hour_of_day")])


def peak_hours(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """Top k hours by volume and by failed events; the earlier hour wins ties."""
    _, events, retries = _tables(spark, raw_dir)
    series = rep.event_time_series(events, retries)

    def ranking(name: str, value: str, df: DataFrame) -> DataFrame:
        top = df.orderBy(F.col(value).desc(), F.col("timestamp").asc()).limit(k)
        w = Window.orderBy(F.col(value).desc(), F.col("timestamp").asc())
        return top.select(
            F.lit(name).alias("ranking"),
            F.row_number().over(w).cast("int").alias("rank"),
            "timestamp",
            F.col(value).cast("double").alias("value"),
        )

    by_volume = ranking("volume", "total_volume", series.filter(F.col("total_volume").isNotNull()))
    by_failures = ranking("failures", "failed_count", series)
    return by_volume.unionByName(by_failures)


def corridor_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events, volume, clients and failure rate per origin and destination country."""
    _, events, _ = _tables(spark, raw_dir)
    g = events.groupBy("origin_country", "destination_country").agg(
        F.count(F.lit(1)).alias("events"),
        volume_or_zero().alias("total_volume"),
        F.count_distinct("client_id").alias("clients"),
        F.count_if(F.col("status") == "completed").alias("completed_events"),
        F.count_if(is_failed()).alias("failed"),
    )
    return g.withColumn("fail_rate", pct("failed", "events")).drop("failed")


def currency_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events and amounts per currency and direction, never converted."""
    _, events, _ = _tables(spark, raw_dir)
    total = F.sum("amount")
    return events.groupBy("currency", "type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("amount").alias("amounts"),
        total.cast("decimal(38,4)").alias("total_amount"),
        F.try_divide(total.cast("double"), F.count("amount").cast("double")).alias("avg_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
    )


def status_mix_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count and share of each status within each event type."""
    _, events, _ = _tables(spark, raw_dir)
    g = events.groupBy("type", "status").agg(F.count(F.lit(1)).alias("events"))
    per_type = Window.partitionBy("type")
    return g.withColumn("share", pct("events", F.sum("events").over(per_type)))


def completion_delay_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delay statistics per type and status, over events having both times."""
    _, events, _ = _tables(spark, raw_dir)
    both = events.filter(F.col("created_at").isNotNull() & F.col("completed_at").isNotNull())
    delay = micros_between("created_at", "completed_at")
    return both.groupBy("type", "status").agg(
        F.count(F.lit(1)).alias("events"),
        rep.mean_delay_hours().alias("avg_delay_hours"),
        (F.min(delay) / F.lit(MICROS_PER_HOUR)).alias("min_delay_hours"),
        (F.max(delay) / F.lit(MICROS_PER_HOUR)).alias("max_delay_hours"),
        F.count_if(delay < 0).alias("negative_delays"),
    )


def cumulative_daily_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running event count and volume through each day, hour by hour."""
    _, events, retries = _tables(spark, raw_dir)
    series = rep.event_time_series(events, retries)
    w = Window.partitionBy("transaction_date").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return series.select(
        "timestamp",
        "transaction_date",
        F.sum("total_events").over(w).cast("long").alias("running_events"),
        F.sum(F.coalesce("total_volume", F.lit(0.0))).over(w).alias("running_volume"),
    )


def weekly_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events and volume per ISO week with the change from the calendar week before."""
    _, events, _ = _tables(spark, raw_dir)
    weeks = events.groupBy(F.to_date(F.date_trunc("week", "created_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"), volume_or_zero().alias("total_volume")
    )
    prev = weeks.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("events").alias("prev_events"),
        F.col("total_volume").alias("prev_volume"),
    )
    j = weeks.join(prev, "week_start", "left")

    def change(cur: str, before: str) -> Column:
        return F.try_divide((F.col(cur) - F.col(before)) * F.lit(100.0), F.col(before).cast("double"))

    return j.select(
        "week_start",
        "events",
        "total_volume",
        change("events", "prev_events").alias("events_change_pct"),
        change("total_volume", "prev_volume").alias("volume_change_pct"),
    )


def failure_spikes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours whose failure share is over twice that of the preceding 168 hours."""
    _, events, _ = _tables(spark, raw_dir)
    hours = events.groupBy(hour_start("created_at").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_failed()).alias("failed")
    )
    hours = hours.withColumn("__h", F.floor(F.unix_seconds("timestamp") / 3600).cast("long"))
    trailing = trailing_sums(hours, "__h", 168, {"__prev_events": "events", "__prev_failed": "failed"})
    out = trailing.select(
        "timestamp",
        "events",
        "failed",
        ratio("failed", "events").alias("hour_rate"),
        ratio("__prev_failed", "__prev_events").alias("baseline_rate"),
    )
    return out.filter(
        (F.col("events") >= 20)
        & F.col("baseline_rate").isNotNull()
        & (F.col("hour_rate") > F.lit(2.0) * F.col("baseline_rate"))
    )


# --- clients -----------------------------------------------------------------


def cross_border_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per client id: events and the share crossing a border."""
    _, events, _ = _tables(spark, raw_dir)
    o, d = F.col("origin_country"), F.col("destination_country")
    cross = (o != "XX") & (d != "XX") & (o != d)
    g = events.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(cross).alias("cross_border_events")
    )
    return g.withColumn("cross_border_share", pct("cross_border_events", "events"))


def _client_daily(events: DataFrame) -> DataFrame:
    def direction(t: str) -> Column:
        return volume_or_zero(F.when(F.col("type") == t, F.col("amount")))

    return events.groupBy("client_id", F.to_date("created_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        volume_or_zero().alias("total_volume"),
        direction("pay_in").alias("pay_in_volume"),
        direction("pay_out").alias("pay_out_volume"),
        F.count_if(is_failed()).alias("failed_events"),
    )


def client_daily_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per client id and UTC day: events, volume by direction and failures."""
    _, events, _ = _tables(spark, raw_dir)
    return _client_daily(events)


def daily_top_clients(spark: SparkSession, raw_dir: str, k: int = 3) -> DataFrame:
    """The k clients moving the most money each UTC day."""
    _, events, _ = _tables(spark, raw_dir)
    daily = _client_daily(events)
    top = top_k_within(
        daily, ["event_date"], [F.col("total_volume").desc(), F.col("client_id").asc()], k, "rank"
    )
    return top.select("event_date", F.col("rank").cast("int"), "client_id", "total_volume", "events")


def rolling_client_fail_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per client and active day, failure rate over the trailing seven days."""
    _, events, _ = _tables(spark, raw_dir)
    daily = events.groupBy("client_id", F.to_date("created_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_failed()).alias("f")
    )
    daily = daily.withColumn("__day", F.unix_date("event_date"))
    w = Window.partitionBy("client_id").orderBy("__day").rangeBetween(-6, 0)
    return daily.select(
        "client_id",
        "event_date",
        F.sum("n").over(w).alias("window_events"),
        F.sum("f").over(w).alias("window_failed"),
    ).withColumn("window_fail_rate", pct("window_failed", "window_events"))


def client_first_last_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First and last event, active days and days from sign-up, per active clean client."""
    clients, events, _ = _tables(spark, raw_dir)
    per_client = events.groupBy("client_id").agg(
        F.min("created_at").alias("first_event_at"),
        F.max("created_at").alias("last_event_at"),
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
    )
    j = clients.select("client_id", "sign_up_date").join(per_client, "client_id", "inner")
    return j.select(
        "client_id",
        "first_event_at",
        "last_event_at",
        "active_days",
        F.date_diff(F.to_date("first_event_at"), F.to_date("sign_up_date")).cast("int").alias("days_to_first_event"),
    )


def dormant_clients(spark: SparkSession, raw_dir: str, days: int = 30) -> DataFrame:
    """Clean clients with no event in the last `days` days of data, or none at all."""
    clients, events, _ = _tables(spark, raw_dir)
    reference = events.agg(F.max("created_at")).scalar()
    last = events.groupBy("client_id").agg(F.max("created_at").alias("last_event_at"))
    j = clients.select("client_id").join(last, "client_id", "left")
    inactive = F.floor(micros_between("last_event_at", reference) / F.lit(86_400_000_000)).cast("int")
    out = j.select("client_id", "last_event_at", inactive.alias("days_inactive"))
    return out.filter(F.col("last_event_at").isNull() | (F.col("days_inactive") >= days))


def client_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active clients, events and volume per sign-up month cohort and activity month."""
    clients, events, _ = _tables(spark, raw_dir)
    monthly = events.groupBy("client_id", F.trunc("created_at", "month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("volume")
    )
    cohorts = clients.filter(F.col("sign_up_date").isNotNull()).select(
        "client_id", F.trunc("sign_up_date", "month").alias("cohort_month")
    )
    j = monthly.join(cohorts, "client_id", "inner")
    months = (F.year("activity_month") - F.year("cohort_month")) * 12 + (
        F.month("activity_month") - F.month("cohort_month")
    )
    return j.groupBy("cohort_month", "activity_month").agg(
        F.first(months).cast("int").alias("months_since_signup"),
        F.count(F.lit(1)).alias("active_clients"),
        F.sum("n").cast("long").alias("events"),
        volume_or_zero("volume").alias("total_volume"),
    )


def top_clients_by_sector(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    """The k clients with the largest volume in each sector."""
    clients, events, retries = _tables(spark, raw_dir)
    s = rep.client_summary(clients, events, retries)
    top = top_k_within(s, ["sector"], [F.col("total_volume").desc(), F.col("client_id").asc_nulls_last()], k)
    return top.select("sector", F.col("rank").cast("int"), "client_id", "total_volume")


def client_volume_pareto(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clients by volume with their cumulative share of all volume.

    The global rank and running sum use `rank_within` with no group key, so
    the ordering is range-partitioned rather than run in a single task.
    """
    clients, events, retries = _tables(spark, raw_dir)
    s = rep.client_summary(clients, events, retries).filter(F.col("total_volume") > 0)
    s = s.select("client_id", "total_volume")
    ranked = rank_within(
        s,
        [],
        [F.col("total_volume").desc(), F.col("client_id").asc_nulls_last()],
        "volume_rank",
        running_sums={"__running": "total_volume"},
    )
    total = s.agg(F.sum("total_volume")).scalar()
    return ranked.select(
        "client_id",
        F.col("volume_rank").cast("long"),
        "total_volume",
        (F.col("__running") * F.lit(100.0) / total).alias("cumulative_share"),
    )


def client_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs of a client's events separated by gaps of at most 30 minutes."""
    _, events, _ = _tables(spark, raw_dir)
    return session_summary(
        events,
        [F.count(F.lit(1)).alias("events"), volume_or_zero().alias("total_volume"), F.count_if(is_failed()).alias("failed_events")],
    ).select("client_id", "session_start", "session_end", "events", "total_volume", "failed_events")


def stale_open_events(spark: SparkSession, raw_dir: str, hours: int = 24) -> DataFrame:
    """Payments still open more than `hours` after creation, as of the latest event."""
    _, events, _ = _tables(spark, raw_dir)
    reference = events.agg(F.max("created_at")).scalar()
    open_ = events.filter(F.col("status").isin("created", "processing") & F.col("completed_at").isNull())
    j = open_.withColumn("age_hours", hours_between("created_at", reference))
    return j.filter(F.col("age_hours") > hours).select("event_id", "client_id", "status", "created_at", "age_hours")


# --- risk --------------------------------------------------------------------


def _active_fail_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    clients, events, retries = _tables(spark, raw_dir)
    s = rep.client_summary(clients, events, retries)
    return s.filter(F.col("total_events") > 0).select("client_id", "fail_rate")


def anomalous_clients(spark: SparkSession, raw_dir: str, z: float = 2.0) -> DataFrame:
    """Active clients whose fail rate is more than z sample deviations from the mean."""
    rates = _active_fail_rates(spark, raw_dir)
    stats = one_row(rates.agg(F.avg("fail_rate").alias("m"), F.stddev_samp("fail_rate").alias("s")))
    j = rates.withColumns({"mean_fail_rate": stats["m"], "stddev_fail_rate": stats["s"]})
    dev = F.col("fail_rate") - F.col("mean_fail_rate")
    keep = F.col("stddev_fail_rate").isNotNull() & (F.col("stddev_fail_rate") > 0)
    keep = keep & (F.abs(dev) > F.lit(z) * F.col("stddev_fail_rate"))
    return j.filter(keep).select(
        "client_id", "fail_rate", "mean_fail_rate", "stddev_fail_rate", (dev / F.col("stddev_fail_rate")).alias("z_score")
    )


def robust_anomalous_clients(spark: SparkSession, raw_dir: str, z: float = 2.0) -> DataFrame:
    """Remove fail-rate outliers round by round until none remain or fewer than two clients do.

    Each round is one distributed pass over the active-client rates; only the
    round's mean, deviation and count (three numbers) reach the driver. The
    remaining clients are checkpointed every round so the plan stays short.
    """
    remaining = _active_fail_rates(spark, raw_dir).checkpoint()
    removed: list[DataFrame] = []
    for rnd in count(1):
        stats = remaining.agg(
            F.count(F.lit(1)).alias("n"), F.avg("fail_rate").alias("m"), F.stddev_samp("fail_rate").alias("s")
        ).first()
        if stats["n"] < 2 or stats["s"] is None or stats["s"] == 0:
            break
        out = F.abs(F.col("fail_rate") - F.lit(stats["m"])) > F.lit(z) * F.lit(stats["s"])
        gone = remaining.filter(out).select(
            "client_id",
            F.lit(rnd).cast("int").alias("removed_round"),
            "fail_rate",
            F.lit(stats["m"]).cast("double").alias("round_mean"),
            F.lit(stats["s"]).cast("double").alias("round_stddev"),
        ).checkpoint()
        if gone.isEmpty():
            break
        removed.append(gone)
        remaining = remaining.filter(~out).checkpoint()
    if not removed:
        schema = "client_id string, removed_round int, fail_rate double, round_mean double, round_stddev double"
        return spark.createDataFrame([], schema)
    result = removed[0]
    for r in removed[1:]:
        result = result.unionByName(r)
    return result


def failure_rate_shrinkage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-client failure rate shrunk toward the population (beta-binomial moments)."""
    _, events, _ = _tables(spark, raw_dir)
    per = events.groupBy("client_id").agg(F.count(F.lit(1)).alias("events"), F.count_if(is_failed()).alias("failed_events"))
    per = per.withColumn("raw_rate", ratio("failed_events", "events"))
    stats = one_row(per.agg(F.avg("raw_rate").alias("m"), F.var_samp("raw_rate").alias("v")))
    c = F.col("m") * (F.lit(1.0) - F.col("m")) / F.col("v") - F.lit(1.0)
    j = per.withColumns({"m": stats["m"], "v": stats["v"]})
    j = j.withColumn("c", F.when(F.col("v").isNotNull() & (F.col("v") != 0), c))
    a, b = F.col("m") * F.col("c"), (F.lit(1.0) - F.col("m")) * F.col("c")
    shrunk = (F.col("failed_events") + a) / (F.col("events") + a + b)
    use = F.col("c").isNotNull() & (F.col("c") > 0)
    return j.select(
        "client_id", "events", "failed_events", "raw_rate", F.when(use, shrunk).otherwise(F.col("raw_rate")).alias("shrunk_rate")
    )


def amount_outliers_by_client(spark: SparkSession, raw_dir: str, min_events: int = 10, z: float = 3.0) -> DataFrame:
    """Payments more than z sample deviations above their client's mean amount.

    The per-client statistics are joined back on client_id; adaptive skew-join
    handling splits the busiest client's events over several tasks.
    """
    _, events, _ = _tables(spark, raw_dir)
    priced = events.filter(F.col("amount").isNotNull())
    stats = priced.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.avg("amount").cast("double").alias("client_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("client_sd"),
    ).filter(F.col("__n") >= min_events)
    j = priced.join(stats, "client_id", "inner")
    return j.filter(F.col("amount").cast("double") > F.col("client_mean") + F.lit(z) * F.col("client_sd")).select(
        "event_id", "client_id", "amount", "client_mean", "client_sd"
    )

