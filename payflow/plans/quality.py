"""Data-quality jobs: audits of each cleaning stage, referential checks and
profiles of the raw and clean tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.functions import enum, hours_between, micros_between, strip
from payflow.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from payflow.operators import quality as q
from payflow.operators import reports as rep
from payflow.operators.cleaning import ts, tie_columns
from payflow.operators.dedup import copy_order
from payflow.operators.ranking import rank_within
from payflow.plans.common import clean_layer
from payflow.schemas import CLIENTS, EVENT_STATUSES, EVENTS, RAW_EVENT_COLUMNS, RETRIES
from payflow.sources.raw import raw_table_path, read_any
from payflow.sources.tables import workspace_dir, write_table


def audit_null_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing or unparseable time values per table and time column, over raw rows."""
    layer = clean_layer(spark, raw_dir)
    return q.union_all([q.null_timestamps(s) for s in layer.stages().values()])


def audit_missing_completion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw events lacking a completion time although their raw status says they should have one."""
    return q.missing_completion(clean_layer(spark, raw_dir).events)


def audit_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows removed by keeping one row per key, per table."""
    layer = clean_layer(spark, raw_dir)
    return q.union_all([q.duplicates(s) for s in layer.stages().values()])


def audit_fallbacks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean values replaced by a fallback, per normalised column."""
    layer = clean_layer(spark, raw_dir)
    clean = dict(zip(layer.stages(), layer.tables()))
    return q.union_all([q.fallbacks(s, clean[t]) for t, s in layer.stages().items()])


def audit_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deduplicated rows dropped by each validation rule in turn."""
    layer = clean_layer(spark, raw_dir)
    return q.union_all([q.rejects(layer.events), q.rejects(layer.retries)])


def profile_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, column count and column names of each table, raw and clean."""
    layer = clean_layer(spark, raw_dir)
    frames = []
    for table, clean in zip((CLIENTS, EVENTS, RETRIES), layer.tables()):
        as_stored = read_any(spark, raw_table_path(raw_dir, table))
        frames.append(q.table_profile(as_stored, "raw", table))
        frames.append(q.table_profile(clean, "clean", table))
    return q.union_all(frames)


def orphan_retries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean retries whose original event is not a clean event (exact text match)."""
    _, events, retries = clean_layer(spark, raw_dir).tables()
    ids = events.select(F.col("event_id").alias("original_event_id"))
    return retries.join(ids, "original_event_id", "left_anti").select(
        "retry_id", "original_event_id", "retry_attempt", "retry_status", "retry_time"
    )


def orphan_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean events whose client id matches no clean client id exactly."""
    clients, events, _ = clean_layer(spark, raw_dir).tables()
    return events.join(clients.select("client_id"), "client_id", "left_anti").select(
        "event_id", "client_id", "created_at", "amount", "status"
    )


def retry_sequence_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events whose clean retry attempts are not exactly 1..n (orphans included).

    Distinct attempts are counted with a bit set (attempts are small
    integers), which combines map-side like any other sum.
    """
    _, _, retries = clean_layer(spark, raw_dir).tables()
    g = retries.groupBy("original_event_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, retry_attempt)"))).cast("long").alias(
            "distinct_attempts"
        ),
        F.max("retry_attempt").alias("max_attempt"),
    )
    same = (F.col("attempts") == F.col("distinct_attempts")) & (F.col("attempts") == F.col("max_attempt"))
    return g.filter(~same)


def negative_delay_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean events recorded as completed before they were created."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    return events.filter(F.col("completed_at") < F.col("created_at")).select(
        "event_id",
        "client_id",
        "created_at",
        "completed_at",
        hours_between("created_at", "completed_at").alias("delay_hours"),
    )


def duplicates_by_client(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw event messages each (stripped) client id sends more than once."""
    raw = clean_layer(spark, raw_dir).events.raw
    g = raw.groupBy(strip("client_id").alias("client_id")).agg(
        F.count(F.lit(1)).alias("raw_rows"), q.key_groups(raw, "event_id").alias("distinct_events")
    )
    return g.withColumn("repeated_rows", F.col("raw_rows") - F.col("distinct_events")).filter(
        F.col("repeated_rows") > 0
    )


def late_arrival_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per creation day, how late clean events reached the landing zone."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    lag = micros_between("created_at", "ingested_at")
    return events.groupBy(F.to_date("created_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > F.lit(MICROS_PER_HOUR)).alias("late_events"),
        (F.max(lag) / F.lit(MICROS_PER_HOUR)).alias("max_lag_hours"),
        (F.sum(lag.cast("decimal(38,0)")).cast("double") / F.count(lag) / F.lit(MICROS_PER_SECOND)).alias(
            "avg_lag_seconds"
        ),
    )


def quarantine(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Write every removed raw event and retry row, in full, with its reason.

    Returns `(table_name, row_key, reason)` from the written quarantine tables.
    """
    layer = clean_layer(spark, raw_dir)
    out = []
    for table, key in ((EVENTS, "event_id"), (RETRIES, "retry_id")):
        path = os.path.join(out_dir, "quarantine", table)
        write_table(q.quarantine_rows(layer.stages()[table]), path)
        written = spark.read.parquet(path)
        out.append(written.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "reason"))
    return out[0].unionByName(out[1])


def quarantine_rejected_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Set aside every raw event and retry row that cleaning removes, with its first failed rule."""
    return quarantine(spark, raw_dir, workspace_dir(spark))


def validate_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of the report invariants; correct reports give 0 everywhere."""
    clients, events, retries = clean_layer(spark, raw_dir).tables_with_totals()
    summary = rep.client_summary(clients, events, retries)
    series = rep.event_time_series(events, retries)

    def out_of_range(cols):
        return F.exists(F.array(*[F.col(c) for c in cols]), lambda x: (x < 0) | (x > 100))

    client_pcts = ["pay_in_ratio", "pay_out_ratio", "fail_rate", "retry_rate"]
    series_pcts = ["failure_rate", "pay_in_ratio", "retry_rate"]
    per_client = summary.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    client_rows = (
        clients.select("client_id")
        .join(per_client, clients["client_id"].eqNullSafe(per_client["client_id"]), "left")
        .agg(F.count_if(F.coalesce(F.col("n"), F.lit(0)) != 1).alias("v"))
    )
    s = summary.agg(
        F.count_if(
            F.col("completed_events") + F.col("failed_events") + F.col("processing_events") + F.col("created_events")
            > F.col("total_events")
        ).alias("status_counts"),
        F.count_if(F.col("successful_retries") + F.col("failed_retries") > F.col("total_retries")).alias(
            "retry_outcomes"
        ),
        F.count_if(F.coalesce(out_of_range(client_pcts), F.lit(False))).alias("client_pct"),
        F.count_if(F.col("retry_rate").isNull() != (F.col("total_events") == 0)).alias("retry_rate_null"),
        F.sum("total_events").alias("client_events"),
    )
    h = series.agg(
        F.count_if(F.coalesce(out_of_range(series_pcts), F.lit(False))).alias("series_pct"),
        F.count_if(F.col("events_with_retries") > F.col("total_events")).alias("hour_retried"),
        F.coalesce(F.sum("total_events"), F.lit(0)).alias("hourly_events"),
    )
    matched = events.join(clients.select("client_id"), "client_id", "left_semi").agg(
        F.count(F.lit(1)).alias("matched_events")
    )
    total = events.agg(F.count(F.lit(1)).alias("clean_events"))
    s, h = q.one_row(s), q.one_row(h)
    matched, total = matched.scalar(), total.scalar()
    checks = {
        "client_rows": F.col("v"),
        "status_counts": s["status_counts"],
        "retry_outcomes": s["retry_outcomes"],
        "percent_range": s["client_pct"] + h["series_pct"],
        "retry_rate_null": s["retry_rate_null"],
        "hour_retried": h["hour_retried"],
        "hourly_total": (h["hourly_events"] != total).cast("long"),
        "client_total": (F.coalesce(s["client_events"], F.lit(0)) != matched).cast("long"),
    }
    cols = [e.cast("long").alias(n) for n, e in checks.items()]
    stack = ", ".join(f"'{n}', {n}" for n in checks)
    return client_rows.select(*cols).select(F.expr(f"stack({len(checks)}, {stack}) AS (check_name, violations)"))


STATUS_PRIORITY = ["completed", "failed", "processing", "created", "unknown"]


def _status_rank(status_col: str) -> F.Column:
    expr = F.lit(len(STATUS_PRIORITY))
    for i, s in reversed(list(enumerate(STATUS_PRIORITY))):
        expr = F.when(F.col(status_col) == s, F.lit(i)).otherwise(expr)
    return expr


def _repeated_event_copies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Parsed raw event rows whose non-null event_id occurs at least twice."""
    parsed = clean_layer(spark, raw_dir).events.parsed.filter(F.col("event_id").isNotNull())
    repeated = parsed.groupBy("event_id").count().filter(F.col("count") >= 2).select("event_id")
    return parsed.join(repeated, "event_id", "left_semi").withColumn(
        "clean_status", enum("status", EVENT_STATUSES)
    )


def resolve_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank the copies of each repeated event by status priority then time; keep the losers.

    Ranking within an event id uses `rank_within`, which splits an id with
    very many copies over several tasks instead of sorting it in one.
    """
    copies = _repeated_event_copies(spark, raw_dir).withColumn("status_priority", _status_rank("clean_status"))
    order = [F.col("status_priority").asc()] + copy_order(ts("created_at"), tie_columns(EVENTS))
    ranked = rank_within(copies, ["event_id"], order, "rank")
    return ranked.select(
        "event_id",
        F.col("rank").cast("int").alias("rank"),
        (F.col("rank") == 1).alias("is_winner"),
        F.col("clean_status").alias("status"),
        F.col(ts("created_at")).alias("created_at"),
        "ingested_at",
    )


def _nulls_last_key(cols: list[str]) -> F.Column:
    """Struct that orders rows by `cols` ascending with nulls last."""
    return F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in cols])


def status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How status changes between the first and last received copy of resent events.

    First and last copies are picked with min_by / max_by over a total order,
    which aggregate map-side, so an event with many copies is never gathered.
    """
    copies = _repeated_event_copies(spark, raw_dir)
    rest = [c for c in RAW_EVENT_COLUMNS if c != "event_id"]
    order = F.struct(F.col("ingested_at"), _nulls_last_key(rest))
    per_event = copies.groupBy("event_id").agg(
        F.min_by("clean_status", order).alias("first_status"),
        F.max_by("clean_status", order).alias("last_status"),
    )
    return per_event.groupBy("first_status", "last_status").agg(F.count(F.lit(1)).alias("events"))


def impute_completed_at(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fill missing completion times of finished events from their type's mean delay.

    The per-type means are one row per event type (three at most), so they
    are broadcast.
    """
    _, events, _ = clean_layer(spark, raw_dir).tables()
    delay = micros_between("created_at", "completed_at").cast("decimal(38,0)")
    means = events.groupBy("type").agg(
        F.round(F.try_divide(F.sum(delay), F.count(delay)), 0).cast("long").alias("mean_delay_us")
    )
    joined = events.join(F.broadcast(means), "type", "left")
    finished = ~F.col("status").isin("processing", "created")
    fill = finished & F.col("completed_at").isNull() & F.col("mean_delay_us").isNotNull()
    filled = F.timestamp_micros(F.unix_micros("created_at") + F.col("mean_delay_us"))
    return joined.select(
        "event_id",
        "type",
        "status",
        "created_at",
        F.when(fill, filled).otherwise(F.col("completed_at")).alias("completed_at"),
        fill.alias("imputed"),
    )

