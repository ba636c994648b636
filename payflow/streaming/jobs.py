"""Streaming jobs: raw event and retry streams -> current clean tables and outputs.

Each job reads the raw landing tables as streams in ingestion order and
keeps its output equal to the batch job over every row received so far.
The per-batch work is a merge into the versioned clean state followed by a
refresh of the derived output; both are idempotent, so a restart from the
checkpoint neither loses nor repeats output.

Every function takes (spark, raw_dir) like the batch jobs, streams the raw
tables found there until caught up and returns the final output. The
`..._stream` functions take explicit paths for running against a landing
folder that keeps receiving files.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.functions import parse_utc_timestamp
from payflow.functions.times import MICROS_PER_HOUR
from payflow.operators import reports as rep
from payflow.operators.cleaning import clean_clients
from payflow.operators.ranking import max_before
from payflow.plans.common import use_utc
from payflow.plans.insights import is_failed, volume_or_zero
from payflow.operators.sessions import session_summary
from payflow.schemas import CLIENTS, EVENTS, RETRIES
from payflow.sources.raw import landed_path, raw_table_path, read_raw
from payflow.sources.tables import (
    BatchSink,
    PartitionedVersions,
    content_fingerprint,
    is_folder,
    path_exists,
    workspace_dir,
)
from payflow.streaming.upsert import CleanState, Published, Refreshed, run_until_caught_up

ENRICHED_COLUMNS = [
    "retry_id",
    "event_id",
    "client_id",
    "type",
    "event_status",
    "retry_attempt",
    "retry_status",
    "retry_time",
    "created_at",
]


def _run_base(spark: SparkSession, name: str, raw_dir: str) -> str:
    """Folder of a job's state and checkpoints: the same for each run over the same landing tables.

    Tables that are single files can't grow, so a replaced file starts anew; landing folders go on.
    """
    paths = [landed_path(spark, raw_table_path(raw_dir, t)) for t in (EVENTS, RETRIES)]
    files = [p for p in paths if path_exists(spark, p) and not is_folder(spark, p)]
    key = hashlib.sha256("|".join([*paths, content_fingerprint(spark, files)]).encode()).hexdigest()[:16]
    return os.path.join(workspace_dir(spark), "streams", f"{name}-{key}")


def _stream_into(
    spark: SparkSession, raw_path: str, state: CleanState, base: str, refresh=None, max_files: int | None = None
) -> None:
    refreshed = Refreshed(state, base)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch)
        if refresh is not None:
            refreshed.follow(refresh)

    checkpoint = os.path.join(base, f"checkpoint_{state.table}")
    run_until_caught_up(spark, raw_path, state.table, checkpoint, on_batch, max_files)


# --- clean events ------------------------------------------------------------


def clean_events_stream(spark: SparkSession, events_path: str, base: str, max_files: int | None = None) -> DataFrame:
    """Upsert raw event batches into the clean events state below `base`."""
    use_utc(spark)
    state = CleanState(spark, base, EVENTS)
    _stream_into(spark, events_path, state, base, max_files=max_files)
    return state.clean_or_empty()


def streaming_clean_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keep the clean events table current as raw event messages stream in."""
    return clean_events_stream(spark, raw_table_path(raw_dir, EVENTS), _run_base(spark, "clean_events", raw_dir))


# --- retry enrichment --------------------------------------------------------


def enrich_retries(events: DataFrame, retries: DataFrame) -> DataFrame:
    """Clean retries joined to their clean event; orphans never appear."""
    ev = events.select(
        F.col("event_id"), "client_id", "type", F.col("status").alias("event_status"), "created_at"
    )
    joined = retries.join(ev, retries["original_event_id"] == ev["event_id"], "inner")
    return joined.select(*ENRICHED_COLUMNS)


def retry_enrichment_stream(
    spark: SparkSession, events_path: str, retries_path: str, base: str, max_files: int | None = None
) -> DataFrame:
    """Join each clean retry to its clean event as both streams arrive.

    The enriched table is stored by retry date. A batch of retries re-joins
    the retry dates it touched; a batch of events re-joins the retry dates
    holding retries of the events on the dates it touched. Either side may
    arrive first or late: a retry whose event is not there yet simply has no
    row until the event arrives.
    """
    use_utc(spark)
    events, retries = CleanState(spark, base, EVENTS), CleanState(spark, base, RETRIES)
    out = PartitionedVersions(spark, os.path.join(base, "enriched_retries"), "retry_date")

    def rejoin(dates: list[str], before: int = 0) -> None:
        if not dates:
            return
        rows = enrich_retries(events.clean_or_empty(), retries.clean_or_empty(dates))
        out.write(rows.withColumn("retry_date", F.date_format("retry_time", "yyyy-MM-dd")), dates)

    def after_events(touched: list[str], before: int) -> None:
        # Stored winners, valid or not: an event that became invalid must drop its retries' rows.
        stored = events.store.read(touched)
        if stored is None:
            return
        changed = stored.select(F.col("event_id").alias("original_event_id"))
        affected = retries.clean_or_empty().join(changed, "original_event_id", "left_semi")
        rejoin(sorted({r.d for r in affected.select(F.date_format("retry_time", "yyyy-MM-dd").alias("d")).distinct().collect()}))

    _stream_into(spark, events_path, events, base, after_events, max_files)
    _stream_into(spark, retries_path, retries, base, rejoin, max_files)
    result = out.read()
    if result is None:
        return enrich_retries(events.clean_or_empty(), retries.clean_or_empty())
    return result.select(*ENRICHED_COLUMNS)


def streaming_retry_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Enriched retries (client, type, event status and creation time) from both streams."""
    return retry_enrichment_stream(
        spark, raw_table_path(raw_dir, EVENTS), raw_table_path(raw_dir, RETRIES), _run_base(spark, "enrichment", raw_dir)
    )


# --- outputs derived from clean events ----------------------------------------


def failure_alerts(events: DataFrame, min_failed: int = 5, minutes: int = 15) -> DataFrame:
    """Clients with at least `min_failed` failed events in one tumbling window."""
    g = events.groupBy("client_id", F.window("created_at", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_failed()).alias("failed_events")
    )
    return g.filter(F.col("failed_events") >= min_failed).select(
        "client_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        "failed_events",
    )


def client_sessions_of(events: DataFrame) -> DataFrame:
    measures = [
        F.count(F.lit(1)).alias("events"),
        volume_or_zero().alias("total_volume"),
        F.count_if(is_failed()).alias("failed_events"),
    ]
    out = session_summary(events, measures)
    return out.select("client_id", "session_start", "session_end", "events", "total_volume", "failed_events")


def _derived_from_events(spark: SparkSession, raw_dir: str, name: str, derive) -> DataFrame:
    use_utc(spark)
    base = _run_base(spark, name, raw_dir)
    state = CleanState(spark, base, EVENTS)
    out = Published(spark, base, name)
    _stream_into(spark, raw_table_path(raw_dir, EVENTS), state, base, lambda *_: out.publish(derive(state.clean_or_empty())))
    rows = out.read()
    return rows if rows is not None else derive(state.clean_or_empty())


def failure_alerts_stream(spark: SparkSession, events_path: str, base: str, max_files: int | None = None) -> DataFrame:
    """Failure alerts kept current per creation date.

    A 15-minute window never crosses midnight and the clean state is stored
    by creation date, so each batch recomputes the alerts of exactly the
    dates it touched and replaces those dates of the alert table.
    """
    use_utc(spark)
    state = CleanState(spark, base, EVENTS)
    alerts = PartitionedVersions(spark, os.path.join(base, "failure_alerts"), "alert_date")

    def refresh(touched: list[str], before: int) -> None:
        events = state.clean_or_empty(touched)
        found = failure_alerts(events).withColumn("alert_date", F.date_format("window_start", "yyyy-MM-dd"))
        alerts.write(found, touched)

    _stream_into(spark, events_path, state, base, refresh, max_files)
    out = alerts.read()
    if out is None:
        schema = "client_id string, window_start timestamp, window_end timestamp, events bigint, failed_events bigint"
        return spark.createDataFrame([], schema)
    return out


def streaming_failure_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Alerts for clients with five or more failed payments in a 15-minute window."""
    return failure_alerts_stream(spark, raw_table_path(raw_dir, EVENTS), _run_base(spark, "failure_alerts", raw_dir))


def streaming_client_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Client sessions (30-minute inactivity gap) kept current from the event stream."""
    return _derived_from_events(spark, raw_dir, "client_sessions", client_sessions_of)


# --- reports from both streams --------------------------------------------------


def _derived_from_both(spark: SparkSession, raw_dir: str, name: str, derive) -> DataFrame:
    use_utc(spark)
    base = _run_base(spark, name, raw_dir)
    events, retries = CleanState(spark, base, EVENTS), CleanState(spark, base, RETRIES)
    out = Published(spark, base, name)

    def refresh(*_) -> None:
        out.publish(derive(events.clean_or_empty(), retries.clean_or_empty()))

    _stream_into(spark, raw_table_path(raw_dir, EVENTS), events, base, refresh)
    _stream_into(spark, raw_table_path(raw_dir, RETRIES), retries, base, refresh)
    rows = out.read()
    return rows if rows is not None else derive(events.clean_or_empty(), retries.clean_or_empty())


def event_time_series_stream(
    spark: SparkSession, events_path: str, retries_path: str, base: str, max_files: int | None = None
) -> DataFrame:
    """The hourly report kept current per UTC date.

    An hour's row needs that date's events, that date's retries (by retry
    time) and, for its events, whether any retry refers to them. Events and
    retries are stored by date, so a batch of events recomputes the dates it
    touched, and a batch of retries recomputes its retry dates plus the
    creation dates of the events its touched retry dates refer to.
    """
    use_utc(spark)
    events, retries = CleanState(spark, base, EVENTS), CleanState(spark, base, RETRIES)
    series = PartitionedVersions(spark, os.path.join(base, "event_time_series"), "series_date")

    def recompute(dates: list[str]) -> None:
        if not dates:
            return
        ev, rt = events.clean_or_empty(dates), retries.clean_or_empty()
        day = F.date_format("timestamp", "yyyy-MM-dd")
        rows = rep.event_time_series(ev, rt).withColumn("series_date", day)
        series.write(rows.filter(F.col("series_date").isin(dates)), dates)

    def after_events(touched: list[str], before: int) -> None:
        recompute(touched)

    def after_retries(touched: list[str], before: int) -> None:
        # Stored winners, valid or not: a retry that became invalid changes its event's hour too. Those from
        # before count as well: an earlier copy may name another event, which then is no longer retried.
        stored = [s for s in (retries.store.read(touched), retries.store.read(touched, upto=before)) if s is not None]
        if not stored:
            recompute(touched)
            return
        named = reduce(DataFrame.union, [s.select(F.col("original_event_id").alias("event_id")) for s in stored])
        refs = named.distinct()
        referenced = events.clean_or_empty().join(refs, "event_id", "left_semi").select(
            F.date_format("created_at", "yyyy-MM-dd").alias("d")
        )
        dates = sorted(set(touched) | {r.d for r in referenced.distinct().collect()})
        recompute(dates)

    _stream_into(spark, events_path, events, base, after_events, max_files)
    _stream_into(spark, retries_path, retries, base, after_retries, max_files)
    out = series.read()
    return out if out is not None else rep.event_time_series(events.clean_or_empty(), retries.clean_or_empty())


def streaming_event_time_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The hourly report maintained from the event and retry streams."""
    return event_time_series_stream(
        spark, raw_table_path(raw_dir, EVENTS), raw_table_path(raw_dir, RETRIES), _run_base(spark, "event_time_series", raw_dir)
    )


def streaming_client_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The per-client report maintained as events and retries stream in.

    Client accounts change rarely and are read as a table at each refresh.
    """
    clients_path = raw_table_path(raw_dir, CLIENTS)

    def derive(ev: DataFrame, rt: DataFrame) -> DataFrame:
        clients = clean_clients(read_raw(spark, clients_path, CLIENTS))
        return rep.client_summary(clients, ev, rt)

    return _derived_from_both(spark, raw_dir, "client_summary", derive)


# --- late rows -------------------------------------------------------------------

LATE_SCHEMA = "event_id string, created_at timestamp, ingested_at timestamp, behind_hours double"
PROGRESS_SCHEMA = "batch_id long, max_created timestamp"


def late_rows(raw: DataFrame, progress_before: F.Column | None = None, hours: float = 1.0) -> DataFrame:
    """Raw rows created more than `hours` before the stream's event-time progress.

    Progress for a row is the latest parsed created_at among rows ingested
    strictly earlier (in this frame, or `progress_before` from earlier batches).
    """
    rows = raw.select("event_id", parse_utc_timestamp("created_at").alias("created_at"), "ingested_at")
    with_progress = max_before(rows, "ingested_at", "created_at", "__progress")
    progress = F.col("__progress")
    if progress_before is not None:
        progress = F.greatest(progress, progress_before)
    behind = (F.unix_micros(progress) - F.unix_micros("created_at")) / F.lit(MICROS_PER_HOUR)
    out = with_progress.withColumn("behind_hours", behind)
    return out.filter(F.col("behind_hours") > hours).select("event_id", "created_at", "ingested_at", "behind_hours")


def late_rows_stream(spark: SparkSession, events_path: str, base: str, max_files: int | None = None) -> DataFrame:
    """Write raw event rows arriving over an hour behind event-time progress to a side table."""
    use_utc(spark)
    side = BatchSink(spark, os.path.join(base, "late_rows"))
    progress = BatchSink(spark, os.path.join(base, "progress"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = progress.read(PROGRESS_SCHEMA, before=batch_id).agg(F.max("max_created")).scalar()
        side.write(batch_id, late_rows(batch, earlier))
        batch_max = batch.agg(F.max(parse_utc_timestamp("created_at")).alias("max_created"))
        progress.write(batch_id, batch_max.select(F.lit(batch_id).cast("long").alias("batch_id"), "max_created"))

    run_until_caught_up(spark, events_path, EVENTS, os.path.join(base, "checkpoint"), on_batch, max_files)
    return side.read(LATE_SCHEMA)


def streaming_late_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw event rows more than one hour behind the stream's event-time progress."""
    return late_rows_stream(spark, raw_table_path(raw_dir, EVENTS), _run_base(spark, "late_rows", raw_dir))
