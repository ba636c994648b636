"""Streams fed in several batches, and restarted, give the batch results."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from payflow.plans.reference_sql import statement
from payflow.schemas import EVENTS, RETRIES
from payflow.sources.raw import conform_raw, raw_table_path
from payflow.streaming import jobs

SCALE = "sf0.001"


def land_in_batches(spark, raw_path, folder, parts):
    """Copy a raw table into `folder` as `parts` files split by ingestion time."""
    raw = spark.read.parquet(raw_path)
    ordered = raw.withColumn("__b", F.ntile(parts).over(Window.orderBy("ingested_at")))
    for b in range(1, parts + 1):
        ordered.filter(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(os.path.join(folder, f"part{b}"))


def landing(spark, table, parts):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(root, "staged")
    land_in_batches(spark, raw_table_path(data_dir(SCALE), table), staged, parts)
    files = []
    for b in range(1, parts + 1):
        part_dir = os.path.join(staged, f"part{b}")
        files += [os.path.join(part_dir, f) for f in sorted(os.listdir(part_dir)) if f.endswith(".parquet")]
    return root, files


def deliver(files, folder, upto):
    """Move the first `upto` staged files into the landing folder, in order."""
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"{i:04d}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


@pytest.fixture(scope="module")
def event_files(spark):
    return landing(spark, EVENTS, 4)


@pytest.fixture(scope="module")
def retry_files(spark):
    return landing(spark, RETRIES, 3)


def test_replaying_a_batch_changes_nothing(spark, event_files):
    root, files = event_files
    folder = os.path.join(root, "landing_replay")
    base = os.path.join(root, "state_replay")
    deliver(files, folder, len(files))
    once = jobs.clean_events_stream(spark, folder, base)
    state = jobs.CleanState(spark, base, EVENTS)
    state.merge(conform_raw(spark.read.parquet(files[-1]), EVENTS))
    again = state.clean()
    assert sorted(once.collect()) == sorted(again.collect())


def test_enrichment_in_batches(spark, event_files, retry_files):
    root, efiles = event_files
    _, rfiles = retry_files
    ev_folder, rt_folder = os.path.join(root, "landing_ev"), os.path.join(root, "landing_rt")
    deliver(efiles, ev_folder, len(efiles))
    deliver(rfiles, rt_folder, len(rfiles))
    out = jobs.retry_enrichment_stream(spark, ev_folder, rt_folder, os.path.join(root, "state_enrich"), max_files=1)
    assert_same_rows(out, statement("streaming_retry_enrichment"), data_dir(SCALE))


def test_late_rows_in_batches(spark, event_files):
    root, files = event_files
    folder = os.path.join(root, "landing_late")
    deliver(files, folder, len(files))
    out = jobs.late_rows_stream(spark, folder, os.path.join(root, "state_late"), max_files=1)
    assert_same_rows(out, statement("streaming_late_rows"), data_dir(SCALE))


def test_failure_alerts_follow_late_resends(spark):
    """Made-up raw events: six failures in one window, then a late earlier copy turns one into a success."""
    import datetime as dt

    cols = (
        "event_id string, client_id string, type string, amount string, currency string, status string, "
        "error_code string, origin_country string, destination_country string, created_at string, "
        "completed_at string, ingested_at timestamp"
    )
    t0 = dt.datetime(2025, 1, 1, 10, 0)

    def row(i, status, minute, ingested):
        created = (t0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
        return (f"e{i}", "C1", "pay_in", "5.00", "USD", status, None, "CO", "CO", created, None, ingested)

    first = [row(i, "failed", i, t0 + dt.timedelta(hours=1)) for i in range(6)]
    first += [row(10 + i, "failed", 20 + i, t0 + dt.timedelta(hours=1)) for i in range(4)]
    late = [row(0, "completed", -1, t0 + dt.timedelta(hours=5))]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "landing")
    spark.createDataFrame(first, cols).coalesce(1).write.parquet(os.path.join(root, "b1"))
    spark.createDataFrame(late, cols).coalesce(1).write.parquet(os.path.join(root, "b2"))
    files = [os.path.join(root, b, f) for b in ("b1", "b2") for f in sorted(os.listdir(os.path.join(root, b))) if f.endswith(".parquet")]
    base = os.path.join(root, "state")
    deliver(files, folder, 1)
    after_first = jobs.failure_alerts_stream(spark, folder, base, max_files=1).collect()
    assert [(r.window_start, r.events, r.failed_events) for r in after_first] == [(t0, 6, 6)]
    deliver(files, folder, 2)
    after_late = jobs.failure_alerts_stream(spark, folder, base, max_files=1).collect()
    # e0 now comes from its earlier, completed copy at 09:59, outside the window: five failures remain.
    assert [(r.window_start, r.events, r.failed_events) for r in after_late] == [(t0, 5, 5)]


RAW_RETRIES = "retry_id string, original_event_id string, retry_attempt string, retry_status string, retry_time string, ingested_at timestamp"


def made_up_event(i, created, ingested, status="failed"):
    return (f"e{i}", "C1", "pay_in", "5.00", "USD", status, None, "CO", "CO", created, None, ingested)


def land(spark, rows, schema, folder, name):
    """One delivery of made-up rows as a file of its own."""
    staged = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.link(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def raw_event_schema(spark):
    return spark.read.parquet(raw_table_path(data_dir(SCALE), EVENTS)).schema


def test_tables_behind_a_uri_are_read(spark):
    rows = jobs.streaming_clean_events(spark, "file:" + data_dir(SCALE)).count()
    assert rows == jobs.streaming_clean_events(spark, data_dir(SCALE)).count() > 0


def test_an_earlier_copy_that_names_another_event_frees_the_old_one(spark, raw_event_schema, tmp_path):
    import datetime as dt

    from payflow.operators import reports as rep
    from payflow.operators.cleaning import clean_events, clean_retries

    t = dt.datetime(2025, 1, 9)
    ids = [f"{i:08d}-0000-4000-8000-000000000000" for i in range(3)]
    events = [(i, *made_up_event(0, f"2025-01-0{d} 10:00:00", t)[1:]) for i, d in zip(ids, (1, 3, 5))]
    ev, rt, base = (str(tmp_path / n) for n in ("events", "retries", "state"))
    land(spark, events, raw_event_schema, ev, "a")
    first = [(ids[2], ids[0], "1", "success", "2025-01-06 12:00:00", t)]
    earlier = [(ids[2], ids[1], "1", "success", "2025-01-06 11:00:00", t)]
    land(spark, first, RAW_RETRIES, rt, "a")
    jobs.event_time_series_stream(spark, ev, rt, base)
    land(spark, earlier, RAW_RETRIES, rt, "b")
    got = jobs.event_time_series_stream(spark, ev, rt, base)
    raw = [conform_raw(spark.read.parquet(p), n) for p, n in ((ev, EVENTS), (rt, RETRIES))]
    assert sorted(got.collect()) == sorted(rep.event_time_series(clean_events(raw[0]), clean_retries(raw[1])).collect())
    assert {r.transaction_date.day: r.events_with_retries for r in got.collect()} == {1: 0, 3: 1, 5: 0}


def test_a_stop_between_merge_and_refresh_loses_no_date(spark, raw_event_schema, tmp_path, monkeypatch):
    import datetime as dt

    t = dt.datetime(2025, 1, 9)
    ev, base = str(tmp_path / "events"), str(tmp_path / "state")
    land(spark, [made_up_event(i, f"2025-01-03 10:0{i}:00", t) for i in range(5)], raw_event_schema, ev, "a")
    assert jobs.failure_alerts_stream(spark, ev, base).count() == 1
    land(spark, [made_up_event(0, "2025-01-01 10:00:00", t)], raw_event_schema, ev, "b")  # e0 moves to another date
    whole = jobs.failure_alerts

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "failure_alerts", stopped)
    with pytest.raises(Exception, match="stopped"):
        jobs.failure_alerts_stream(spark, ev, base)
    monkeypatch.setattr(jobs, "failure_alerts", whole)
    assert jobs.failure_alerts_stream(spark, ev, base).count() == 0


def test_jobs_answer_empty_tables(spark, tmp_path):
    from payflow.plans import pipeline

    folder = str(tmp_path / "tables")
    for name in ("client_accounts", "payment_events", "retry_logs"):
        spark.read.parquet(f"{data_dir(SCALE)}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.streaming_clean_events, jobs.streaming_client_summary, jobs.streaming_event_time_series, jobs.streaming_failure_alerts,
                jobs.streaming_client_sessions, jobs.streaming_retry_enrichment, jobs.streaming_late_rows,
                pipeline.incremental_events_merge, pipeline.incremental_retries_merge, pipeline.event_date_partitions):
        assert job(spark, folder).collect() == [], job.__name__


def test_merges_update_the_stored_clean_table(spark):
    from payflow.plans import pipeline
    from payflow.plans.cleaning import read_clean_table
    from payflow.sources.tables import workspace_dir

    merged = sorted(pipeline.incremental_events_merge(spark, data_dir(SCALE)).collect())
    assert merged == sorted(read_clean_table(spark, EVENTS, workspace_dir(spark)).collect())
    assert merged == sorted(pipeline.incremental_events_merge(spark, data_dir(SCALE)).collect())
