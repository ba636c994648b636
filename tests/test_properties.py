"""Laws, brute-force comparisons and tolerance checks for jobs without exact SQL."""

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir
from payflow.operators.ranking import max_before, rank_within
from payflow.operators.sessions import assign_sessions
from payflow.operators.windows import trailing_sums
from payflow.plans import cleaning, pipeline, quality, sketches
from payflow.plans import insights
from payflow.plans.common import clean_layer
from payflow.sources.raw import MissingColumnsError, read_raw
from payflow.schemas import EVENTS

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def base():
    return data_dir(SCALE)


@pytest.fixture(scope="module")
def layer(spark, base):
    return clean_layer(spark, base)


def test_reports_have_no_violations(spark, base):
    rows = {r.check_name: r.violations for r in quality.validate_reports(spark, base).collect()}
    assert len(rows) == 8
    assert all(v == 0 for v in rows.values()), rows


def test_clean_layer_accounts_for_every_row(spark, base):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {r.table_name: r for r in cleaning.build_clean_layer(spark, base, out, csv_dir=os.path.join(out, "csv")).collect()}
    assert set(rows) == {"clients", "events", "retries"}
    for r in rows.values():
        assert r.raw_rows == r.duplicate_rows + r.rejected_rows + r.clean_rows
    assert rows["clients"].rejected_rows == 0
    csv = spark.read.option("header", True).csv(os.path.join(out, "csv", "events"))
    assert csv.count() == rows["events"].clean_rows
    assert csv.first().created_at.endswith("+00:00")


def test_quarantine_plus_clean_is_raw(spark, base, layer):
    q = quality.quarantine_rejected_rows(spark, base)
    counts = {r.table_name: r["count"] for r in q.groupBy("table_name").count().collect()}
    for table in ("events", "retries"):
        stages = layer.stages()[table]
        assert stages.raw.count() == stages.clean.count() + counts[table]


def test_missing_column_is_refused(spark):
    df = spark.createDataFrame([("e1", "C1")], "event_id string, client_id string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events.parquet"
    df.write.parquet(path)
    with pytest.raises(MissingColumnsError):
        read_raw(spark, path, EVENTS)


def test_unknown_report_is_not_ok(spark, base):
    row = pipeline.materialize_report(spark, base, "no_such_report").first()
    assert (row.ok, row.row_count) == (False, None)
    row = pipeline.materialize_report(spark, base, "event_time_series").first()
    assert row.ok and row.row_count > 0


def test_materialize_all_survives_a_missing_table(spark, base):
    clean_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clients, events, _ = clean_layer(spark, base).tables()
    cleaning.write_clean_table(spark, clients, "clients", clean_dir)
    cleaning.write_clean_table(spark, events, "events", clean_dir)
    rows = {r.report_name: r for r in pipeline.materialize_all(spark, clean_dir, os.path.join(clean_dir, "reports")).collect()}
    assert rows["client_summary"].ok is False and rows["event_time_series"].ok is False


def brute_force_robust(rates, z=2.0):
    remaining = dict(rates)
    removed = {}
    rnd = 0
    while len(remaining) >= 2:
        rnd += 1
        vals = list(remaining.values())
        m = sum(vals) / len(vals)
        s = math.sqrt(sum((v - m) ** 2 for v in vals) / (len(vals) - 1))
        gone = {k for k, v in remaining.items() if abs(v - m) > z * s}
        if not gone:
            break
        for k in gone:
            removed[k] = rnd
            del remaining[k]
    return removed


def test_robust_anomalies_match_brute_force(spark, base):
    got = {r.client_id: r.removed_round for r in insights.robust_anomalous_clients(spark, base).collect()}
    rates = {r.client_id: r.fail_rate for r in insights._active_fail_rates(spark, base).collect()}
    assert got == brute_force_robust(rates)


def test_rank_within_splits_a_hot_group_and_matches_a_window(spark):
    rng = random.Random(3)
    # Made-up rows for the test: one group holds most of them.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(5)}", rng.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, i int")
    order = [F.col("v").desc(), F.col("i").asc()]
    got = rank_within(df, ["k"], order, "r", running_sums={"run": "v"}, partitions=7)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("r", F.row_number().over(w)).withColumn(
        "run", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(200), rng.randrange(1000)) for _ in range(800)]
    df = spark.createDataFrame(rows, "t int, v int")
    got = {(r.t, r.v, r.m) for r in max_before(df, "t", "v", "m", partitions=5).collect()}
    want = set()
    for t, v in rows:
        earlier = [v2 for t2, v2 in rows if t2 < t]
        want.add((t, v, max(earlier) if earlier else None))
    assert got == want


def test_trailing_sums_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(h, rng.randrange(10)) for h in sorted(rng.sample(range(2000), 600))]
    df = spark.createDataFrame(rows, "h long, x long")
    got = {r.h: r.s for r in trailing_sums(df, "h", 168, {"s": "x"}).collect()}
    for h, _ in rows:
        vals = [x for h2, x in rows if h - 168 <= h2 < h]
        assert got[h] == (sum(vals) if vals else None)


def test_sessions_ignore_slice_boundaries(spark):
    import datetime as dt

    start = dt.datetime(2025, 1, 1)
    # Made-up events: one client with gaps around the 30-minute limit and across hour slices.
    minutes = [0, 20, 50, 80, 111, 200, 229, 259, 300]
    df = spark.createDataFrame([("C1", start + dt.timedelta(minutes=m)) for m in minutes], "client_id string, created_at timestamp")
    got = sorted({r.session_start for r in assign_sessions(df, slice_seconds=1800).collect()})
    assert got == [start + dt.timedelta(minutes=m) for m in (0, 111, 200, 300)]


def test_stratified_sample_laws(spark, base, layer):
    s1 = sketches.stratified_event_sample(spark, base, seed=7)
    s2 = sketches.stratified_event_sample(spark, base, seed=7)
    assert sorted(s1.collect()) == sorted(s2.collect())
    assert s1.count() == s1.select("event_id").distinct().count()
    kept = {r.client_id: r["count"] for r in s1.groupBy("client_id").count().collect()}
    for r in layer.events.clean.groupBy("client_id").count().collect():
        n, k = r["count"], kept.get(r.client_id, 0)
        assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.0475 * n) + 1


def test_approximate_distinct_clients(spark, base, layer):
    exact = layer.events.clean.groupBy(F.date_trunc("hour", "created_at").alias("timestamp")).agg(
        F.count_distinct("client_id").alias("exact")
    )
    j = sketches.approx_distinct_clients_by_hour(spark, base).join(exact, "timestamp")
    assert j.filter(F.abs(F.col("approx_clients") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0


def rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target, tol = math.ceil(q * n), math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_amount_quantiles_within_rank_error(spark, base, layer):
    amounts = {}
    for r in layer.events.clean.filter(F.col("amount").isNotNull()).select("client_id", "amount").collect():
        amounts.setdefault(r.client_id, []).append(float(r.amount))
    for r in sketches.approx_amount_quantiles_by_client(spark, base).collect():
        assert r.amounts == len(amounts[r.client_id])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(amounts[r.client_id], q, v)


def test_heavy_hitters(spark, base, layer):
    ev = layer.events.clean
    n = ev.count()
    exact = {r.client_id: r["count"] for r in ev.groupBy("client_id").count().collect()}
    got = {r.client_id: r.approx_events for r in sketches.heavy_hitter_clients(spark, base).collect()}
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, v in got.items():
        assert abs(v - exact[c]) <= 0.001 * n


def test_delay_percentiles_within_rank_error(spark, base, layer):
    ev = layer.events.clean.filter(F.col("completed_at").isNotNull())
    delays = {}
    for r in ev.select("type", ((F.unix_micros("completed_at") - F.unix_micros("created_at")) / 3.6e9).alias("d")).collect():
        delays.setdefault(r.type, []).append(r.d)
    for r in sketches.approx_delay_percentiles_by_type(spark, base).collect():
        assert r.events_with_delay == len(delays[r.type])
        assert rank_ok(delays[r.type], 0.5, r.p50_delay_hours)
        assert rank_ok(delays[r.type], 0.95, r.p95_delay_hours)
