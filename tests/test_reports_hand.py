"""Both reports on a small clean input computed by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from payflow.operators import reports as rep

def T(h, m):
    return dt.datetime(2025, 1, 1, h, m)


@pytest.fixture(scope="module")
def tables(spark):
    clients = spark.createDataFrame(
        [(c, f"Client {c}", "retail", "basic", None, None) for c in "ABC"],
        "client_id string, client_name string, sector string, contract_tier string, sign_up_date timestamp, notes string",
    )
    ev = [
        ("e1", "A", "pay_in", Decimal("100"), "completed", T(10, 5), T(10, 35)),
        ("e2", "A", "pay_out", Decimal("50"), "failed", T(10, 50), T(12, 20)),
        ("e3", "A", "unknown", None, "unknown", T(10, 59), None),
        ("e4", "B", "pay_in", None, "processing", T(13, 0), None),
        ("e5", "Z", "pay_out", Decimal("7"), "created", T(14, 30), None),
    ]
    events = spark.createDataFrame(
        [(e, c, t, a, "USD", s, "NONE", "CO", "CO", cr, co, cr) for e, c, t, a, s, cr, co in ev],
        "event_id string, client_id string, type string, amount decimal(18,4), currency string, status string, "
        "error_code string, origin_country string, destination_country string, created_at timestamp, "
        "completed_at timestamp, ingested_at timestamp",
    )
    rt = [
        ("r1", "e2", 1, "failed", T(10, 55)),
        ("r2", "e2", 2, "success", T(11, 10)),
        ("r3", "e9", 1, "success", T(13, 30)),
        ("r4", "e4", 2, "unknown", T(14, 0)),
    ]
    retries = spark.createDataFrame(
        [(*r, r[-1]) for r in rt],
        "retry_id string, original_event_id string, retry_attempt int, retry_status string, retry_time timestamp, "
        "ingested_at timestamp",
    )
    return clients, events, retries


def test_client_summary(tables):
    got = {r.client_id: r for r in rep.client_summary(*tables).collect()}
    assert set(got) == {"A", "B", "C"}
    a, b, c = got["A"], got["B"], got["C"]
    assert (a.total_events, a.total_volume, a.avg_transaction_amount) == (3, 150.0, 75.0)
    assert (a.completed_events, a.failed_events, a.processing_events, a.created_events) == (1, 1, 0, 0)
    assert (a.total_retries, a.successful_retries, a.failed_retries) == (2, 1, 1)
    assert (a.pay_in_ratio, a.pay_out_ratio, a.fail_rate, a.avg_delay_hours, a.retry_rate) == (
        33.33,
        33.33,
        33.33,
        1.0,
        33.33,
    )
    assert (b.total_events, b.total_volume, b.avg_transaction_amount, b.processing_events) == (1, 0.0, 0.0, 1)
    assert (b.total_retries, b.pay_in_ratio, b.fail_rate, b.avg_delay_hours, b.retry_rate) == (1, 100.0, 0.0, 0.0, 100.0)
    assert (c.total_events, c.total_volume, c.total_retries, c.fail_rate) == (0, 0.0, 0, 0.0)
    assert c.retry_rate is None


def test_event_time_series(tables):
    _, events, retries = tables
    got = {r.transaction_hour: r for r in rep.event_time_series(events, retries).collect()}
    assert sorted(got) == [10, 13, 14]
    h10, h13, h14 = got[10], got[13], got[14]
    assert (h10.total_events, h10.total_volume, h10.pay_in_volume, h10.pay_out_volume) == (3, 150.0, 100.0, 50.0)
    assert (h10.failure_rate, h10.pay_in_ratio, h10.events_with_retries, h10.total_retries, h10.successful_retries) == (
        33.33,
        33.33,
        1,
        1,
        0,
    )
    assert (h13.total_volume, h13.pay_in_volume, h13.pay_out_volume) == (None, None, 0.0)
    assert (h13.events_with_retries, h13.total_retries, h13.successful_retries, h13.retry_rate) == (1, 1, 1, 100.0)
    assert (h14.total_volume, h14.pay_out_volume, h14.total_retries, h14.retry_rate) == (7.0, 7.0, 1, 0.0)
    assert h10.timestamp == T(10, 0) and h10.transaction_date == dt.date(2025, 1, 1)
