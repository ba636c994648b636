"""Physical plans stay JVM-side, avoid cartesian products and push filters to the scan."""

import pytest

from compare import data_dir
from payflow.plans.catalog import JOBS
from payflow.plans.common import clean_layer

PLANNED = [
    n
    for n in JOBS
    if not n.startswith("streaming_")
    and n
    not in {
        "clean_client_accounts",
        "clean_payment_events",
        "clean_retry_logs",
        "clean_layer_build",
        "quarantine_rejected_rows",
        "materialize_report",
        "materialize_all_reports",
        "event_date_partitions",
        "incremental_events_merge",
        "incremental_retries_merge",
        "robust_anomalous_clients",
        "failure_risk_model",
        "retry_success_model",
        "client_segments",
    }
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_deduplication_limits_rows_before_the_shuffle(spark):
    events = clean_layer(spark, data_dir("sf0.001")).events.clean
    plan = events._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rows_are_dealt_over_tasks_before_copies_are_sorted(spark):
    plan = clean_layer(spark, data_dir("sf0.001")).events.clean._jdf.queryExecution().sparkPlan().toString()
    below_first_sort = plan[plan.rindex("Partial") :]
    assert "REPARTITION_BY_COL" in below_first_sort


def test_clean_events_prune_dates_and_columns(spark):
    import datetime as dt
    import tempfile

    from pyspark.sql import functions as F

    from payflow.plans.cleaning import EVENT_DATE, clean_table_path, write_clean_table
    from payflow.sources.tables import VersionedTable

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = clean_layer(spark, data_dir("sf0.001")).events.clean
    write_clean_table(spark, events, "events", base)
    table = VersionedTable(spark, clean_table_path(base, "events")).read()
    q = table.filter(F.col(EVENT_DATE) == F.lit(dt.date(2024, 12, 1))).select("event_id", "amount")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "ReadSchema: struct<event_id:string,amount:decimal(18,4)>" in plan


@pytest.mark.parametrize("report", ["client_summary", "event_time_series", "daily_series"])
def test_events_without_retries_are_not_joined_by_id(spark, report):
    from payflow.operators import reports

    clients, events, retries = clean_layer(spark, data_dir("sf0.001")).tables()
    tables = (clients, events, retries) if report == "client_summary" else (events, retries)
    plan = getattr(reports, report)(*tables)._jdf.queryExecution().optimizedPlan().toString()
    outer = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert outer and not any("event_id" in line for line in outer)
    assert "Join Inner" in plan


def test_reports_never_join_events_by_id(spark):
    from payflow.operators import reports as rep

    clients, events, retries = clean_layer(spark, data_dir("sf0.001")).tables_with_totals()
    for report in (rep.client_summary(clients, events, retries), rep.event_time_series(events, retries)):
        assert "hashpartitioning(event_id" not in plan_text(report) and "hashpartitioning(original_event_id" not in plan_text(report)
