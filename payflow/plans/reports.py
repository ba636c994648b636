"""Report jobs over the clean layer: client summary and time series."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.operators import reports as rep
from payflow.plans.common import clean_layer
from payflow.sources.tables import VersionedTable, workspace_dir, write_csv


def published(report: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Store the report once, write it as ordered CSV from there and return the stored rows."""
    base = workspace_dir(report.sparkSession)
    store = VersionedTable(report.sparkSession, os.path.join(base, "report_rows", name))
    store.write_next(report)
    rows = store.read()
    write_csv(rows, os.path.join(base, "reports", name), order)
    return rows


def client_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-client report of volume, status mix, failure, completion delay and retries, also written as CSV."""
    clients, events, retries = clean_layer(spark, raw_dir).tables_with_totals()
    order = rep.sort_client_summary()
    return published(rep.client_summary(clients, events, retries), "client_summary", order)


def event_time_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly report of volume, direction, status and retries by UTC creation hour, also written as CSV."""
    _, events, retries = clean_layer(spark, raw_dir).tables_with_totals()
    return published(rep.event_time_series(events, retries), "event_time_series", [F.col("timestamp").asc()])


def daily_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The hourly report's measures per UTC day, from event and retry rows."""
    _, events, retries = clean_layer(spark, raw_dir).tables_with_totals()
    return rep.daily_series(events, retries)


def hourly_avg_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unrounded mean completion delay per UTC creation hour."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    return rep.hourly_avg_delay(events)
