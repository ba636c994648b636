"""Tables and reports are published whole: old versions survive, empty and missing inputs have results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from payflow.plans import cleaning, pipeline, reports
from payflow.schemas import CLIENTS, EVENTS, RETRIES
from payflow.sources.raw import raw_table_path, read_any
from payflow.sources.tables import VersionedTable, workspace_dir, write_csv

TABLES = (CLIENTS, EVENTS, RETRIES)


def landing(spark, change=lambda table, df: df, fmt="parquet"):
    """A landing folder made from the smallest sample, each table changed by `change`; None leaves it out."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for table in TABLES:
        df = change(table, spark.read.parquet(raw_table_path(data_dir("sf0.001"), table)))
        path = raw_table_path(folder, table)
        if df is not None and fmt == "csv":
            df.write.options(**options).csv(path.replace(".parquet", ".csv"))
        elif df is not None:
            df.write.parquet(path)
    return folder


def newest_csv(spark, name):
    store = VersionedTable(spark, os.path.join(workspace_dir(spark), "reports", name))
    return read_any(spark, store.folder(store.current_version()), "csv")


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_reports_write_ordered_csv(spark):
    report = reports.client_summary(spark, data_dir("sf0.001"))
    written = [(float(r.total_volume), r.client_id) for r in newest_csv(spark, "client_summary").collect()]
    assert written == sorted(written, key=lambda r: (-r[0], r[1])) and len(written) == report.count()
    hours = reports.event_time_series(spark, data_dir("sf0.001"))
    written = [r.timestamp for r in newest_csv(spark, "event_time_series").collect()]
    assert written == sorted(written) and len(written) == hours.count()


def test_failed_rewrite_keeps_the_previous_report(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    write_csv(spark.range(3), path)
    with pytest.raises(Exception):
        write_csv(spark.range(3).select(F.raise_error(F.lit("stopped")).cast("string").alias("id")), path)
    store = VersionedTable(spark, path)
    assert read_any(spark, store.folder(store.current_version()), "csv").count() == 3


def test_returned_tables_outlive_the_next_run(spark):
    first = cleaning.clean_client_accounts(spark, data_dir("sf0.001"))
    before = rows_of(first)
    cleaning.clean_client_accounts(spark, landing(spark, lambda t, df: df.limit(1)))
    assert rows_of(first) == before


def test_a_day_without_events(spark):
    folder = landing(spark, lambda t, df: df.where("false") if t == EVENTS else df)
    accounts = {r.table_name: r for r in cleaning.clean_layer_build(spark, folder).collect()}
    assert accounts[EVENTS].clean_rows == 0 and accounts[CLIENTS].clean_rows > 0
    totals = reports.client_summary(spark, folder).agg(F.count("*"), F.sum("total_events")).first()
    assert totals[0] == accounts[CLIENTS].clean_rows and totals[1] == 0
    assert reports.event_time_series(spark, folder).count() == 0


def test_a_missing_raw_table_fails_only_its_report(spark):
    folder = landing(spark, lambda t, df: None if t == CLIENTS else df)
    done = {r.report_name: r.ok for r in pipeline.materialize_all_reports(spark, folder).collect()}
    assert done == {"client_summary": False, "event_time_series": True}


def test_csv_landing_tables_give_the_same_report(spark):
    def noted(table, df):  # made-up notes with a line break, to be quoted in CSV
        return df.withColumn("notes", F.lit('first "line"\nsecond')) if table == CLIENTS else df

    expected = rows_of(reports.client_summary(spark, landing(spark, noted)))
    assert rows_of(reports.client_summary(spark, landing(spark, noted, "csv"))) == expected
