"""The project on CSV files: nothing is lost, and runs are published whole."""

import os

import pytest

from compare import data_dir
from payflow.plans import files
from payflow.schemas import RAW_TABLE_NAMES
from payflow.sources.raw import MissingColumnsError
from payflow.sources.tables import CSV_OPTIONS

# Made-up names and notes that are hard to carry through CSV.
HARD = ['say "hi", twice', "back\\slash\\", "two\nlines\r\nand more", "  outer spaces  ", "NA", '"', "\\\"", "tab\there", "", None, "é🙂", "#,;"]


@pytest.fixture()
def exports(spark, tmp_path):
    """Small raw tables as CSV, with hard texts as clients' notes."""
    folder = str(tmp_path / "exports")
    for name in RAW_TABLE_NAMES.values():
        df = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        if name == "client_accounts":
            hard = [(f"C9999{i:05d}", text, "retail", "basic", "2024-01-01", text) for i, text in enumerate(HARD)]
            df = df.unionByName(spark.createDataFrame(hard, df.schema))
        df.write.options(**CSV_OPTIONS).csv(f"{folder}/{name}.csv")
    return folder


def test_hard_texts_survive(spark, exports, tmp_path):
    figures = {(r.table_name, r.column_name): r for r in files.reports_from_csv(spark, exports, str(tmp_path / "out")).collect()}
    run = files.current_run(spark, str(tmp_path / "out"))
    clients = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(f"{run}/clean_clients")
    notes = {r.client_id: r.notes for r in clients.filter("client_id like 'C9999%'").collect()}
    assert [notes[f"C9999{i:05d}"] or "" for i in range(len(HARD))] == [t or "" for t in HARD]
    assert figures["clean_clients", "notes"].characters == figures["client_accounts", "notes"].characters - repeated_notes(spark, exports)
    assert figures["event_time_series", "timestamp"].characters is None
    with open(next(e.path for e in os.scandir(f"{run}/clean_events") if e.name.endswith(".csv"))) as part:
        assert part.readline().startswith("event_id,client_id") and "+00:00" in part.readline()


def repeated_notes(spark, exports):
    """Characters of notes on client rows that deduplication removes."""
    from pyspark.sql import functions as F

    from payflow.operators.cleaning import clean_stages
    from payflow.sources.raw import read_raw

    stages = clean_stages(read_raw(spark, f"{exports}/client_accounts.csv", "clients", "csv"), "clients")
    return stages.duplicates().agg(F.coalesce(F.sum(F.length("notes")), F.lit(0))).first()[0]


def test_a_failed_run_leaves_the_last_one(spark, exports, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    files.reports_from_csv(spark, exports, out)
    first = files.current_run(spark, out)

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(files.rep, "event_time_series", fail)
    with pytest.raises(RuntimeError):
        files.reports_from_csv(spark, exports, out)
    assert files.current_run(spark, out) == first and spark.read.option("header", True).csv(f"{first}/client_summary").count() > 0
    monkeypatch.undo()
    files.reports_from_csv(spark, exports, out)
    assert files.current_run(spark, out) > first


def test_missing_tables_and_columns_fail_before_writing(spark, exports, tmp_path):
    out = str(tmp_path / "out")
    partial = str(tmp_path / "partial")
    for name in ("client_accounts", "payment_events"):
        spark.read.options(**CSV_OPTIONS, multiLine=True).csv(f"{exports}/{name}.csv").write.options(**CSV_OPTIONS).csv(f"{partial}/{name}.csv")
    with pytest.raises(FileNotFoundError, match="retry_logs"):
        files.reports_from_csv(spark, partial, out)
    spark.range(1).selectExpr("'x' as retry_id").write.options(**CSV_OPTIONS).csv(f"{partial}/retry_logs.csv")
    with pytest.raises(MissingColumnsError):
        files.reports_from_csv(spark, partial, out)
    assert not os.path.exists(out)
