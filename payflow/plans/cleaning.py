"""Cleaning jobs: raw landing tables -> the clean layer.

Each job reads the raw tables by column name, cleans them (see
`payflow.operators.cleaning`), replaces the clean table in the workspace
and returns the written table, so later steps read Parquet instead of
repeating the deduplication shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.operators.cleaning import CleanStages, clean_stages
from payflow.plans.common import clean_layer, use_utc
from payflow.schemas import CLIENTS, DEDUP_KEY, DEDUP_TIME, EVENT_DATE, EVENTS, RETRIES
from payflow.sources.raw import raw_table_path, read_raw
from payflow.sources.tables import VersionedTable, workspace_dir, write_csv


def clean_table_path(base: str, table: str) -> str:
    return os.path.join(base, "clean", table)


def by_date(dated: DataFrame) -> DataFrame:
    """Rows of a date side by side, so that writing by date gives few large files.

    Adaptive execution splits busy dates over several tasks. Unlike range partitions, this needs no sample
    of the rows, for which their cleaning would run twice.
    """
    return dated.hint("rebalance", EVENT_DATE)


def write_clean_table(spark: SparkSession, clean: DataFrame, table: str, base: str) -> DataFrame:
    """Publish the next version of one clean table below `base` and return it as written.

    Tables returned earlier stay readable, and a write that fails changes nothing.

    Events are partitioned by UTC creation date, so date filters prune files.
    Each date's rows are brought together first (see `by_date`).
    """
    store = VersionedTable(spark, clean_table_path(base, table))
    if table == EVENTS:
        dated = clean.withColumn(EVENT_DATE, F.to_date("created_at"))
        store.write_next(by_date(dated), [EVENT_DATE])
    else:
        store.write_next(clean)
    return read_clean_table(spark, table, base)


def read_clean_table(spark: SparkSession, table: str, base: str) -> DataFrame | None:
    """The current version of a clean table, or None when there is none."""
    df = VersionedTable(spark, clean_table_path(base, table)).read()
    return df.drop(EVENT_DATE) if df is not None and table == EVENTS else df


def clean_one_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    raw = read_raw(spark, raw_table_path(raw_dir, table), table)
    return write_clean_table(spark, clean_stages(raw, table).clean, table, workspace_dir(spark))


def clean_client_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean client accounts and replace the clean clients table."""
    return clean_one_table(spark, raw_dir, CLIENTS)


def clean_payment_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean payment events and replace the clean events table (partitioned by date)."""
    return clean_one_table(spark, raw_dir, EVENTS)


def clean_retry_logs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean retry logs and replace the clean retries table."""
    return clean_one_table(spark, raw_dir, RETRIES)


def raw_ingest_validated(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw payment events by column name with null tokens mapped.

    Fails before reading any row when a required column is missing.
    """
    return read_raw(spark, raw_table_path(raw_dir, EVENTS), EVENTS)


def key_group_counts(stages: CleanStages) -> DataFrame:
    """Raw rows and number of key groups (null keys form one group), one row."""
    key = F.col(DEDUP_KEY[stages.table])
    return stages.raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        (F.count_distinct(key) + F.max(key.isNull().cast("int"))).alias("key_groups"),
    )


def row_accounting(stages: CleanStages, clean_written: DataFrame) -> DataFrame:
    """raw_rows = duplicate_rows + rejected_rows + clean_rows for one table."""
    clean_rows = clean_written.agg(F.count(F.lit(1))).scalar()
    counts = key_group_counts(stages).withColumn("clean_rows", clean_rows)
    return counts.select(
        F.lit(stages.table).alias("table_name"),
        F.col("raw_rows"),
        (F.col("raw_rows") - F.col("key_groups")).alias("duplicate_rows"),
        (F.col("key_groups") - F.col("clean_rows")).alias("rejected_rows"),
        F.col("clean_rows"),
    )


def export_clean_csv(clean: DataFrame, table: str, path: str) -> None:
    """CSV copy of a clean table in time order, times as text with a UTC offset."""
    order = [F.col(DEDUP_TIME[table]).asc_nulls_last(), F.col(DEDUP_KEY[table]).asc_nulls_last()]
    write_csv(clean, path, order)


def build_clean_layer(
    spark: SparkSession, raw_dir: str, out_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Clean all three raw tables, replace the clean layer below `out_dir`.

    Returns one row per table accounting for every raw row. With `csv_dir`,
    also exports each clean table as CSV.
    """
    layer = clean_layer(spark, raw_dir)
    rows = []
    for table, stages in layer.stages().items():
        written = write_clean_table(spark, stages.clean, table, out_dir)
        if csv_dir:
            export_clean_csv(written, table, os.path.join(csv_dir, table))
        rows.append(row_accounting(stages, written))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def clean_layer_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the clean layer in the session's workspace and account for every raw row."""
    return build_clean_layer(spark, raw_dir, workspace_dir(spark))

