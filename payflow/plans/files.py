"""The whole project on files: raw CSV exports in, clean CSV tables and both report CSVs out.

A run writes its five tables to a new folder and publishes them together at its end, so readers of
`current_run` never see half of them, and a run that fails leaves the earlier one as it was.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from payflow.functions.text import null_tokens
from payflow.operators import reports as rep
from payflow.operators.cleaning import clean_stages
from payflow.plans.common import use_utc
from payflow.schemas import CLIENTS, DEDUP_KEY, DEDUP_TIME, EVENTS, RAW_TABLE_NAMES, RETRIES
from payflow.sources.raw import read_raw
from payflow.sources.tables import CSV_OPTIONS, list_subdirs, path_exists, write_text_file


def _runs(spark: SparkSession, out_dir: str) -> list[int]:
    return sorted(int(n[4:]) for n in list_subdirs(spark, out_dir) if n.startswith("run=") and n[4:].isdigit())


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the latest run below `out_dir` that was published, or None."""
    folders = [f"{out_dir}/run={n:08d}" for n in reversed(_runs(spark, out_dir))]
    return next((f for f in folders if path_exists(spark, f"{f}.complete")), None)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV table as it was written: columns checked by name, any unreadable row an error."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False).schema(schema).csv(path)


def column_figures(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the table's rows, filled values and, of text columns, their characters."""
    def figures(name: str, is_text: bool) -> Column:
        value = null_tokens(name) if is_text else F.col(name)
        characters = F.coalesce(F.sum(F.length(value)), F.lit(0)) if is_text else F.lit(None)
        return F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count(value).alias("filled"),
                        characters.cast("long").alias("characters"))

    columns = [figures(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields]
    return df.agg(F.array(*columns).alias("c")).select(F.lit(table_name).alias("table_name"), F.inline("c"))


def reports_from_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Clean the raw CSV tables below `csv_dir`, write clean tables and reports as CSV, and account for all columns.

    Raw tables are `<name>.csv`, a file or a folder of files, read by header. A missing table or column is an
    error before anything is written. Clean tables are in order of time, `client_summary` by volume and
    `event_time_series` by hour. Each step reads the CSV of the one before.
    """
    use_utc(spark)
    raw = {}
    for table, name in RAW_TABLE_NAMES.items():
        path = os.path.join(csv_dir, f"{name}.csv")
        if not path_exists(spark, path):
            raise FileNotFoundError(f"raw table {name} is missing: {path}")
        raw[table] = read_raw(spark, path, table, "csv")
    run = f"{out_dir}/run={([0, *_runs(spark, out_dir)][-1] + 1):08d}"

    def written(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
        df.orderBy(*order).write.options(**CSV_OPTIONS).csv(f"{run}/{name}")
        return read_csv_table(spark, f"{run}/{name}", df.schema)

    clean = {}
    for table, df in raw.items():
        order = [F.col(DEDUP_TIME[table]).asc_nulls_last(), F.col(DEDUP_KEY[table]).asc_nulls_last()]
        clean[table] = written(clean_stages(df, table).clean, f"clean_{table}", order)
    summary = rep.client_summary(clean[CLIENTS], clean[EVENTS], clean[RETRIES])
    series = rep.event_time_series(clean[EVENTS], clean[RETRIES])
    tables = {
        **{RAW_TABLE_NAMES[t]: df for t, df in raw.items()},
        **{f"clean_{t}": df for t, df in clean.items()},
        "client_summary": written(summary, "client_summary", rep.sort_client_summary()),
        "event_time_series": written(series, "event_time_series", [F.col("timestamp").asc()]),
    }
    write_text_file(spark, f"{run}.complete", "\n".join(tables))
    return reduce(DataFrame.unionByName, [column_figures(df, name) for name, df in tables.items()])
