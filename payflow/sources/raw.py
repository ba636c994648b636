"""Readers for the raw landing tables.

Columns are bound by name, never by position, and a table missing a
required column is refused before any row is read. Text columns come back
as nullable strings with the null-like tokens turned into nulls; every other
value is kept byte for byte.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.functions.text import null_tokens
from payflow.schemas import (
    CLIENTS,
    EVENTS,
    LANDING_COLUMNS,
    RAW_COLUMNS,
    RAW_TABLE_NAMES,
    RETRIES,
)
from payflow.sources.tables import path_exists


# Set to "false" where no CSV value holds a newline: large CSV files are then read by many tasks.
NEWLINES_CONF = "spark.payflow.csvValuesWithNewlines"


class MissingColumnsError(ValueError):
    """A raw table lacks columns that the cleaning jobs need."""


def raw_table_path(base_dir: str, table: str) -> str:
    """Path of a landing table below `base_dir`, as `<name>.parquet`."""
    return os.path.join(base_dir, f"{RAW_TABLE_NAMES[table]}.parquet")


def landed_path(spark: SparkSession, path: str) -> str:
    """`path`, or the CSV table of the same name where only that has landed."""
    as_csv = path.removesuffix(".parquet") + ".csv"
    return as_csv if as_csv != path and not path_exists(spark, path) and path_exists(spark, as_csv) else path


def read_any(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Open a Parquet or CSV table without reading its rows.

    CSV is read by header with every column as text. Quoted values may hold
    newlines, so each file is a single split, unless the session says that
    there are none (see `NEWLINES_CONF`).
    """
    path = path if fmt else landed_path(spark, path)
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", spark.conf.get(NEWLINES_CONF, "true"))
            .option("inferSchema", False)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def require_columns(df: DataFrame, required: list[str], table: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table}: missing required column(s) {missing}")


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns by name, as nullable text with null tokens mapped.

    Landing columns (`ingested_at`) keep their type; a CSV copy of them is cast
    to a timestamp. Extra columns are dropped.
    """
    text_cols = RAW_COLUMNS[table]
    landing = [c for c in LANDING_COLUMNS[table] if c in df.columns]
    require_columns(df, text_cols, table)
    cols = [null_tokens(F.col(c).cast("string")).alias(c) for c in text_cols]
    for c in landing:
        dtype = dict(df.dtypes)[c]
        col = F.col(c) if dtype.startswith("timestamp") else F.col(c).try_cast("timestamp")
        cols.append(col.cast("timestamp").alias(c))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, table: str, fmt: str | None = None) -> DataFrame:
    """Read one raw landing table by column name (see `conform_raw`)."""
    return conform_raw(read_any(spark, path, fmt), table)


def read_raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three raw landing tables below `base_dir`, keyed clients/events/retries."""
    return {t: read_raw(spark, raw_table_path(base_dir, t), t) for t in (CLIENTS, EVENTS, RETRIES)}
