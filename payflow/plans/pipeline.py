"""Entry points that write: named reports, the partitioned event table,
incremental upserts and SQL over the clean layer."""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.operators import reports as rep
from payflow.operators.incremental import STATE_PART, clean_from_state, merge_batch
from payflow.plans.cleaning import EVENT_DATE, by_date, clean_one_table, clean_table_path, read_clean_table, write_clean_table
from payflow.plans.common import clean_layer, use_utc
from payflow.operators import quality as q
from payflow.schemas import CLEAN_SCHEMAS, CLIENTS, EVENTS, RETRIES
from payflow.sources.raw import landed_path, raw_table_path, read_any, read_raw
from payflow.sources.tables import PartitionedVersions, content_fingerprint, workspace_dir, write_csv, write_table

log = logging.getLogger("payflow")

RESULT_SCHEMA = "report_name string, ok boolean, row_count bigint"

# Named reports: the clean tables each needs, how to build it, how to order it.
REPORTS = {
    "client_summary": (
        (CLIENTS, EVENTS, RETRIES),
        lambda t: rep.client_summary(t[CLIENTS], t[EVENTS], t[RETRIES]),
        rep.sort_client_summary,
    ),
    "event_time_series": (
        (EVENTS, RETRIES),
        lambda t: rep.event_time_series(t[EVENTS], t[RETRIES]),
        lambda: [F.col("timestamp").asc()],
    ),
}


def write_report(
    spark: SparkSession, tables: dict[str, DataFrame | None], name: str, out_dir: str
) -> tuple[bool, int | None]:
    """Build report `name` from `tables`, write it as CSV; (ok, rows), never raising.

    Each report is a new version below `out_dir`, so a failed write leaves
    the previous report as it was.
    """
    if name not in REPORTS:
        log.error("unknown report %s; known: %s", name, sorted(REPORTS))
        return False, None
    needs, build, order = REPORTS[name]
    missing = [t for t in needs if tables.get(t) is None]
    if missing:
        log.error("report %s needs the missing clean table(s) %s", name, missing)
        return False, None
    path = os.path.join(out_dir, name)
    try:
        written = write_csv(build(tables), path, order())
        rows = read_any(spark, written, "csv").count()
    except Exception:
        log.exception("report %s failed", name)
        return False, None
    log.info("report %s: %d rows written to %s", name, rows, path)
    return True, rows


def materialize_report(spark: SparkSession, raw_dir: str, report_name: str = "client_summary") -> DataFrame:
    """Build one named report from the raw tables, write it and report success."""
    ok, rows = False, None
    try:
        clients, events, retries = clean_layer(spark, raw_dir).tables_with_totals()
        tables = {CLIENTS: clients, EVENTS: events, RETRIES: retries}
        out_dir = os.path.join(workspace_dir(spark), "reports")
        ok, rows = write_report(spark, tables, report_name, out_dir)
    except Exception:
        log.exception("report %s failed before writing", report_name)
    return spark.createDataFrame([(report_name, ok, rows)], RESULT_SCHEMA)


def load_clean_tables(spark: SparkSession, clean_dir: str) -> dict[str, DataFrame | None]:
    """The clean tables below `clean_dir`; a missing one is None, with a warning."""
    out: dict[str, DataFrame | None] = {}
    for table in (CLIENTS, EVENTS, RETRIES):
        out[table] = read_clean_table(spark, table, clean_dir)
        if out[table] is None:
            path = clean_table_path(clean_dir, table)
            log.warning("clean table %s is missing at %s; reports needing it will fail", table, path)
    return out


def profile_loaded(tables: dict[str, DataFrame | None]) -> DataFrame | None:
    """Rows, column count and column names of each loaded table (one job)."""
    frames = [q.table_profile(df, "clean", t) for t, df in tables.items() if df is not None]
    return q.union_all(frames) if frames else None


def materialize_all(spark: SparkSession, clean_dir: str, out_dir: str) -> DataFrame:
    """Load the clean layer, profile it and write both reports; one failure does not stop the other."""
    use_utc(spark)
    return write_all_reports(spark, load_clean_tables(spark, clean_dir), out_dir)


def write_all_reports(spark: SparkSession, tables: dict[str, DataFrame | None], out_dir: str) -> DataFrame:
    """Profile the clean tables and write every report that has its tables."""
    profile = profile_loaded(tables)
    if profile is not None:
        for r in profile.collect():
            log.info("%s: %d rows, %d columns %s", r.table_name, r.row_count, r.column_count, list(r.column_names))
    results = [(name, *write_report(spark, tables, name, out_dir)) for name in REPORTS]
    return spark.createDataFrame(results, RESULT_SCHEMA)


def materialize_all_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the clean layer from the raw tables, then write and account for both reports.

    A table that can't be cleaned only fails the reports that need it.
    """
    tables: dict[str, DataFrame | None] = {}
    for table in (CLIENTS, EVENTS, RETRIES):
        try:
            tables[table] = clean_one_table(spark, raw_dir, table)
        except Exception:
            log.exception("clean table %s failed", table)
            tables[table] = None
    return write_all_reports(spark, tables, os.path.join(workspace_dir(spark), "reports"))


DEFAULT_SQL = """
SELECT c.sector, e.status, count(*) AS events, CAST(sum(e.amount) AS DOUBLE) AS volume
FROM events e JOIN clients c ON e.client_id = c.client_id
GROUP BY c.sector, e.status
"""


def register_clean_views(clients: DataFrame, events: DataFrame, retries: DataFrame) -> None:
    """Name the clean tables `clients`, `events` and `retries` for SQL."""
    clients.createOrReplaceTempView("clients")
    events.createOrReplaceTempView("events")
    retries.createOrReplaceTempView("retries")


def sql_over_clean_tables(spark: SparkSession, raw_dir: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Answer any SQL over the clean tables registered as clients, events and retries.

    Errors in the SQL propagate to the caller. The default query gives events
    and volume per client sector and status.
    """
    register_clean_views(*clean_layer(spark, raw_dir).tables())
    return spark.sql(sql)


def event_date_partitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write clean events partitioned by UTC creation date and report each partition.

    Only the dates present in the data are replaced (dynamic partition
    overwrite); other dates of the table are kept.
    """
    _, events, _ = clean_layer(spark, raw_dir).tables()
    path = os.path.join(workspace_dir(spark), "event_partitions", "events")
    dated = events.withColumn(EVENT_DATE, F.to_date("created_at"))
    write_table(by_date(dated), path, partition_by=[EVENT_DATE], replace_partitions_only=True)
    written = spark.read.schema(dated.schema).parquet(path)
    dates = dated.select(EVENT_DATE).distinct()
    return (
        written.join(dates, EVENT_DATE, "left_semi")
        .groupBy(EVENT_DATE)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
    )


BATCH_CUTOFF = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def incremental_merge(spark: SparkSession, raw_dir: str, table: str, cutoff=BATCH_CUTOFF) -> DataFrame:
    """Upsert the rows that arrived before `cutoff`, then the later ones, into the stored clean table.

    The winning copy of each key is kept beside the clean table, in a state partitioned by date; a merge
    rewrites the dates it touches there, and the clean table that follows is published. The state belongs
    to its input, and merging a batch again changes nothing, so a run that was stopped is simply repeated.
    """
    use_utc(spark)
    path = landed_path(spark, raw_table_path(raw_dir, table))
    raw = read_raw(spark, path, table)
    base = workspace_dir(spark)
    store = PartitionedVersions(spark, os.path.join(base, "incremental", f"{table}-{content_fingerprint(spark, [path])}"), STATE_PART)
    early = F.coalesce(F.col("ingested_at") < F.lit(cutoff), F.lit(False))
    for batch in (raw.filter(early), raw.filter(~early)):
        merge_batch(store, batch, table)
    state = store.read()
    clean = spark.createDataFrame([], CLEAN_SCHEMAS[table]) if state is None else clean_from_state(state, table)
    return write_clean_table(spark, clean, table, base)


def incremental_events_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert the later batch of raw events into the stored clean events table."""
    return incremental_merge(spark, raw_dir, EVENTS)


def incremental_retries_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert the later batch of raw retry rows into the stored clean retries table."""
    return incremental_merge(spark, raw_dir, RETRIES)
