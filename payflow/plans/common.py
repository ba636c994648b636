"""Shared set-up for the jobs: session settings and the clean layer.

`clean_layer` plans the cleaning of the raw tables below a folder. Jobs that
only need the clean tables call `.tables()`, which reuses a stored snapshot
of the clean layer when one exists for exactly these raw files (keyed by
their size, file count and modification time) and writes one otherwise, so
the deduplication shuffle runs once per raw snapshot rather than once per
report. Audits, which look at raw rows, use the stages directly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from payflow.operators.cleaning import CleanStages, clean_stages
from payflow.operators.retries import RETRY_TOTALS, events_with_retry_totals
from payflow.schemas import CLIENTS, EVENTS, RETRIES
from payflow.sources.raw import landed_path, raw_table_path, read_raw
from payflow.sources.tables import VersionedTable, content_fingerprint, workspace_dir

# Set to "false" to always recompute the clean layer from the raw tables.
REUSE_CONF = "spark.payflow.reuseCleanLayer"

# Snapshots already opened in this process, so their file listing is reused.
_SNAPSHOTS: dict[tuple[int, str], tuple[DataFrame, DataFrame, DataFrame]] = {}


def use_utc(spark: SparkSession) -> None:
    """Hour and day buckets are UTC; the session time zone decides them."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


class CleanLayer:
    """The cleaning stages of the three raw tables below one folder.

    Raw tables are opened on first use, so a job answered from a stored
    snapshot never lists or plans the raw files.
    """

    def __init__(self, spark: SparkSession, raw_dir: str | None = None, raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self._raw = raw

    def _stages(self, table: str) -> CleanStages:
        if self._raw is not None:
            return clean_stages(self._raw[table], table)
        return clean_stages(read_raw(self.spark, raw_table_path(self.raw_dir, table), table), table)

    @cached_property
    def clients(self) -> CleanStages:
        return self._stages(CLIENTS)

    @cached_property
    def events(self) -> CleanStages:
        return self._stages(EVENTS)

    @cached_property
    def retries(self) -> CleanStages:
        return self._stages(RETRIES)

    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The clean clients, events and retries, from a stored snapshot when possible."""
        stored = stored_snapshot(self) if self.raw_dir else None
        if stored is not None:
            return stored[0], stored[1].drop(*RETRY_TOTALS), stored[2]
        return self.clients.clean, self.events.clean, self.retries.clean

    def tables_with_totals(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Like `tables`, but each event carries its retry totals, so that reports need no join by event id."""
        stored = stored_snapshot(self) if self.raw_dir else None
        if stored is not None:
            return stored
        retries = self.retries.clean
        return self.clients.clean, events_with_retry_totals(self.events.clean, retries), retries

    def stages(self) -> dict[str, CleanStages]:
        return {CLIENTS: self.clients, EVENTS: self.events, RETRIES: self.retries}


def clean_layer(spark: SparkSession, raw_dir: str) -> CleanLayer:
    """Plan the cleaning of the raw landing tables below `raw_dir`."""
    use_utc(spark)
    return CleanLayer(spark, raw_dir)


def stored_snapshot(layer: CleanLayer) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """The clean tables of this exact raw snapshot, events with their retry totals, written once and then reused.

    The totals are joined to the events right after deduplication, which has partitioned them by id. The
    result is written from there: no job prunes the snapshot by date, so it isn't exchanged or sorted again.

    Returns None (recompute in the plan) when reuse is switched off or no
    workspace is configured. Concurrent writers of the same snapshot race
    only for the version number; the loser reads the winner's version.
    """
    spark = layer.spark
    if spark.conf.get(REUSE_CONF, "true").lower() != "true":
        return None
    try:
        root = workspace_dir(spark)
    except RuntimeError:
        return None
    paths = [landed_path(spark, raw_table_path(layer.raw_dir, t)) for t in (CLIENTS, EVENTS, RETRIES)]
    snapshot = f"{root}/clean_layer_snapshots/{content_fingerprint(spark, paths)}"
    known = _SNAPSHOTS.get((id(spark), snapshot))
    if known is not None:
        return known
    out: dict[str, DataFrame] = {}
    for table in (CLIENTS, RETRIES, EVENTS):
        store = VersionedTable(spark, f"{snapshot}/{table}")
        df = store.read()
        if df is None:
            clean = layer.stages()[table].clean
            if table == EVENTS:
                clean = events_with_retry_totals(clean, out[RETRIES])
            try:
                store.write_next(clean, compression="zstd")
            except Exception:
                if store.read() is None:
                    raise
            df = store.read()
        out[table] = df
    result = (out[CLIENTS], out[EVENTS], out[RETRIES])
    _SNAPSHOTS[(id(spark), snapshot)] = result
    return result
