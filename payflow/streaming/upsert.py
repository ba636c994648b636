"""Keeping clean tables and derived outputs current from raw streams.

Each micro-batch is merged into a versioned state of winning copies (see
`payflow.operators.incremental`), so the clean table always equals cleaning
every row received so far: an earlier-created copy that arrives late
replaces the stored row, and an invalid earliest copy removes its key.
Merging is idempotent, so when a restart replays the last batch from the
checkpoint nothing is lost or counted twice.

Derived outputs (alerts, sessions, reports) are pure functions of the
clean state and are republished as a new version after each batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payflow.operators.incremental import STATE_PART, clean_from_state, merge_batch
from payflow.schemas import CLEAN_SCHEMAS
from payflow.sources.tables import PartitionedVersions, VersionedTable, list_subdirs, write_text_file
from payflow.streaming.source import raw_stream


class CleanState:
    """The stored winners of one table and the clean table they imply."""

    def __init__(self, spark: SparkSession, base: str, table: str):
        self.spark = spark
        self.table = table
        self.store = PartitionedVersions(spark, os.path.join(base, f"state_{table}"), STATE_PART)

    def merge(self, raw_batch: DataFrame) -> list[str]:
        """Merge a raw batch; returns the state dates it rewrote."""
        return merge_batch(self.store, raw_batch, self.table)

    def clean(self, dates: list[str] | None = None) -> DataFrame | None:
        """The clean table, or only its rows stored under `dates`; None before any batch."""
        state = self.store.read(dates)
        return None if state is None else clean_from_state(state, self.table)

    def clean_or_empty(self, dates: list[str] | None = None) -> DataFrame:
        """Like `clean`, but an empty clean table before any batch."""
        out = self.clean(dates)
        return out if out is not None else self.spark.createDataFrame([], CLEAN_SCHEMAS[self.table])


def run_until_caught_up(
    spark: SparkSession,
    raw_path: str,
    table: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every raw row available now, batch by batch, then stop.

    Progress is kept in `checkpoint`; calling again later continues with the
    rows that landed since, without repeating committed batches.
    """
    stream = raw_stream(spark, raw_path, table, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class Refreshed:
    """How far an output has followed a state: the state's version at the last finished refresh.

    A batch whose merge was stored but whose refresh was cut short is not forgotten: the next refresh starts
    from the same version and covers the partitions that both batches touched.
    """

    def __init__(self, state: CleanState, base: str):
        self.state = state
        self.base = os.path.join(base, f"refreshed_{state.table}")

    def version(self) -> int:
        return max((int(name) for name in list_subdirs(self.state.spark, self.base)), default=0)

    def follow(self, refresh: Callable[[list[str], int], None]) -> None:
        """Call `refresh` with the touched partitions and the version before, if the state has moved on."""
        before = self.version()
        touched, latest = self.state.store.touched_since(before)
        if latest > before:
            refresh(touched, before)
            write_text_file(self.state.spark, f"{self.base}/{latest}/done", "")


class Published:
    """A derived output republished as a new version after each batch."""

    def __init__(self, spark: SparkSession, base: str, name: str):
        self.table = VersionedTable(spark, os.path.join(base, name))

    def publish(self, df: DataFrame) -> None:
        self.table.write_next(df)

    def read(self) -> DataFrame | None:
        return self.table.read()
