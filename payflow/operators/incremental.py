"""Upserting later batches of raw rows into a clean table.

The stored state is the winning raw copy of every key seen so far (raw text
plus parsed times), valid or not: a key whose earliest copy is invalid must
stay absent even when a later batch brings a valid copy. Merging a batch
only re-decides the keys it touches:

    touched   = stored winners whose key is in the batch
    merged    = earliest copy per key over touched + batch
    new state = stored winners of untouched keys + merged

The state is partitioned by the UTC date of each winner's time, so a merge
rewrites only the dates holding a touched key or a new winner; a later copy
of an event usually lands on the same or the next day.

The clean table is the state's valid rows, normalised. Choosing the winner
is a minimum over a total order, so merging a batch twice, or rerunning a
merge that stopped half-way, leaves the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.operators.cleaning import NORMALIZERS, REJECT_REASON, deduplicate, parse_times, ts, validate
from payflow.schemas import DEDUP_KEY, DEDUP_TIME
from payflow.sources.tables import PartitionedVersions


def batch_winners(raw_batch: DataFrame, table: str) -> DataFrame:
    """The earliest copy per key within one batch of raw rows."""
    return deduplicate(parse_times(raw_batch, table), table)


STATE_PART = "state_date"


def state_partition(table: str) -> Column:
    """Partition of a stored winner: the UTC date of its parsed time, or a marker for none."""
    day = F.date_format(F.to_date(F.col(ts(DEDUP_TIME[table]))), "yyyy-MM-dd")
    return F.coalesce(day, F.lit(PartitionedVersions.EMPTY))


def merge_batch(store: PartitionedVersions, raw_batch: DataFrame, table: str) -> list[str]:
    """Merge one raw batch into the stored state, rewriting only the partitions it touches.

    Touched partitions are those of the batch's winners and those holding a
    stored winner of a key in the batch; their list (dates, so small) is the
    only thing collected. Returns the touched partitions.
    """
    key = DEDUP_KEY[table]
    part = state_partition(table)
    winners = batch_winners(raw_batch, table)
    state = store.read()
    batch_parts = winners.select(part.alias(STATE_PART))
    if state is None:
        touched = sorted(r[0] for r in batch_parts.distinct().collect())
        store.write(_by_partition(winners.withColumn(STATE_PART, part), key), touched)
        return touched
    keys = winners.select(F.col(key).alias("__k")).distinct()
    hits = state.join(keys, state[key].eqNullSafe(keys["__k"]), "left_semi").select(part.alias(STATE_PART))
    touched = sorted(r[0] for r in hits.unionByName(batch_parts).distinct().collect())
    current = store.read(touched)
    merged = deduplicate(current.unionByName(winners), table)
    store.write(_by_partition(merged.withColumn(STATE_PART, part), key), touched)
    return touched


def _by_partition(df: DataFrame, key: str) -> DataFrame:
    """Range-partition on (date, key) so each task writes few, large files per date."""
    return df.repartitionByRange(F.col(STATE_PART), F.col(key))


def clean_from_state(state: DataFrame, table: str) -> DataFrame:
    """The clean table implied by a state of winning copies."""
    valid = validate(state, table).filter(F.col(REJECT_REASON).isNull())
    return NORMALIZERS[table](valid)
