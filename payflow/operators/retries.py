"""Retry roll-ups and the event-retry join.

Retries are always totalled per original event before they meet the events,
so a retried event is never multiplied by its retries, the join sees at most
one row per event on each side, and the aggregation combines map-side (a
single event referenced many times collapses before the shuffle).

The stored clean layer keeps these totals beside its events (`CleanLayer.tables_with_totals`): they are joined
while deduplication has the events partitioned by id anyway. Functions here use them where events carry them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETRY_TOTALS = [
    "retries",
    "successful_retries",
    "failed_retries",
    "max_attempt",
    "first_retry_time",
    "first_success_time",
    "last_retry_time",
    "last_retry_status",
]


def retries_per_event(retries: DataFrame) -> DataFrame:
    """One row per original_event_id with counts, attempts and first/last times."""
    success = F.col("retry_status") == "success"
    return retries.groupBy("original_event_id").agg(
        F.count(F.lit(1)).alias("retries"),
        F.count_if(success).alias("successful_retries"),
        F.count_if(F.col("retry_status") == "failed").alias("failed_retries"),
        F.max("retry_attempt").alias("max_attempt"),
        F.min("retry_time").alias("first_retry_time"),
        F.min(F.when(success, F.col("retry_time"))).alias("first_success_time"),
        F.max("retry_time").alias("last_retry_time"),
        F.max_by("retry_status", F.struct("retry_time", "retry_id")).alias("last_retry_status"),
    )


def has_totals(events: DataFrame) -> bool:
    return set(RETRY_TOTALS) <= set(events.columns)


def events_with_retry_totals(events: DataFrame, retries: DataFrame) -> DataFrame:
    """Each event with its retry totals; events without retries get 0 counts.

    Events that carry totals already are returned as they are.

    The match is exact text equality of event_id and original_event_id, so
    orphan retries (and upper-case references) drop out here.
    """
    if has_totals(events):
        return events
    per_event = retries_per_event(retries)
    joined = events.join(per_event, events["event_id"] == per_event["original_event_id"], "left").drop(
        "original_event_id"
    )
    return joined.fillna(0, subset=["retries", "successful_retries", "failed_retries"])


def retried_events(events: DataFrame, retries: DataFrame, *columns: str) -> DataFrame:
    """Only the events that were retried: their id, `columns` and retry totals.

    Events that carry totals are only filtered. Others meet their retries in a join, which exchanges the id
    and `columns` of every event. Reports add the result up on its own and join what is left.
    """
    if has_totals(events):
        return events.filter(F.col("retries") > 0).select("event_id", *columns, *[c for c in RETRY_TOTALS if c not in columns])
    per_event = retries_per_event(retries).withColumnRenamed("original_event_id", "event_id")
    return events.select("event_id", *columns).join(per_event, "event_id")
