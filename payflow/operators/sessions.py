"""Sessionisation of client activity without a per-client window.

A session is a maximal run of a client's events in which each event follows
the previous one by at most `gap`. Windowing over a whole client would sort
the busiest client (a large share of all events) in one task. Instead:

1. events are cut into (client, time slice) pieces of `slice_seconds`;
   within a piece a window gives each event its predecessor;
2. the first event of a piece takes its predecessor from the latest event of
   the client's previous non-empty piece, looked up in a table of one row per
   piece (small: pieces, not events);
3. an event starts a session when it has no predecessor within `gap`;
4. each event's session start is the latest start at or before it, found the
   same way (within the piece, else from earlier pieces);
5. sessions are aggregated by (client, session start), combining map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(
    events: DataFrame,
    key: str = "client_id",
    time_col: str = "created_at",
    gap_seconds: int = 1800,
    slice_seconds: int = 3600,
) -> DataFrame:
    """Add `session_start`, the first event time of the event's session."""
    t_us = F.unix_micros(F.col(time_col))
    sliced = events.withColumn("__slice", F.floor(t_us / F.lit(slice_seconds * 1_000_000)).cast("long"))
    in_piece = Window.partitionBy(key, "__slice").orderBy(F.col(time_col))
    sliced = sliced.withColumn("__prev", F.lag(time_col).over(in_piece))

    pieces = sliced.groupBy(key, "__slice").agg(F.max(time_col).alias("__piece_last"))
    by_client = Window.partitionBy(key).orderBy("__slice")
    pieces = pieces.withColumn("__prev_piece_last", F.lag("__piece_last").over(by_client))

    linked = sliced.join(pieces.select(key, "__slice", "__prev_piece_last"), [key, "__slice"], "inner")
    prev = F.coalesce(F.col("__prev"), F.col("__prev_piece_last"))
    gap_us = F.lit(gap_seconds * 1_000_000)
    is_start = prev.isNull() | ((t_us - F.unix_micros(prev)) > gap_us)
    flagged = linked.withColumn("__start", F.when(is_start, F.col(time_col)))

    # by value, so that all events of one time see the session that one of them starts
    upto = in_piece.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("__start_in_piece", F.max("__start").over(upto))
    starts = flagged.groupBy(key, "__slice").agg(F.max("__start").alias("__piece_start"))
    earlier = Window.partitionBy(key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("__carried_start", F.max("__piece_start").over(earlier))
    out = flagged.join(starts.select(key, "__slice", "__carried_start"), [key, "__slice"], "inner")
    return out.withColumn("session_start", F.coalesce("__start_in_piece", "__carried_start")).drop(
        "__slice", "__prev", "__prev_piece_last", "__start", "__start_in_piece", "__carried_start"
    )


def session_summary(events: DataFrame, measures: list[Column], key: str = "client_id", time_col: str = "created_at") -> DataFrame:
    """One row per (key, session_start) with the session end and `measures`."""
    return assign_sessions(events, key, time_col).groupBy(key, "session_start").agg(
        F.max(time_col).alias("session_end"), *measures
    )
