"""How the clean events table changed as rows arrived, from one pass over all copies of each event.

Late rows and resent copies change the table. A copy of an event is the winner from its arrival until a
copy that comes before it in the order of deduplication arrives. So whether a copy was the winner at a
given time follows from the earliest arrival among the copies before it; no table is rebuilt per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payflow.operators.cleaning import REJECT_REASON, dedup_order, normalize_events, parse_times, ts, validate
from payflow.operators.dedup import rank_copies
from payflow.schemas import EVENTS


def _daily_copies(raw_events: DataFrame) -> DataFrame:
    """Of each event's copies that arrive on one UTC date (`__arrival`), the first in order of deduplication.

    Nothing here asks for the table within a day, so that copy stands for all; most others never leave their
    map task, and an event has one row per day at most.
    """
    parsed = parse_times(raw_events.filter("event_id is not null"), EVENTS).withColumn("__arrival", F.to_date("ingested_at"))
    return rank_copies(parsed, ["event_id", "__arrival"], dedup_order(EVENTS), "__rank").filter("__rank = 1")


def events_by_knowledge(raw_events: DataFrame, days_known: int = 2) -> DataFrame:
    """Clean events with `event_date` and two flags: `early` and `final`.

    `early` marks events as they stood at 00:00 UTC, `days_known` days after their own creation date began,
    and `final` those of the full table; an event that changed has a row for each. Rows without arrival time
    are only known in the end.
    """
    before = Window.partitionBy("event_id").orderBy(*dedup_order(EVENTS))
    ranked = _daily_copies(raw_events).withColumns(
        {"__rank": F.row_number().over(before), "__beaten": F.min("__arrival").over(before.rowsBetween(Window.unboundedPreceding, -1))}
    )
    known = F.date_add(F.to_date(ts("created_at")), days_known)
    early = (F.col("__arrival") < known) & (F.col("__beaten").isNull() | (F.col("__beaten") >= known))
    flagged = ranked.withColumns({"early": F.coalesce(early, F.lit(False)), "final": F.col("__rank") == 1})
    valid = validate(flagged.filter("early or final"), EVENTS).filter(F.col(REJECT_REASON).isNull())
    clean = normalize_events(valid, "early", "final")
    return clean.withColumn("event_date", F.to_date("created_at"))


def event_changes(raw_events: DataFrame) -> DataFrame:
    """The changes of the clean events table by arrival date: change_date, change and the event's clean row.

    A copy becomes the winner on its date if it comes before all copies that arrived earlier. `change` compares
    it with the winner before: insert, update, or delete where the new winner is invalid; the row is then the
    old one. Winners with equal clean rows change nothing. Rows without arrival time are ignored.
    """
    copies = _daily_copies(raw_events.filter("ingested_at is not null"))
    ranked = copies.withColumn("__rank", F.row_number().over(Window.partitionBy("event_id").orderBy(*dedup_order(EVENTS))))
    arrivals = Window.partitionBy("event_id").orderBy("__arrival")
    best = F.min("__rank").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    winners = ranked.withColumn("__best", best).filter("__best is null or __rank < __best")
    valid = validate(winners, EVENTS).withColumn("__valid", F.col(REJECT_REASON).isNull())
    clean = normalize_events(valid, "__valid", "__arrival")
    columns = [c for c in clean.columns if c not in ("__valid", "__arrival")]
    now = F.when(F.col("__valid"), F.struct(*columns))
    steps = clean.select("event_id", "__arrival", now.alias("__now"))
    steps = steps.withColumn("__before", F.lag("__now").over(arrivals)).filter(~F.col("__now").eqNullSafe(F.col("__before")))
    change = F.when(F.col("__before").isNull(), "insert").when(F.col("__now").isNull(), "delete").otherwise("update")
    return steps.select(F.col("__arrival").alias("change_date"), change.alias("change"), F.coalesce("__now", "__before").alias("__row")).select(
        "change_date", "change", "__row.*"
    )
