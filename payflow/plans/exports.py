"""Tables for other systems: wide payment facts, the change feed, funding needs and reports with repaired ids."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.functions import canonical_uuid, hours_between, strip
from payflow.operators import reports as rep
from payflow.operators.history import event_changes
from payflow.operators.ranking import rank_within
from payflow.plans.cleaning import write_clean_table
from payflow.plans.common import CleanLayer, clean_layer, use_utc
from payflow.plans.reports import published
from payflow.schemas import CLIENTS, EVENTS, RETRIES
from payflow.sources.raw import raw_table_path, read_raw, read_raw_tables
from payflow.sources.tables import VersionedTable, workspace_dir


def payment_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One wide row per payment with client attributes, delay and retry outcome, also written as CSV."""
    clients, events, _ = clean_layer(spark, raw_dir).tables_with_totals()
    wide = events.join(clients.select("client_id", "client_name", "sector", "contract_tier"), "client_id", "left")
    columns = [c for c in events.columns[: events.columns.index("completed_at") + 1]]
    facts = wide.fillna("unknown", subset=["sector", "contract_tier"]).select(
        *columns,
        "client_name",
        "sector",
        "contract_tier",
        hours_between("created_at", "completed_at").alias("delay_hours"),
        F.col("retries").cast("long").alias("retries"),
        "last_retry_status",
        ((F.col("status") == "failed") & (F.col("successful_retries") > 0)).alias("recovered"),
    )
    return published(facts, "payment_facts", [])


def payout_funding_need(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per client and currency, the money needed in advance so that completed payouts never exceed what came in."""
    _, events, _ = clean_layer(spark, raw_dir).tables()
    moved = events.filter("status = 'completed' and type in ('pay_in', 'pay_out') and amount is not null")
    signed = F.when(F.col("type") == "pay_in", F.col("amount")).otherwise(-F.col("amount"))
    account = ["client_id", "currency"]
    instants = moved.groupBy(*account, F.coalesce("completed_at", "created_at").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(signed).alias("moved")
    )
    # Balances of a busy account are summed over several tasks.
    balances = rank_within(instants, account, [F.col("at")], running_sums={"balance": "moved"})
    lowest = F.min(F.struct("balance", "at"))
    need = F.greatest(-F.col("lowest.balance"), F.lit(0))
    out = balances.groupBy(*account).agg(F.sum("n").alias("payments"), F.sum("moved").alias("closing"), lowest.alias("lowest"))
    return out.select(
        *account,
        "payments",
        F.col("closing").cast("decimal(38,4)").alias("closing_balance"),
        need.cast("decimal(38,4)").alias("funding_need"),
        F.when(F.col("lowest.balance") < 0, F.col("lowest.at")).alias("lowest_at"),
    )


def clean_events_change_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each day's arrivals added to, changed in or removed from the clean events, stored by date."""
    use_utc(spark)
    changes = event_changes(read_raw(spark, raw_table_path(raw_dir, EVENTS), EVENTS))
    store = VersionedTable(spark, os.path.join(workspace_dir(spark), "event_changes"))
    store.write_next(changes.repartitionByRange("change_date", "event_id"), ["change_date"])
    return store.read().select(changes.columns)


def with_repaired_ids(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw tables whose ids no longer differ in case, outer spaces or UUID form."""
    client, uuid = {"client_id": F.upper(strip("client_id"))}, canonical_uuid
    return {
        CLIENTS: raw[CLIENTS].withColumns(client),
        EVENTS: raw[EVENTS].withColumns({**client, "event_id": uuid("event_id")}),
        RETRIES: raw[RETRIES].withColumns({c: uuid(c) for c in ("retry_id", "original_event_id")}),
    }


def id_repair_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per client, events, volume and retries of the client report before and after repairing ids.

    The clean tables with repaired ids and their client report are stored beside the ordinary ones.
    """
    measures = {"events": "total_events", "volume": "total_volume", "retries": "total_retries"}
    ordinary = rep.client_summary(*clean_layer(spark, raw_dir).tables_with_totals())
    before = ordinary.groupBy(F.upper(strip("client_id")).alias("client_id")).agg(
        *[F.sum(c).alias(f"{m}_before") for m, c in measures.items()]
    )
    layer = CleanLayer(spark, raw=with_repaired_ids(read_raw_tables(spark, raw_dir)))
    base = os.path.join(workspace_dir(spark), "repaired_ids")
    clean = [write_clean_table(spark, layer.stages()[t].clean, t, base) for t in (CLIENTS, EVENTS, RETRIES)]
    report = published(rep.client_summary(*clean), "client_summary_repaired_ids", rep.sort_client_summary())
    after = report.filter("client_id is not null").select("client_id", *[F.col(c).alias(f"{m}_after") for m, c in measures.items()])
    columns = [f"{m}_{when}" for m in measures for when in ("before", "after")]
    return after.join(before, "client_id", "left").fillna(0).select("client_id", *columns)
