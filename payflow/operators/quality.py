"""Data-quality measures over the cleaning stages.

Counters come back as DataFrames of
`(table_name, column_name, check_name, affected_rows, total_rows)`.
Each table's counters are computed in one aggregation over its rows and then
unpivoted, so no counter costs its own pass over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.operators.cleaning import REJECT_REASON, REJECT_RULES, CleanStages, ts
from payflow.schemas import CLIENTS, DEDUP_KEY, EVENTS, OPEN_STATUSES, RETRIES, TIME_COLUMNS

AUDIT_COLUMNS = ["table_name", "column_name", "check_name", "affected_rows", "total_rows"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def one_row(aggregated: DataFrame) -> Column:
    """A one-row aggregate as a scalar subquery: a struct of its columns.

    The subquery runs once and its value is used like a literal, so measures
    such as a global mean reach every row without a join.
    """
    return aggregated.select(F.struct(*aggregated.columns)).scalar()


def counters(
    df: DataFrame,
    table: str,
    check: str,
    affected: dict[str | None, Column],
    total: Column | None = None,
) -> DataFrame:
    """One aggregation of several counters, unpivoted to one row per column.

    `affected` maps a column name (or None) to the count expression.
    """
    names = list(affected)
    aliases = [f"__c{i}" for i in range(len(names))]
    total = total if total is not None else F.count(F.lit(1))
    agg = df.agg(total.cast("long").alias("total_rows"), *[e.cast("long").alias(a) for e, a in zip(affected.values(), aliases)])
    stack = ", ".join(
        f"{'CAST(NULL AS STRING)' if n is None else repr(n)}, {a}" for n, a in zip(names, aliases)
    )
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(names)}, {stack}) AS (column_name, affected_rows)"),
        F.col("total_rows"),
    ).select(
        "table_name",
        "column_name",
        F.lit(check).alias("check_name"),
        "affected_rows",
        "total_rows",
    )


def null_timestamps(stages: CleanStages) -> DataFrame:
    """Time values that are missing or unparseable, over all raw rows."""
    cols = TIME_COLUMNS[stages.table]
    return counters(
        stages.parsed, stages.table, "null_timestamp", {c: F.count_if(F.col(ts(c)).isNull()) for c in cols}
    )


def missing_completion(events: CleanStages) -> DataFrame:
    """Raw events without a completion time whose raw status is not exactly processing/created."""
    open_status = F.coalesce(F.col("status").isin(OPEN_STATUSES), F.lit(False))
    cond = F.col(ts("completed_at")).isNull() & ~open_status
    return counters(events.parsed, EVENTS, "missing_completion", {"completed_at": F.count_if(cond)})


def key_groups(df: DataFrame, key: str) -> Column:
    """Number of distinct keys, the null key counting as one group."""
    k = F.col(key)
    return F.count_distinct(k) + F.coalesce(F.max(k.isNull().cast("long")), F.lit(0))


def duplicates(stages: CleanStages) -> DataFrame:
    """Raw rows removed by keeping one row per raw key."""
    key = DEDUP_KEY[stages.table]
    n = F.count(F.lit(1))
    return counters(stages.raw, stages.table, "duplicate_key", {key: n - key_groups(stages.raw, key)})


FALLBACKS = {
    CLIENTS: {"sector": "unknown", "contract_tier": "unknown"},
    EVENTS: {
        "type": "unknown",
        "status": "unknown",
        "currency": "XXX",
        "error_code": "UNKNOWN",
        "origin_country": "XX",
        "destination_country": "XX",
    },
    RETRIES: {"retry_status": "unknown"},
}


def fallbacks(stages: CleanStages, clean: DataFrame | None = None) -> DataFrame:
    """Clean values equal to their fallback; events are totalled before the key filter.

    `clean` may be a stored copy of the stage's clean table. The events total
    (rows after deduplication) is the number of raw key groups, which a plain
    aggregation over the raw rows gives without the deduplication window.
    """
    clean = clean if clean is not None else stages.clean
    affected = {c: F.count_if(F.col(c) == v) for c, v in FALLBACKS[stages.table].items()}
    out = counters(clean, stages.table, "fallback", affected)
    if stages.table == EVENTS:
        total = stages.raw.agg(key_groups(stages.raw, DEDUP_KEY[EVENTS])).scalar()
        out = out.withColumn("total_rows", total)
    return out.select(*AUDIT_COLUMNS)


def rejects(stages: CleanStages) -> DataFrame:
    """Deduplicated rows charged to the first validation rule they fail, zeros included."""
    rules = REJECT_RULES[stages.table]
    reason = F.col(REJECT_REASON)
    df = stages.validated
    agg = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(reason == r).alias(r) for r in rules],
    )
    stack = ", ".join(f"'{r}', {r}" for r in rules)
    return agg.select(
        F.lit(stages.table).alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.expr(f"stack({len(rules)}, {stack}) AS (check_name, affected_rows)"),
        F.col("total_rows"),
    ).select(*AUDIT_COLUMNS)


def table_profile(df: DataFrame, stage: str, table: str) -> DataFrame:
    """Row count, column count and column names of one table at one stage."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(stage).alias("stage"),
        F.lit(table).alias("table_name"),
        F.col("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def quarantine_rows(stages: CleanStages) -> DataFrame:
    """Every raw row cleaning removes, with the first reason it fails.

    Losing copies are `duplicate`; the deduplicated rows failing a rule carry
    that rule. Columns: the raw columns plus `reason`.
    """
    raw_cols = stages.raw.columns
    dup = stages.duplicates().select(*raw_cols, F.lit("duplicate").alias("reason"))
    rej = stages.rejected().select(*raw_cols, F.col(REJECT_REASON).alias("reason"))
    return dup.unionByName(rej)
