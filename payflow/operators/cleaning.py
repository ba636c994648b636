"""Cleaning operators for clients, payment events and retry logs.

Every table goes through the same stages, in this order:

1. parse: time columns are parsed to UTC (`<column>_ts`), raw text is kept;
2. deduplicate: one row per raw key, the earliest by parsed time;
3. validate: rows failing a rule get the first failed rule as `reject_reason`;
4. normalise: categories, codes, amounts and names are put in canonical form.

Deduplicating before validating means a key whose earliest copy is invalid
has no clean row even when a later copy is valid. All work is built-in
column expressions. Rows are dealt over all tasks first, then the earliest
copies that each task found are shuffled on the key.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.functions import (
    clean_company_name,
    enum,
    fixed_code,
    is_uuid,
    parse_amount,
    parse_attempt,
    parse_utc_timestamp,
    strip,
)
from payflow.operators.dedup import copy_order, first_per_key, losing_copies
from payflow.schemas import (
    CLIENTS,
    DEDUP_KEY,
    DEDUP_TIME,
    EVENT_STATUSES,
    EVENT_TYPES,
    EVENTS,
    LANDING_COLUMNS,
    RAW_COLUMNS,
    RETRIES,
    RETRY_STATUSES,
    SECTORS,
    TIERS,
    TIME_COLUMNS,
)

REJECT_REASON = "reject_reason"

# Validation rules in the order they are applied, per table.
REJECT_RULES = {
    CLIENTS: [],
    EVENTS: ["missing_key"],
    RETRIES: ["missing_key", "bad_retry_id", "bad_event_ref", "bad_attempt"],
}


def ts(name: str) -> str:
    """Name of the parsed copy of a raw time column."""
    return f"{name}_ts"


def raw_columns(table: str) -> list[str]:
    return RAW_COLUMNS[table] + LANDING_COLUMNS[table]


def parse_times(raw: DataFrame, table: str) -> DataFrame:
    """Add a parsed UTC timestamp next to each raw time column."""
    return raw.withColumns({ts(c): parse_utc_timestamp(c) for c in TIME_COLUMNS[table]})


def tie_columns(table: str) -> list[str]:
    """Raw columns that break ties between copies with the same parsed time.

    The remaining raw columns in table order, then the raw time text itself,
    so that the choice is total.
    """
    key, time = DEDUP_KEY[table], DEDUP_TIME[table]
    rest = [c for c in raw_columns(table) if c not in (key, time)]
    return rest + [time]


def dedup_order(table: str) -> list[Column]:
    return copy_order(ts(DEDUP_TIME[table]), tie_columns(table))


def deduplicate(parsed: DataFrame, table: str) -> DataFrame:
    """The earliest copy of each raw key (null keys form one group)."""
    return first_per_key(parsed, DEDUP_KEY[table], dedup_order(table))


def reject_reason(table: str) -> Column:
    """First validation rule a deduplicated row fails, or null when it passes."""
    if table == EVENTS:
        return F.when(
            F.col("event_id").isNull() | F.col("client_id").isNull() | F.col(ts("created_at")).isNull(),
            F.lit("missing_key"),
        )
    if table == RETRIES:
        return (
            F.when(
                F.col("retry_id").isNull()
                | F.col("original_event_id").isNull()
                | F.col(ts("retry_time")).isNull(),
                F.lit("missing_key"),
            )
            .when(~is_uuid("retry_id"), F.lit("bad_retry_id"))
            .when(~is_uuid("original_event_id"), F.lit("bad_event_ref"))
            .when(parse_attempt("retry_attempt").isNull(), F.lit("bad_attempt"))
        )
    return F.lit(None).cast("string")


def validate(deduped: DataFrame, table: str) -> DataFrame:
    return deduped.withColumn(REJECT_REASON, reject_reason(table))


def normalize_clients(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("client_id"),
        clean_company_name("client_name").alias("client_name"),
        enum("sector", SECTORS).alias("sector"),
        enum("contract_tier", TIERS).alias("contract_tier"),
        F.col(ts("sign_up_date")).alias("sign_up_date"),
        F.col("notes"),
    )


def clean_error_code(code: str | Column, clean_status: Column) -> Column:
    """Upper-cased stripped code; blank, NONE or NAN become UNKNOWN if failed, else NONE."""
    v = F.upper(strip(code))
    blank = v.isNull() | v.isin("", "NONE", "NAN")
    return (
        F.when(blank & (clean_status == "failed"), F.lit("UNKNOWN"))
        .when(blank, F.lit("NONE"))
        .otherwise(v)
    )


def normalize_events(df: DataFrame, *kept: str) -> DataFrame:
    """The clean columns of valid rows, then further columns to keep."""
    status = enum("status", EVENT_STATUSES)
    return df.select(
        F.col("event_id"),
        strip("client_id").alias("client_id"),
        enum("type", EVENT_TYPES).alias("type"),
        parse_amount("amount").alias("amount"),
        fixed_code("currency", 3, "XXX").alias("currency"),
        status.alias("status"),
        clean_error_code("error_code", status).alias("error_code"),
        fixed_code("origin_country", 2, "XX").alias("origin_country"),
        fixed_code("destination_country", 2, "XX").alias("destination_country"),
        F.col(ts("created_at")).alias("created_at"),
        F.col(ts("completed_at")).alias("completed_at"),
        F.col("ingested_at"),
        *kept,
    )


def normalize_retries(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("retry_id"),
        F.col("original_event_id"),
        parse_attempt("retry_attempt").alias("retry_attempt"),
        enum("retry_status", RETRY_STATUSES).alias("retry_status"),
        F.col(ts("retry_time")).alias("retry_time"),
        F.col("ingested_at"),
    )


NORMALIZERS = {CLIENTS: normalize_clients, EVENTS: normalize_events, RETRIES: normalize_retries}


class CleanStages:
    """The intermediate frames of one table's cleaning, for audits and reuse.

    Each stage is planned on first use, so a job that needs only some of them
    does not pay for analysing the others.
    """

    def __init__(self, raw: DataFrame, table: str):
        self.raw = raw
        self.table = table

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_times(self.raw, self.table)

    @cached_property
    def deduped(self) -> DataFrame:
        # One task reads a whole row group of a file, however large, and would spill when it sorts the copies.
        dealt = self.raw.repartition(*raw_columns(self.table))
        return deduplicate(parse_times(dealt, self.table), self.table)

    @cached_property
    def validated(self) -> DataFrame:
        return validate(self.deduped, self.table)

    @cached_property
    def clean(self) -> DataFrame:
        kept = self.validated.filter(F.col(REJECT_REASON).isNull())
        return NORMALIZERS[self.table](kept)

    def duplicates(self) -> DataFrame:
        """Raw rows (with parsed times) that lost the one-row-per-key choice."""
        return losing_copies(self.parsed, self.deduped)

    def rejected(self) -> DataFrame:
        """Deduplicated rows that fail a validation rule, with the rule."""
        return self.validated.filter(F.col(REJECT_REASON).isNotNull())


def clean_stages(raw: DataFrame, table: str) -> CleanStages:
    return CleanStages(raw, table)


def clean_clients(raw_clients: DataFrame) -> DataFrame:
    """Clean client accounts: earliest record per raw client_id, normalised; no row dropped."""
    return clean_stages(raw_clients, CLIENTS).clean


def clean_events(raw_events: DataFrame) -> DataFrame:
    """Clean payment events: parse, earliest copy per event_id, drop missing keys, normalise."""
    return clean_stages(raw_events, EVENTS).clean


def clean_retries(raw_retries: DataFrame) -> DataFrame:
    """Clean retry logs: parse, earliest copy per retry_id, drop invalid rows, normalise."""
    return clean_stages(raw_retries, RETRIES).clean
