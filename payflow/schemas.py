"""Column lists of the raw landing tables and the clean layer.

Raw tables carry text exactly as the upstream exports do: every column is a
nullable string except `ingested_at`, which the landing system stamps as a
UTC timestamp. Clean tables have typed columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CLIENTS = "clients"
EVENTS = "events"
RETRIES = "retries"

# Landing table name for each logical table.
RAW_TABLE_NAMES = {
    CLIENTS: "client_accounts",
    EVENTS: "payment_events",
    RETRIES: "retry_logs",
}

RAW_CLIENT_COLUMNS = ["client_id", "client_name", "sector", "contract_tier", "sign_up_date", "notes"]
RAW_EVENT_COLUMNS = [
    "event_id",
    "client_id",
    "type",
    "amount",
    "currency",
    "status",
    "error_code",
    "origin_country",
    "destination_country",
    "created_at",
    "completed_at",
]
RAW_RETRY_COLUMNS = ["retry_id", "original_event_id", "retry_attempt", "retry_status", "retry_time"]

# Columns stamped by the landing system rather than exported upstream.
LANDING_COLUMNS = {CLIENTS: [], EVENTS: ["ingested_at"], RETRIES: ["ingested_at"]}

RAW_COLUMNS = {
    CLIENTS: RAW_CLIENT_COLUMNS,
    EVENTS: RAW_EVENT_COLUMNS,
    RETRIES: RAW_RETRY_COLUMNS,
}

# Partition column of the stored clean events: UTC creation date.
EVENT_DATE = "event_date"

# Key and time column used to keep one row per key.
DEDUP_KEY = {CLIENTS: "client_id", EVENTS: "event_id", RETRIES: "retry_id"}
DEDUP_TIME = {CLIENTS: "sign_up_date", EVENTS: "created_at", RETRIES: "retry_time"}
TIME_COLUMNS = {
    CLIENTS: ["sign_up_date"],
    EVENTS: ["created_at", "completed_at"],
    RETRIES: ["retry_time"],
}


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


AMOUNT = DecimalType(18, 4)

CLEAN_CLIENTS_SCHEMA = _struct(
    [
        ("client_id", StringType()),
        ("client_name", StringType()),
        ("sector", StringType()),
        ("contract_tier", StringType()),
        ("sign_up_date", TimestampType()),
        ("notes", StringType()),
    ]
)

CLEAN_EVENTS_SCHEMA = _struct(
    [
        ("event_id", StringType()),
        ("client_id", StringType()),
        ("type", StringType()),
        ("amount", AMOUNT),
        ("currency", StringType()),
        ("status", StringType()),
        ("error_code", StringType()),
        ("origin_country", StringType()),
        ("destination_country", StringType()),
        ("created_at", TimestampType()),
        ("completed_at", TimestampType()),
        ("ingested_at", TimestampType()),
    ]
)

CLEAN_RETRIES_SCHEMA = _struct(
    [
        ("retry_id", StringType()),
        ("original_event_id", StringType()),
        ("retry_attempt", IntegerType()),
        ("retry_status", StringType()),
        ("retry_time", TimestampType()),
        ("ingested_at", TimestampType()),
    ]
)

CLEAN_SCHEMAS = {
    CLIENTS: CLEAN_CLIENTS_SCHEMA,
    EVENTS: CLEAN_EVENTS_SCHEMA,
    RETRIES: CLEAN_RETRIES_SCHEMA,
}

SECTORS = ["credit", "logistics", "payroll", "retail", "services"]
TIERS = ["basic", "standard", "premium", "enterprise"]
EVENT_TYPES = ["pay_in", "pay_out"]
EVENT_STATUSES = ["created", "processing", "completed", "failed"]
RETRY_STATUSES = ["success", "failed"]
OPEN_STATUSES = ["processing", "created"]
