"""Column expressions: text, time, number and identifier rules."""

from payflow.functions.ids import canonical_uuid, is_uuid
from payflow.functions.numbers import (
    AMOUNT_TYPE,
    parse_amount,
    parse_attempt,
    pct,
    ratio,
    round2,
)
from payflow.functions.text import (
    NULL_TOKENS,
    WHITESPACE_CLASS,
    clean_company_name,
    enum,
    fixed_code,
    null_tokens,
    strip,
    title_case,
)
from payflow.functions.times import (
    hour_start,
    hours_between,
    micros_between,
    parse_utc_timestamp,
)

__all__ = [
    "AMOUNT_TYPE",
    "NULL_TOKENS",
    "WHITESPACE_CLASS",
    "canonical_uuid",
    "clean_company_name",
    "enum",
    "fixed_code",
    "hour_start",
    "hours_between",
    "is_uuid",
    "micros_between",
    "null_tokens",
    "parse_amount",
    "parse_attempt",
    "parse_utc_timestamp",
    "pct",
    "ratio",
    "round2",
    "strip",
    "title_case",
]
