"""Edge cases of each cleaning rule, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from payflow.functions import (
    clean_company_name,
    enum,
    fixed_code,
    is_uuid,
    null_tokens,
    parse_amount,
    parse_attempt,
    parse_utc_timestamp,
    strip,
)
from payflow.operators.cleaning import clean_error_code, clean_stages
from payflow.schemas import EVENTS, RETRIES, SECTORS


def values(spark, items, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_null_tokens(spark):
    got = values(spark, ["", "NULL", "null", "NaN", "nan", "NA", "N/A", "None", " null", None], null_tokens)
    assert got == [None] * 5 + ["NA", "N/A", "None", " null", None]


def test_strip_removes_unicode_whitespace(spark):
    got = values(spark, ["\t RETAIL \n", " x　", "\x1cy\x1f", "a b"], strip)
    assert got == ["RETAIL", "x", "y", "a b"]


def test_timestamps(spark):
    items = [
        "2024-03-05",
        "2024-01-01T23:30:00-05:00",
        "2024-10-01T00:15:42.098243Z",
        "2024-10-01 00:31:59",
        "2024-02-30",
        "2025-02-30 10:00:00",
        "bad",
        "12:30:00",
        "31/12/2024 08:15",
        "NULL",
        None,
    ]
    got = values(spark, items, parse_utc_timestamp)
    assert got[:4] == [
        dt.datetime(2024, 3, 5),
        dt.datetime(2024, 1, 2, 4, 30),
        dt.datetime(2024, 10, 1, 0, 15, 42, 98243),
        dt.datetime(2024, 10, 1, 0, 31, 59),
    ]
    assert got[4:] == [None] * 7


def test_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        df = spark.createDataFrame([("2024-03-05 10:00:00",)], "v string")
        micros = df.select(F.unix_micros(parse_utc_timestamp("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 3, 5, 10, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_categories(spark):
    got = values(spark, ["\tRETAIL ", "mining", None, "Credit"], lambda c: enum(c, SECTORS))
    assert got == ["retail", "unknown", "unknown", "credit"]


def test_codes(spark):
    assert values(spark, [" cop", "EURO", "123", None], lambda c: fixed_code(c, 3, "XXX")) == ["COP", "XXX", "123", "XXX"]
    assert values(spark, [" us", "NA", "COL", None], lambda c: fixed_code(c, 2, "XX")) == ["US", "NA", "XX", "XX"]


def test_company_names(spark):
    items = ["  NORTE-SUR,  s.a.", "o'neil llc", "3m co", "._-", None, "mÜller\tgmbh"]
    got = values(spark, items, clean_company_name)
    assert got == ["Norte Sur S A", "O'Neil Llc", "3M Co", "", None, "Müller Gmbh"]


def test_error_codes(spark):
    df = spark.createDataFrame(
        [("failed", None), ("failed", "none"), ("completed", None), ("completed", " timeout"), ("failed", "NAN")],
        "status string, code string",
    )
    got = [r[0] for r in df.select(clean_error_code("code", F.col("status"))).collect()]
    assert got == ["UNKNOWN", "UNKNOWN", "NONE", "TIMEOUT", "UNKNOWN"]


def test_uuid_forms(spark):
    u = "3f2b5e3a-dd82-4bb0-acad-c1c1b190bd2c"
    good = [u, u.upper(), u.replace("-", ""), "{" + u + "}", "urn:uuid:" + u]
    bad = [" " + u, u + "\n", u[:-1], "not-a-uuid", "0x1234", "", None, "_" + u[1:]]
    assert values(spark, good + bad, is_uuid) == [True] * len(good) + [False] * len(bad)


def test_attempts(spark):
    got = values(spark, ["1", "2.0", " 3 ", "0", "4", "2.5", "2d", "x", None], parse_attempt)
    assert got == [1, 2, 3, None, None, None, None, None, None]


def test_amounts(spark):
    got = values(spark, ["412.38", " 12.5 ", "-3", "1,234.50", "12.3.4", "1e3", None], parse_amount)
    assert [None if v is None else float(v) for v in got] == [412.38, 12.5, -3.0, None, None, None, None]


EVENT_COLS = (
    "event_id string, client_id string, type string, amount string, currency string, status string, "
    "error_code string, origin_country string, destination_country string, created_at string, "
    "completed_at string, ingested_at timestamp"
)


def event(eid, client, created, status="completed", ingested=dt.datetime(2025, 1, 1)):
    return (eid, client, "pay_in", "1.0", "USD", status, None, "CO", "CO", created, None, ingested)


def test_earliest_copy_wins_and_invalid_earliest_drops_key(spark):
    rows = [
        event("a", "C1", "2024-01-01 10:00:00"),
        event("a", "C2", "2024-01-01 09:00:00"),
        event("a", "C3", None),
        event("b", None, "2024-01-01 08:00:00"),
        event("b", "C4", "2024-01-01 09:00:00"),
        event(None, "C5", "2024-01-01 09:00:00"),
        event(None, "C6", "2024-01-01 07:00:00"),
    ]
    stages = clean_stages(spark.createDataFrame(rows, EVENT_COLS), EVENTS)
    clean = {r.event_id: r.client_id for r in stages.clean.collect()}
    assert clean == {"a": "C2"}
    assert stages.deduped.count() == 3


def test_ties_are_broken_the_same_under_any_partitioning(spark):
    rows = [event("k", f"C{i}", "2024-01-01 10:00:00") for i in range(20)]
    df = spark.createDataFrame(rows, EVENT_COLS)
    winners = {clean_stages(df.repartition(n), EVENTS).clean.first().client_id for n in (1, 3, 7)}
    assert winners == {"C0"}


RETRY_COLS = (
    "retry_id string, original_event_id string, retry_attempt string, retry_status string, "
    "retry_time string, ingested_at timestamp"
)


def test_retry_rejects_in_rule_order(spark):
    u = "3f2b5e3a-dd82-4bb0-acad-c1c1b190bd2c"
    v = "8429c164-92b5-491e-91fa-476d0ce754e3"
    t = "2024-01-01 10:00:00"
    ing = dt.datetime(2025, 1, 1)
    rows = [
        ("r1", u, "1", "success", t, ing),
        (None, u, "1", "success", t, ing),
        (u, "bad-ref", "1", "success", t, ing),
        (v, u, "2.5", " Success", t, ing),
        ("{" + u.upper() + "}", v, "2.0", " Success", t, ing),
    ]
    stages = clean_stages(spark.createDataFrame(rows, RETRY_COLS), RETRIES)
    reasons = sorted((r.retry_id or "", r.reject_reason or "") for r in stages.validated.collect())
    assert reasons == sorted(
        [("r1", "bad_retry_id"), ("", "missing_key"), (u, "bad_event_ref"), (v, "bad_attempt"), ("{" + u.upper() + "}", "")]
    )
    clean = stages.clean.collect()
    assert [(r.retry_attempt, r.retry_status) for r in clean] == [(2, "success")]


def test_normalising_is_idempotent(spark):
    """Normalised values are fixed points of normalisation."""
    df = spark.createDataFrame([(" Pay_In ",)], "v string")
    once = df.select(enum("v", ["pay_in"]).alias("v"))
    twice = once.select(enum("v", ["pay_in"]).alias("v"))
    assert once.collect() == twice.collect()
