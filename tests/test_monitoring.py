"""Monitoring operators on small made-up tables, against plain Python."""

import datetime as dt
import itertools
import random
from collections import defaultdict

from pyspark.sql import functions as F

from payflow.operators.history import events_by_knowledge
from payflow.operators.hotspots import frequent_outcomes
from payflow.operators.peers import share_of_lower_peers
from payflow.operators.windows import with_previous
from payflow.schemas import LANDING_COLUMNS, RAW_EVENT_COLUMNS

UTC = dt.timezone.utc


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2025, 1, day, hour, minute, second, tzinfo=UTC)


def test_previous_rows_cross_days_and_ties(spark):
    chance = random.Random(5)
    rows = [(chance.choice("ab"), at(1 + chance.randrange(6), chance.choice([0, 23]), 0), i) for i in range(80)]
    rows += [("c", at(1), 900), ("c", at(9), 901), ("c", at(9), 902)]
    df = spark.createDataFrame(rows, "k string, t timestamp, id long").repartition(4)
    got = {r.id: r.before for r in with_previous(df, ["k"], "t", ["id"], {"before": "id"}).collect()}
    expected = {}
    for _, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        ids = [r[2] for r in group]
        expected |= dict(zip(ids, [None, *ids]))
    assert got == expected


def test_a_busy_group_is_dealt_by_day(spark):
    df = spark.createDataFrame([("a", at(1), 1)], "k string, t timestamp, id long")
    plan = with_previous(df, ["k"], "t", ["id"], {"before": "id"})._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k#" in plan and "__day#" in plan.split("hashpartitioning(k#")[-1].split(")")[0]


def test_hotspots_equal_counting_every_group(spark):
    chance = random.Random(6)
    traits = ["a", "b", "c", "d"]
    rows = [tuple(chance.choice("xyz") for _ in traits) for _ in range(3000)]
    # Made up so that one pair of traits fails often; 'b=y' alone fails exactly twice as often as all in no case.
    rows = [(*r, 1, int(chance.random() < (0.5 if r[0] == "x" and r[1] == "y" else 0.05))) for r in rows]
    counts = spark.createDataFrame(rows, "a string, b string, c string, d string, n long, f long")
    counts = counts.groupBy(*traits).agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    got = {(r.conditions, r.trait_count, r.n, r.f, round(r.lift, 9)) for r in frequent_outcomes(counts, traits, "n", "f").collect()}
    failed, expected = sum(r[5] for r in rows), set()
    for size in (1, 2, 3):
        for chosen in itertools.combinations(range(4), size):
            groups = defaultdict(list)
            for r in rows:
                groups[tuple(r[i] for i in chosen)].append(r[5])
            for values, hits in groups.items():
                if len(hits) >= 100 and sum(hits) * len(rows) > 2 * failed * len(hits):
                    name = " & ".join(f"{traits[i]}={v}" for i, v in zip(chosen, values))
                    expected.add((name, size, len(hits), sum(hits), round(sum(hits) / len(hits) / (failed / len(rows)), 9)))
    assert got == expected and len(got) > 3


def test_exactly_twice_the_overall_share_is_no_hotspot(spark):
    rows = [("x", 100, 20), ("y", 100, 0)]  # overall 10 %, 'x' exactly twice that
    counts = spark.createDataFrame(rows, "a string, n long, f long")
    assert frequent_outcomes(counts, ["a"], "n", "f").count() == 0
    assert frequent_outcomes(counts.withColumn("n", F.col("n") + (F.col("a") == "y").cast("int")), ["a"], "n", "f").count() == 1


def test_peers_equal_pairwise_comparison(spark):
    chance = random.Random(7)
    rows = [(i, chance.choice("pq"), chance.choice([0.0, 0.0, 1.5, -2.0, float(i)]), float(chance.randrange(4))) for i in range(60)] + [(99, "alone", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "id long, g string, v double, w double")
    got = {r.id: tuple(r)[2:] for r in share_of_lower_peers(df, "id", ["g"], {"low_v": "v", "low_w": "w"}).collect()}
    for i, g, v, w in rows:
        peers = [r for r in rows if r[1] == g and r[0] != i]
        shares = [round(sum(r[c] < x for r in peers) * 100 / len(peers), 2) if peers else None for c, x in ((2, v), (3, w))]
        assert got[i] == (len(peers), *shares)


def raw_events(spark, rows):
    """Raw events from (event_id, client_id, status, created_at, ingested_at)."""
    full = [(e, c, "pay_in", "10", "USD", s, None, "US", "US", created, None, ingested) for e, c, s, created, ingested in rows]
    schema = ", ".join([f"{c} string" for c in RAW_EVENT_COLUMNS] + [f"{c} timestamp" for c in LANDING_COLUMNS["events"]])
    return spark.createDataFrame(full, schema)


def test_knowledge_equals_cleaning_what_had_arrived(spark):
    from payflow.operators.cleaning import clean_events

    chance = random.Random(8)
    rows = []
    for i in range(150):
        event, client = f"e{chance.randrange(50)}", chance.choice(["c1", "c1", "c1", None])
        created = chance.choice([at(chance.randrange(1, 8), chance.randrange(24)).strftime("%Y-%m-%d %H:%M:%S")] * 9 + ["bad"])
        rows.append((event, client, chance.choice(["failed", "completed"]), created, at(chance.randrange(1, 12), chance.choice([0, 5, 23]))))
    rows.append(("late", "c1", "failed", "2025-01-03 10:00:00", None))
    raw = raw_events(spark, rows)
    known = events_by_knowledge(raw.repartition(5)).collect()
    for day in range(1, 8):
        date = dt.date(2025, 1, day)
        early = clean_events(raw.filter(F.col("ingested_at") < F.lit(at(day + 2)))).filter(F.to_date("created_at") == F.lit(date))
        assert {(r.event_id, r.status) for r in known if r.early and r.event_date == date} == {(r.event_id, r.status) for r in early.collect()}
    final = {(r.event_id, r.status, r.created_at) for r in known if r.final}
    assert final == {(r.event_id, r.status, r.created_at) for r in clean_events(raw).collect()}
