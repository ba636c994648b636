"""The change feed and repaired ids against independent Python."""

import random
import uuid

from pyspark.sql import functions as F

from compare import data_dir
from payflow.operators.cleaning import clean_events
from payflow.operators.history import event_changes
from payflow.plans import exports, reports
from test_monitoring import at, raw_events


def test_changes_rebuild_every_days_table(spark):
    chance, rows = random.Random(9), []
    for _ in range(160):  # made-up copies of 40 events, some without client or creation time
        created = chance.choice([at(chance.randrange(1, 5), chance.randrange(3)).strftime("%Y-%m-%d %H:%M:%S")] * 9 + ["bad"])
        rows.append((f"e{chance.randrange(40)}", chance.choice(["c1", "c1", "c2", None]), "failed", created, at(chance.randrange(5, 12), 7)))
    raw = raw_events(spark, rows)
    changes = sorted(event_changes(raw.repartition(4)).collect(), key=lambda r: r.change_date)
    assert {r.change for r in changes} == {"insert", "update", "delete"}
    assert len({(r.change_date, r.event_id) for r in changes}) == len(changes)
    table = {}
    for day in range(5, 12):
        for r in [r for r in changes if r.change_date == at(day).date()]:
            assert (r.event_id in table) == (r.change != "insert")
            old = table.pop(r.event_id, None)
            assert r.change != "update" or old != tuple(r)[2:]
            if r.change != "delete":
                table[r.event_id] = tuple(r)[2:]
            else:
                assert old == tuple(r)[2:]
        now = clean_events(raw.filter(F.col("ingested_at") < F.lit(at(day + 1))))
        assert table == {r.event_id: tuple(r) for r in now.collect()}


def test_repaired_ids_equal_a_report_over_repaired_files(spark, tmp_path):
    def repaired(text):
        """A UUID in canonical form, by Python's own parser, where it takes the text."""
        try:
            return str(uuid.UUID(text))
        except (ValueError, TypeError, AttributeError):
            return text

    base, folder = data_dir("odd"), str(tmp_path / "repaired")
    fix, client = F.udf(repaired), F.udf(lambda c: c if c in (None, "NULL", "null", "NaN", "nan") else c.strip().upper())
    ids = {"client_accounts": {"client_id": client}, "payment_events": {"client_id": client, "event_id": fix},
           "retry_logs": {"retry_id": fix, "original_event_id": fix}}
    for name, columns in ids.items():
        spark.read.parquet(f"{base}/{name}.parquet").withColumns({c: f(c) for c, f in columns.items()}).write.parquet(f"{folder}/{name}.parquet")
    expected = {r.client_id: (r.total_events, r.total_volume, r.total_retries) for r in reports.client_summary(spark, folder).collect() if r.client_id}
    got = exports.id_repair_impact(spark, base).collect()
    assert {r.client_id: (r.events_after, r.volume_after, r.retries_after) for r in got} == expected
    assert sum(r.events_before for r in got) == sum(r.total_events for r in reports.client_summary(spark, base).collect())
