"""Reuse of derived tables follows every file; events at one time share their session."""

import os
import tempfile

from payflow.operators.sessions import assign_sessions
from payflow.sources.tables import content_fingerprint


def test_replaced_nested_file_changes_fingerprint(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    nested = os.path.join(folder, "day=1")
    os.mkdir(nested)
    path = os.path.join(nested, "part.csv")
    with open(path, "w") as f:
        f.write("100")
    os.utime(path, (1_700_000_000, 1_700_000_000))
    before = content_fingerprint(spark, [folder])
    assert content_fingerprint(spark, [folder]) == before
    with open(path, "w") as f:
        f.write("200")
    os.utime(path, (1_700_000_100, 1_700_000_100))
    assert content_fingerprint(spark, [folder]) != before


def test_tied_events_share_their_session(spark):
    # within one slice of time, a session of many tied events begins long after the one before
    rows = [("c", "2025-01-01 10:00:00", 0)] + [("c", "2025-01-01 10:45:00", i) for i in range(1, 400)]
    events = spark.createDataFrame(rows, "client_id string, at string, n int").selectExpr("client_id", "cast(at as timestamp) created_at", "n")
    starts = {(str(r.created_at), str(r.session_start)) for r in assign_sessions(events.repartition(5), "client_id", "created_at").collect()}
    assert {a == b for a, b in starts} == {True} and len(starts) == 2
