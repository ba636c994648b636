"""Held-out quality of the learned scores, and the segments' coverage."""

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from compare import data_dir
from payflow.plans import models
from payflow.plans.common import clean_layer
from payflow.sources.tables import list_subdirs, workspace_dir

BASE = "sf0.01"
CUTOFF = dt.datetime(2025, 3, 1)


def test_failure_risk_ranks_held_out_failures(spark):
    base = data_dir(BASE)
    scored = models.failure_risk_model(spark, base)
    _, events, _ = clean_layer(spark, base).tables()
    labels = events.filter(F.col("status").isin("completed", "failed")).filter(F.col("created_at") >= F.lit(CUTOFF))
    labels = labels.select("event_id", (F.col("status") == "failed").cast("double").alias("label"))
    j = scored.join(labels, "event_id")
    assert j.count() == labels.count() == scored.count()
    assert j.filter((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0
    assert j.agg(F.sum("label")).first()[0] >= 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label").evaluate(j)
    assert auc >= 0.60
    assert list_subdirs(spark, os.path.join(workspace_dir(spark), "models", "failure_risk"))


def test_retry_success_beats_the_base_rate(spark):
    base = data_dir(BASE)
    scored = models.retry_success_model(spark, base)
    _, events, retries = clean_layer(spark, base).tables()
    matched = retries.join(events.select(F.col("event_id").alias("original_event_id")), "original_event_id", "left_semi")
    matched = matched.filter(F.col("retry_status").isin("success", "failed"))
    y = (F.col("retry_status") == "success").cast("double")
    share = matched.filter(F.col("retry_time") < F.lit(CUTOFF)).agg(F.avg(y)).first()[0]
    held = matched.filter(F.col("retry_time") >= F.lit(CUTOFF)).select("retry_id", y.alias("y"))
    j = scored.join(held, "retry_id")
    assert j.count() == held.count()
    p = F.least(F.greatest("success_probability", F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = j.agg(F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p)))).first()[0]
    base_loss = j.agg(F.avg(-(F.col("y") * F.log(F.lit(share)) + (1 - F.col("y")) * F.log(F.lit(1 - share))))).first()[0]
    assert loss <= base_loss


def test_segments_cover_active_clients(spark):
    base = data_dir(BASE)
    seg = models.client_segments(spark, base, k=4)
    clients, events, _ = clean_layer(spark, base).tables()
    active = clients.join(events.select("client_id").distinct(), "client_id", "left_semi")
    assert seg.count() == active.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_failure_risk_joins_features_only_once(spark, tmp_path):
    at = F.expr("timestamp '2025-02-01' + make_interval(0, 0, 0, id)")
    client = F.concat(F.lit("C"), F.col("id") % 5)
    same = {"currency": "USD", "type": "pay_in", "amount": "5", "error_code": "NONE", "origin_country": "CO", "destination_country": "CO"}
    status = F.when(F.col("id") % 3 == 0, "failed").otherwise("completed")
    events = spark.range(60).select(
        F.expr("uuid()").alias("event_id"), client.alias("client_id"), *[F.lit(v).alias(c) for c, v in same.items()], status.alias("status"),
        at.cast("string").alias("created_at"), at.cast("string").alias("completed_at"), at.alias("ingested_at"))
    clients = spark.range(5).select(client.alias("client_id"), *[F.lit("x").alias(c) for c in ("client_name", "sector", "contract_tier", "sign_up_date", "notes")])
    retries = spark.createDataFrame([], "retry_id string, original_event_id string, retry_attempt string, retry_status string, retry_time string, ingested_at timestamp")
    for name, rows in (("payment_events", events), ("client_accounts", clients), ("retry_logs", retries)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    scored = models.failure_risk_model(spark, str(tmp_path))
    assert scored.count() == 32  # from 1 March on
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()
