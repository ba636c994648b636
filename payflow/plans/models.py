"""Learned scores and segments with Spark ML.

Training and scoring are distributed (Spark ML's logistic regression and
k-means aggregate per partition); features are built with DataFrame
expressions and joins of small per-(client, day) tables, never a window
over a whole client. Models are saved below the workspace, one folder per
run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payflow.functions import hours_between
from payflow.operators import reports as rep
from payflow.plans.common import clean_layer
from payflow.sources.tables import VersionedTable, run_id, workspace_dir

SCORE_CUTOFF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
PRIOR_WEIGHT = 20.0


def _log_amount() -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0)))


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    # One indexer for all columns reads the training rows once.
    indexer = StringIndexer(inputCols=categorical, outputCols=[f"{c}__i" for c in categorical], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}__i" for c in categorical], outputCols=[f"{c}__v" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}__v" for c in categorical] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def _model_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(workspace_dir(spark), "models", name, run_id())


def prior_client_failure_rate(events: DataFrame, cutoff) -> DataFrame:
    """Per (client, day): smoothed failure rate of the client's labelled events
    created on earlier days and before `cutoff`.

    Counts per client and day are small (days, not events), so the running
    sum over a client's days is a cheap window; the table is joined back on
    (client_id, day).
    """
    labelled = events.filter(F.col("status").isin("completed", "failed"))
    train = labelled.filter(F.col("created_at") < F.lit(cutoff))
    global_rate = train.agg(F.avg((F.col("status") == "failed").cast("double"))).scalar()
    daily = train.groupBy("client_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "failed").alias("f")
    )
    days = events.select("client_id", F.to_date("created_at").alias("day")).distinct()
    both = days.join(daily, ["client_id", "day"], "full").fillna(0, subset=["n", "f"])
    before = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior_n = F.coalesce(F.sum("n").over(before), F.lit(0))
    prior_f = F.coalesce(F.sum("f").over(before), F.lit(0))
    rate = (prior_f + F.lit(PRIOR_WEIGHT) * global_rate) / (prior_n + F.lit(PRIOR_WEIGHT))
    return both.select(
        "client_id", "day", rate.alias("client_prior_fail_rate"), F.log1p(prior_n).alias("client_prior_events")
    )


def failure_features(clients: DataFrame, events: DataFrame, cutoff) -> DataFrame:
    prior = prior_client_failure_rate(events, cutoff)
    ev = events.withColumn("day", F.to_date("created_at"))
    ev = ev.join(prior, ["client_id", "day"], "left")
    ev = ev.join(clients.select("client_id", "sector", "contract_tier"), "client_id", "left")
    cross = (F.col("origin_country") != F.col("destination_country")).cast("double")
    return ev.select(
        "event_id",
        "created_at",
        "status",
        F.col("type"),
        F.col("currency"),
        F.col("origin_country"),
        F.col("destination_country"),
        F.coalesce("sector", F.lit("none")).alias("sector"),
        F.coalesce("contract_tier", F.lit("none")).alias("contract_tier"),
        _log_amount().alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.col("amount") <= 0, F.lit(False)).cast("double").alias("amount_not_positive"),
        cross.alias("cross_border"),
        F.hour("created_at").cast("double").alias("hour"),
        F.coalesce("client_prior_fail_rate", F.lit(0.0)).alias("client_prior_fail_rate"),
        F.coalesce("client_prior_events", F.lit(0.0)).alias("client_prior_events"),
    )


def failure_risk_model(spark: SparkSession, raw_dir: str, cutoff=SCORE_CUTOFF) -> DataFrame:
    """Train on completed/failed events before `cutoff`; score those on or after it.

    Features are the event's own non-status fields, its client's account and
    the client's failure rate on earlier days before the cutoff; a scored
    event's status, error code and completion time are never used.
    """
    clients, events, _ = clean_layer(spark, raw_dir).tables()
    feats = failure_features(clients, events, cutoff).filter(F.col("status").isin("completed", "failed"))
    feats = feats.withColumn("label", (F.col("status") == "failed").cast("double"))
    # Indexing, training and scoring each read the features; stored once, they need no further join.
    store = VersionedTable(spark, os.path.join(workspace_dir(spark), "features", "failure_risk", run_id()))
    store.write_next(feats, compression="zstd")
    feats = store.read()
    train = feats.filter(F.col("created_at") < F.lit(cutoff))
    score = feats.filter(F.col("created_at") >= F.lit(cutoff)).drop("label", "status")
    categorical = ["type", "currency", "origin_country", "destination_country", "sector", "contract_tier"]
    numeric = [
        "log_amount",
        "amount_missing",
        "amount_not_positive",
        "cross_border",
        "hour",
        "client_prior_fail_rate",
        "client_prior_events",
    ]
    model = _classifier(categorical, numeric, "label").fit(train)
    model.write().save(_model_dir(spark, "failure_risk"))
    scored = model.transform(score)
    return scored.select("event_id", vector_to_array("probability")[1].alias("failure_probability"))


def retry_success_model(spark: SparkSession, raw_dir: str, cutoff=SCORE_CUTOFF) -> DataFrame:
    """Train on success/failed retries of clean events before `cutoff`; score later ones.

    Features are the attempt, its timing and the event's fields; a scored
    retry's own status is never used.
    """
    _, events, retries = clean_layer(spark, raw_dir).tables()
    ev = events.select(
        F.col("event_id").alias("original_event_id"),
        F.col("type"),
        F.col("status").alias("event_status"),
        F.col("error_code"),
        F.col("currency"),
        F.col("amount"),
        F.col("created_at"),
    )
    rows = retries.filter(F.col("retry_status").isin("success", "failed")).join(ev, "original_event_id", "inner")
    feats = rows.select(
        "retry_id",
        "retry_time",
        (F.col("retry_status") == "success").cast("double").alias("label"),
        F.col("retry_attempt").cast("string").alias("attempt"),
        "type",
        "event_status",
        "error_code",
        "currency",
        _log_amount().alias("log_amount"),
        F.hour("retry_time").cast("double").alias("hour"),
        F.log1p(F.greatest(hours_between("created_at", "retry_time"), F.lit(0.0))).alias("log_hours_since_event"),
    )
    train = feats.filter(F.col("retry_time") < F.lit(cutoff))
    score = feats.filter(F.col("retry_time") >= F.lit(cutoff)).drop("label")
    categorical = ["attempt", "type", "event_status", "error_code", "currency"]
    numeric = ["log_amount", "hour", "log_hours_since_event"]
    model = _classifier(categorical, numeric, "label").fit(train)
    model.write().save(_model_dir(spark, "retry_success"))
    scored = model.transform(score)
    return scored.select("retry_id", vector_to_array("probability")[1].alias("success_probability"))


SEGMENT_FEATURES = ["log_volume", "pay_in_ratio", "fail_rate", "retry_rate", "log_events"]


def client_segments(spark: SparkSession, raw_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Behavioural segments of active clients by k-means on standardised features.

    Features: log volume, log event count, pay-in share, failure rate and
    retry rate from the client summary. Output: client_id, segment and the
    features, so each segment can be described.
    """
    clients, events, retries = clean_layer(spark, raw_dir).tables_with_totals()
    s = rep.client_summary(clients, events, retries).filter(F.col("total_events") > 0)
    feats = s.select(
        "client_id",
        F.log1p(F.greatest(F.col("total_volume"), F.lit(0.0))).alias("log_volume"),
        F.log1p(F.col("total_events").cast("double")).alias("log_events"),
        F.col("pay_in_ratio"),
        F.col("fail_rate"),
        F.coalesce("retry_rate", F.lit(0.0)).alias("retry_rate"),
    ).checkpoint()  # a row per client, which scaling, clustering and the result read again
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    model.write().save(_model_dir(spark, "client_segments"))
    out = model.transform(feats)
    return out.select("client_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)
