"""Forecast of hourly event numbers from their daily and weekly rhythm and their growth."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.functions import hour_start
from payflow.plans.common import clean_layer
from payflow.sources.tables import run_id, workspace_dir

FORECAST_START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
FORECAST_END = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def hour_rows(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per hour from `start` up to `end`."""
    hours = F.sequence(F.lit(start), F.lit(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    return spark.range(1).select(F.explode(hours).alias("timestamp"))


def with_calendar(hours: DataFrame, origin: dt.datetime) -> DataFrame:
    """Add hour of day, weekday and the weeks from `origin` on (negative before it)."""
    weeks = (F.unix_seconds("timestamp") - F.unix_seconds(F.lit(origin))) / F.lit(7 * 86_400.0)
    return hours.withColumns({"hour": F.hour("timestamp"), "weekday": F.weekday("timestamp"), "weeks": weeks})


def fit_hourly_volume(events: DataFrame, until: dt.datetime) -> tuple[PipelineModel, int] | None:
    """A Poisson regression of hourly event numbers before `until`, and the busiest hour's number.

    Hours without events count as zero from the first event's hour on. Hour of day, weekday and growth
    multiply each other, so that the rhythm learned from all weeks applies at the latest level. None without events.
    """
    counts = events.filter(F.col("created_at") < F.lit(until)).groupBy(hour_start("created_at").alias("timestamp")).agg(
        F.count(F.lit(1)).cast("double").alias("events")
    )
    first, busiest = counts.agg(F.min("timestamp").cast("long"), F.max("events")).first()
    if first is None:
        return None
    hours = hour_rows(events.sparkSession, dt.datetime.fromtimestamp(first, dt.timezone.utc), until)
    past = with_calendar(hours.join(counts, "timestamp", "left").fillna(0.0, subset=["events"]), until)
    # Fixed category sizes: a rhythm learned from a few days still applies to every weekday.
    encoder = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_v", "weekday_v"], handleInvalid="keep")
    features = VectorAssembler(inputCols=["hour_v", "weekday_v", "weeks"], outputCol="features")
    poisson = GeneralizedLinearRegression(family="poisson", link="log", labelCol="events", predictionCol="rate", regParam=1e-4, maxIter=50)
    return Pipeline(stages=[encoder, features, poisson]).fit(past), int(busiest)


def hourly_volume_forecast(
    spark: SparkSession, raw_dir: str, start: dt.datetime = FORECAST_START, end: dt.datetime = FORECAST_END
) -> DataFrame:
    """Expected number of clean events in each hour from `start` up to `end`, learned from the time before.

    The model is saved below the workspace. Growth is never carried beyond ten times the busiest past hour;
    without past events all hours expect none.
    """
    _, events, _ = clean_layer(spark, raw_dir).tables()
    coming = with_calendar(hour_rows(spark, start, end), start)
    fitted = fit_hourly_volume(events, start)
    if fitted is None:
        return coming.select("timestamp", F.lit(0.0).alias("predicted_events"))
    model, busiest = fitted
    model.write().save(os.path.join(workspace_dir(spark), "models", "hourly_volume", run_id()))
    return model.transform(coming).select("timestamp", F.least("rate", F.lit(10.0 * busiest)).alias("predicted_events"))
