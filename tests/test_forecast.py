"""The hourly forecast against the naive one, on events that it never saw."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from payflow.functions import hour_start
from payflow.plans.common import clean_layer
from payflow.plans.forecast import FORECAST_START, fit_hourly_volume, hourly_volume_forecast

HOUR = dt.timedelta(hours=1)


def error(predicted, actual):
    return math.sqrt(sum((predicted[h] - actual.get(h, 0)) ** 2 for h in predicted) / len(predicted))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_beats_repeating_last_week(spark, scale):
    base = data_dir(scale)
    got = {r.timestamp: r.predicted_events for r in hourly_volume_forecast(spark, base).collect()}
    assert len(got) == 744 and max(got) - min(got) == 743 * HOUR and all(0 <= v < math.inf for v in got.values())
    events = clean_layer(spark, base).tables()[1]
    counts = {r.h: r.n for r in events.groupBy(hour_start("created_at").alias("h")).agg(F.count("*").alias("n")).collect()}
    naive = {h: counts.get(min(got) - 168 * HOUR + ((h - min(got)) % (168 * HOUR)), 0) for h in got}
    assert error(got, counts) <= 0.9 * error(naive, counts)


def test_later_events_change_nothing(spark):
    times = [(FORECAST_START - dt.timedelta(hours=h),) for h in range(1, 400, 3)]
    past = spark.createDataFrame(times, "created_at timestamp")
    later = past.union(spark.createDataFrame([(FORECAST_START,)] * 500, "created_at timestamp"))
    (a, busy_a), (b, busy_b) = (fit_hourly_volume(e, FORECAST_START) for e in (past, later))
    assert busy_a == busy_b == 1
    assert a.stages[-1].coefficients == b.stages[-1].coefficients
    assert fit_hourly_volume(past.limit(0), FORECAST_START) is None
