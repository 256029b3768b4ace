"""Change logs replayed up to a date equal the batch reports over the feed up to that date."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lateflow import schemas
from lateflow.operators import facts
from lateflow.operators.features import first_deliveries
from lateflow.streaming import changes
from tests.compare import normalise, sort_key

DATES = [dt.date(2024, 1, 2), dt.date(2024, 2, 11), dt.date(2024, 3, 20), dt.date(2024, 12, 31)]


def _rows(df):
    return sorted(normalise([tuple(r) for r in df.collect()]), key=sort_key)


def _as_of(log, day, *key):
    """The last row of each key up to a date."""
    last = Window.partitionBy(*key).orderBy(F.desc("batch_date"))
    return log.where(F.col("batch_date") <= F.lit(day)).withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n")


def test_same_time_correction_is_newer(spark):
    at = dt.datetime(2024, 1, 1, 12)
    columns = "order_id string, promised_time timestamp_ntz, actual_time timestamp_ntz, distance_km double, ingested_at timestamp_ntz, correction int, batch_date date, bucket int"
    rows = [("a", None, None, 9.0, at, 0, at.date(), 0), ("a", None, None, 1.0, at, 1, at.date(), 0)]
    (kept,) = changes.last_versions(spark.createDataFrame(rows, columns)).collect()
    assert kept.distance_km == pytest.approx(1.0)
