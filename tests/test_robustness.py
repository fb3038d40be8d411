"""Extreme readings, time zones, ties and reruns leave unrelated results alone."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import time

import pytest
from pyspark.sql import functions as F

from fleetspark.functions.parse import utc_timestamp
from fleetspark.operators import detect
from fleetspark.operators.detect import _trailing_stats
from fleetspark.operators.vectors import vector_topk
from fleetspark.plans.storage import overwrite_partitions, write_table


def test_an_extreme_reading_changes_only_windows_that_hold_it(spark):
    values = [float(i % 7) for i in range(60)]
    values[10], values[30] = 1e9, 1e200
    rows = [("t", m, "s", i + 1, v, n) for m, n in (("a", 5), ("b", 0)) for i, v in enumerate(values)]
    ranked = spark.createDataFrame(rows, "tenant_id string, machine_id string, sensor_name string, rank long, "
                                         "value double, window_n int")
    for r in _trailing_stats(ranked).collect():
        window = values[max(r["rank"] - 6, 0):r["rank"] - 1] if r.window_n else []
        assert r.baseline_count == len(window)
        if len(window) > 1 and max(window) < 1e9:
            assert abs(r.baseline_std - statistics.stdev(window)) < 1e-9


def test_windows_of_any_length_match_plain_statistics(spark, monkeypatch):
    monkeypatch.setattr(detect, "MIN_TASK_RANKS", 8)  # several tasks per sensor
    monkeypatch.setattr(detect, "TASK_BLOCKS", 2)
    lengths = {"a": 1, "b": 3, "c": 7, "d": 1 << 40}
    readings = {r: (r * 37 % 11) / 7 for r in range(1, 90) if r % 5}  # the sensor is silent at every fifth time
    rows = [("t", m, "s", r, v, n) for m, n in lengths.items() for r, v in readings.items()]
    ranked = spark.createDataFrame(rows, "tenant_id string, machine_id string, sensor_name string, rank long, "
                                         "value double, window_n long")
    found = _trailing_stats(ranked).collect()
    assert len(found) == len(rows)
    for r in found:
        window = [v for at, v in readings.items() if r["rank"] - r.window_n <= at < r["rank"]]
        assert r.baseline_count == len(window)
        assert r.baseline_mean == (pytest.approx(statistics.mean(window)) if window else None)
        assert r.baseline_std == (pytest.approx(statistics.stdev(window)) if len(window) > 1 else None)


def test_dates_without_a_zone_are_utc(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        seconds = spark.range(1).select(utc_timestamp(dt.datetime(2026, 2, 20)).cast("long")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert seconds == 1771545600


def test_equal_cosines_go_to_the_smaller_id(spark):
    rows = [(i, [1.0, 0.0], 0) for i in range(1, 12)]
    found = vector_topk(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), k=5)
    assert [r.vec_id for r in found.where("query_id = 1").orderBy("rank").collect()] == [2, 3, 4, 5, 6]


def test_rewriting_some_partitions_keeps_the_others(spark, tmp_path):
    path = os.path.join(tmp_path, "table")
    rows = spark.range(10).select("id", F.when(F.col("id") < 5, "a").otherwise("b").alias("tenant_id"))
    for fmt in ("parquet", "json"):
        write_table(rows, path + fmt, ["tenant_id"], fmt=fmt)
        overwrite_partitions(rows.where("id = 7"), path + fmt, ["tenant_id"], fmt=fmt)
        stored = spark.read.schema(rows.schema).format(fmt).load(path + fmt)
        assert sorted(r.id for r in stored.collect()) == [0, 1, 2, 3, 4, 7]
