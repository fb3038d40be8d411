"""Streaming results end equal to the batch results, whatever the micro-batching and however often it stops."""

import pytest
from pyspark.sql import functions as F

from fleetspark.operators.detect import sensor_hourly
from fleetspark.operators.readings import classify_arrivals, readings_accept
from fleetspark.sources import Tables
from fleetspark.streaming import rollup
from fleetspark.streaming.rollup import StreamingRollup, arrival_slices, land, late_rows
from tests.conftest import assert_same_rows, spark_rows


@pytest.mark.parametrize("slices", [1, 5])
def test_rollup_and_store_equal_the_batch_results(spark, small_dir, slices):
    t = Tables(spark, small_dir)
    job = rollup.consume(spark, t, "test", slices)
    job.repair_late()
    accepted = readings_accept(t.sensor_readings, t.sensor_registry)
    assert_same_rows(spark_rows(job.current_rollup().drop("month")), spark_rows(sensor_hourly(accepted)))
    assert_same_rows(spark_rows(job.store.read("readings").drop("month")), spark_rows(accepted))
    candidates = classify_arrivals(t.sensor_readings, t.sensor_registry).where("code is null").count()
    progress = job.by_batch("progress")
    assert progress.count() == slices
    assert progress.agg(F.sum("duplicates")).first()[0] == candidates - accepted.count()


def test_a_run_stopped_inside_a_batch_goes_on_without_loss(spark, small_dir, tmp_path, monkeypatch):
    t = Tables(spark, small_dir)
    job = StreamingRollup(spark, t.sensor_registry, str(tmp_path))

    def stop(*_):
        raise OSError("made-up outage")

    for part, step in zip(arrival_slices(t.sensor_readings, 3), ("recompute", None, "append")):
        land(part, job.landing)
        if step:
            with monkeypatch.context() as m, pytest.raises(Exception, match="made-up outage"):
                m.setattr(job.store if step == "append" else job, step, stop)
                job.run()
        job = StreamingRollup(spark, t.sensor_registry, str(tmp_path))
        job.run()
    assert job.by_batch("late").count() > 0
    job.repair_late()
    accepted = readings_accept(t.sensor_readings, t.sensor_registry)
    assert_same_rows(spark_rows(job.current_rollup().drop("month")), spark_rows(sensor_hourly(accepted)))
    assert_same_rows(spark_rows(job.store.read("readings").drop("month")), spark_rows(accepted))


def test_late_rows_match_brute_force(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = t.sensor_readings.select("upload_id", "line", "ts", "received_at").toPandas()
    rows = rows.sort_values("received_at").reset_index(drop=True)
    expected = 0
    seen = {}
    import pandas as pd
    for ra, grp in rows.groupby("received_at", sort=True):
        prior = [v for k, v in seen.items()]
        mark = max(prior) - pd.Timedelta(hours=2) if prior else None
        if mark is not None:
            expected += int((grp["ts"] < mark).sum())
        seen[ra] = grp["ts"].max()
    assert late_rows(t.sensor_readings).count() == expected
