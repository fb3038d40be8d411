"""Arrivals are the largest table: no result may shuffle or sort them more often than it must."""

from pyspark.sql import functions as F

from fleetspark.operators import detect
from fleetspark.operators.detect import Detection
from fleetspark.operators.readings import classify_arrivals, readings_accept, readings_rejects
from fleetspark.sources.tables import SCHEMAS


def empty(spark, *names):
    return [spark.createDataFrame([], SCHEMAS[n]) for n in names]


def test_rejects_deal_arrivals_once(spark):
    rejects = readings_rejects(*empty(spark, "sensor_readings", "sensor_registry"))
    assert rejects._jdf.queryExecution().analyzed().toString().count("RepartitionByExpression") == 1


def test_scores_start_from_written_readings(spark):
    arrivals, registry, settings, machines = empty(spark, "sensor_readings", "sensor_registry", "tenant_settings", "machines")
    found = Detection(readings_accept(arrivals, registry), registry, settings, machines)
    assert "received_at" not in found.summary._jdf.queryExecution().analyzed().toString()
    assert found.anomalies.count() == 0


def test_counting_candidates_shuffles_no_arrivals(spark):
    found = classify_arrivals(*empty(spark, "sensor_readings", "sensor_registry"), by_key=False)
    assert "RepartitionByExpression" not in found._jdf.queryExecution().analyzed().toString()


def test_written_readings_are_not_copied(spark, monkeypatch):
    accepted = spark.createDataFrame([], "tenant_id string, machine_id string, sensor_name string, ts timestamp, value double")
    found = Detection(accepted, *empty(spark, "sensor_registry", "tenant_settings", "machines"), written=True)
    monkeypatch.delattr(detect, "materialize")
    assert found.summary.count() == 0


def test_ranks_of_readings_count_each_timestamp_once(spark):
    times = ["2026-01-01 00:10", "2026-01-01 00:10", "2026-01-01 00:50", "2026-01-01 03:00", "2026-01-02 00:00", "2026-01-02 00:00"]
    rows = spark.createDataFrame([("t", "m", f"s{i}", ts) for i, ts in enumerate(times)],
                                 "tenant_id string, machine_id string, sensor_name string, ts string").withColumn("ts", F.to_timestamp("ts"))
    assert {r.sensor_name: r["rank"] for r in detect.with_ranks(rows).collect()} == {
        "s0": 1, "s1": 1, "s2": 2, "s3": 3, "s4": 4, "s5": 4}
