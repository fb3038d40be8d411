"""Streaming detection ends with exactly the batch summary and anomalies."""

from fleetspark.operators.detect import Detection
from fleetspark.sources import Tables
from fleetspark.streaming.detection import consume
from tests.conftest import assert_same_rows, spark_rows


def test_stream_detection_equals_batch(spark, small_dir):
    t = Tables(spark, small_dir)
    store = consume(spark, t, "test")
    batch = Detection.from_tables(t)
    assert_same_rows(spark_rows(store.read("summary").drop("month")), spark_rows(batch.summary))
    assert_same_rows(spark_rows(store.read("anomalies").drop("month")), spark_rows(batch.anomalies))
