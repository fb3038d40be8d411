"""Streaming detection: the serving store kept current as readings stream in.

Each catch-up run adds what has landed as one batch.  The store rescores only the affected
machines, from the hour of their first new reading on and with the history that its baseline
needs, so a late reading corrects all that depends on it and anomalies that stop firing go.
A batch that is repeated after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators.detect import Detection
from fleetspark.plans.serving import ServingStore
from fleetspark.plans.storage import run_dir
from fleetspark.sources import Tables
from fleetspark.streaming.rollup import arrival_slices, catch_up, land


class StreamingDetection:
    """A serving store fed from a landing folder."""

    def __init__(self, spark: SparkSession, t: Tables, root: str):
        detection = Detection(None, t.sensor_registry, t.tenant_settings, t.machines)
        self.spark, self.store = spark, ServingStore(spark, root, detection, t.sensor_registry)
        self.landing = self.store.path("landing")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.add(batch)

    def run(self) -> None:
        catch_up(self.spark, self.landing, self.store.path("_checkpoint"), self.process_batch)


def consume(spark: SparkSession, t: Tables, name: str, slices: int = 3) -> ServingStore:
    """Let all arrivals land part by part, catching up after each."""
    job = StreamingDetection(spark, t, run_dir(spark, name))
    for part in arrival_slices(t.sensor_readings, slices):
        land(part, job.landing)
        job.run()
    return job.store


# --- entry points over a folder of input tables -------------------------------------------

def stream_summary_upsert_at(spark, root: str) -> DataFrame:
    return consume(spark, Tables(spark, root), "stream_summary_upsert").read("summary").drop("month")


def stream_detect_at(spark, root: str) -> DataFrame:
    return consume(spark, Tables(spark, root), "stream_detect").read("anomalies").drop("month")
