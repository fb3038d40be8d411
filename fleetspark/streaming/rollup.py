"""Streaming ingestion: a store with one reading per key, and its hourly per-sensor rollup.

Files of arrivals land in a folder, and each catch-up run takes what is new there, as one
micro-batch.  The batch keeps readings whose key isn't stored yet, recomputes the hours it
touches and appends the readings last.  Arrivals more than two hours behind the newest event
time of earlier batches go to a late table; ``repair_late`` recomputes their hours from the store.

Everything a batch writes follows from its own rows and what earlier batches left, and replaces
what the same batch wrote before.  A run stopped anywhere, inside a batch as well, is thus
continued from its checkpoint without loss or double counting.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.operators.detect import sensor_hourly
from fleetspark.operators.readings import KEY, classify_arrivals
from fleetspark.plans.serving import TENANT_MONTH, ServingStore
from fleetspark.plans.storage import overwrite_partitions, path_exists, read_stored, replace_partitions, run_dir, with_month
from fleetspark.session import materialize
from fleetspark.sources import Tables
from fleetspark.sources.tables import SCHEMAS

LATENESS_SECONDS = 2 * 3600
ROLLUP_KEY = ["tenant_id", "machine_id", "sensor_name", "window_start"]
ROLLUP_SCHEMA = ("tenant_id string, machine_id string, sensor_name string, window_start timestamp, avg_value double, "
                 "min_value double, max_value double, reading_count bigint, month date")
BATCH_SCHEMAS = {
    "late": "upload_id bigint, line bigint, tenant_id string, machine_id string, sensor_name string, ts timestamp, "
            "value double, unit string, received_at timestamp, batch_id bigint",
    "progress": "newest_ts timestamp, duplicates bigint, batch_id bigint",
    "repairs": "repaired_at timestamp, batch_id bigint",
}


def arrival_slices(arrivals: DataFrame, slices: int) -> Iterator[DataFrame]:
    """The arrivals cut by ``received_at`` into about equal parts, oldest first."""
    at = F.unix_micros("received_at")
    shares = [i / slices for i in range(1, slices)]
    cuts = arrivals.select(at.alias("at")).approxQuantile("at", shares, 0.001) if shares else []
    edges = [float("-inf"), *sorted(set(cuts)), float("inf")]
    for low, high in zip(edges, edges[1:]):
        yield arrivals.where((at >= low) & (at < high))


def land(arrivals: DataFrame, folder: str) -> None:
    """Put arrivals into a landing folder, as files written side by side."""
    arrivals.write.mode("append").parquet(folder)


def catch_up(spark: SparkSession, folder: str, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Hand all arrivals that landed since the last committed batch to ``process``."""
    (spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(folder)
     .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())


class StreamingRollup:
    """The reading store and hourly rollup under one folder, with the landing folder that feeds them."""

    def __init__(self, spark: SparkSession, registry: DataFrame, root: str):
        self.spark, self.registry, self.root = spark, registry, root
        self.store = ServingStore(spark, root, None, registry)
        self.landing = self._path("landing")

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def by_batch(self, name: str) -> DataFrame:
        """The late, progress or repairs table; empty at first."""
        if not path_exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], BATCH_SCHEMAS[name])
        return read_stored(self.spark, self._path(name), BATCH_SCHEMAS[name], ["batch_id"])

    def current_rollup(self) -> DataFrame:
        if not path_exists(self.spark, self._path("rollup")):
            return self.spark.createDataFrame([], ROLLUP_SCHEMA)
        return read_stored(self.spark, self._path("rollup"), ROLLUP_SCHEMA, TENANT_MONTH)

    def run(self) -> None:
        catch_up(self.spark, self.landing, self._path("_checkpoint"), self.process_batch)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        arrivals = materialize(batch)
        progress = self.by_batch("progress")
        newest = progress.where(F.col("batch_id") < batch_id).agg(F.max("newest_ts")).first()[0]
        late = F.lit(False) if newest is None else F.col("ts") < F.lit(newest) - F.expr("interval 2 hours")
        late_arrivals = arrivals.where(late).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        this = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
        replace_partitions(late_arrivals, this, self._path("late"), ["batch_id"])
        new, _ = self.store.new_readings(arrivals)
        if progress.where(F.col("batch_id") == batch_id).isEmpty():
            candidates = classify_arrivals(arrivals, self.registry, by_key=False).where("code is null").count()
            done = arrivals.agg(F.max("ts").alias("newest_ts")).crossJoin(this).withColumn(
                "duplicates", F.lit(candidates - new.count()).cast("bigint"))
            overwrite_partitions(done, self._path("progress"), ["batch_id"])
        self.recompute(arrivals.where(~late), new)
        self.store.append(new, "readings")

    def recompute(self, arrivals: DataFrame, new: DataFrame | None = None) -> None:
        """Recompute the hours of these arrivals from stored and ``new`` readings; rewrite only their months."""
        found = classify_arrivals(arrivals, self.registry, by_key=False).where("code is null")
        hours = materialize(with_month(found.select(*ROLLUP_KEY[:3], F.date_trunc("hour", "ts").alias("window_start")),
                                       "window_start").distinct())
        months = hours.select(*TENANT_MONTH).distinct()
        readings = self.store.read("readings")
        readings = readings if new is None else readings.unionByName(new.select(readings.columns))
        affected = (readings.join(F.broadcast(months), TENANT_MONTH, "left_semi")  # a row per tenant and month
                    .withColumn("window_start", F.date_trunc("hour", "ts")).join(hours, ROLLUP_KEY, "left_semi"))
        fresh = with_month(sensor_hourly(affected.drop("window_start", "month")), "window_start")
        rest = self.current_rollup().join(F.broadcast(months), TENANT_MONTH, "left_semi").join(
            hours, ROLLUP_KEY, "left_anti")
        replace_partitions(rest.unionByName(fresh), months, self._path("rollup"), TENANT_MONTH, ["machine_id"])

    def repair_late(self) -> None:
        """Recompute the hours of late arrivals since the last repair."""
        done = self.by_batch("repairs").select("batch_id")
        late = self.by_batch("late").join(done, "batch_id", "left_anti")
        self.recompute(late.drop("batch_id"))
        repaired = self.by_batch("progress").select("batch_id").join(done, "batch_id", "left_anti")
        overwrite_partitions(materialize(repaired.withColumn("repaired_at", F.current_timestamp())),
                             self._path("repairs"), ["batch_id"])


def late_rows(arrivals: DataFrame, lateness_s: int = LATENESS_SECONDS) -> DataFrame:
    """Rows whose ts is older than the watermark when they arrive.

    watermark(row) = max ts over rows with strictly earlier received_at, minus the
    allowance.  Computed per arrival hour (a window within the hour plus a prefix
    maximum over earlier hours), so no task ever holds the whole arrival log.
    """
    rows = arrivals.withColumn("_bucket", F.date_trunc("hour", "received_at")) \
        .withColumn("_rmicros", F.unix_micros("received_at")).withColumn("_tmicros", F.unix_micros("ts"))
    w_in = Window.partitionBy("_bucket").orderBy("_rmicros").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.max("_tmicros").over(w_in))
    per_bucket = rows.groupBy("_bucket").agg(F.max("_tmicros").alias("_bmax"))
    prev = per_bucket.select("_bucket", F.max("_bmax").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    j = rows.join(F.broadcast(prev), "_bucket", "left")
    mark = F.greatest(F.col("_in"), F.col("_before")) - F.lit(lateness_s * 1_000_000)
    late = j.where(mark.isNotNull() & (F.col("_tmicros") < mark))
    return late.select("upload_id", "line", "tenant_id", "machine_id", "sensor_name", "ts", "received_at",
                       ((mark - F.col("_tmicros")) / 1e6).alias("lateness_s"))


def consume(spark: SparkSession, t: Tables, name: str, slices: int = 4) -> StreamingRollup:
    """Let all arrivals land part by part, catching up after each."""
    job = StreamingRollup(spark, t.sensor_registry, run_dir(spark, name))
    for part in arrival_slices(t.sensor_readings, slices):
        land(part, job.landing)
        job.run()
    return job


# --- entry points over a folder of input tables -------------------------------------------

def stream_hourly_rollup_at(spark, root: str) -> DataFrame:
    job = consume(spark, Tables(spark, root), "stream_hourly_rollup")
    job.repair_late()
    return job.current_rollup().drop("month")


def stream_restart_catchup_at(spark, root: str) -> DataFrame:
    """A run that is restarted from its checkpoint after every batch, with a repair in between."""
    t = Tables(spark, root)
    job = StreamingRollup(spark, t.sensor_registry, run_dir(spark, "stream_restart_catchup"))
    for part in arrival_slices(t.sensor_readings, 3):
        land(part, job.landing)
        StreamingRollup(spark, t.sensor_registry, job.root).run()
        job.repair_late()
    return job.current_rollup().drop("month")


def stream_reading_dedup_at(spark, root: str) -> DataFrame:
    job = consume(spark, Tables(spark, root), "stream_reading_dedup")
    return job.store.read("readings").select(*KEY, "value", "upload_id", "line")


def stream_late_rows_at(spark, root: str) -> DataFrame:
    return late_rows(Tables(spark, root).sensor_readings)
