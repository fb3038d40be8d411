"""The serving store: readings, hourly summary, anomalies and load marks as tables that batches change.

A batch of arrivals adds only readings that are new.  Of the stored readings it reads the
affected machines from the hour that still lies in the baseline of the batch's first hour, found
in the hourly summary, and only the months since.  Summary rows and anomalies from that first
hour on are replaced, as whole partitions that are written before the old ones go.  Readings are
appended last, so that a run that failed half-way is repeated in full; one that succeeded adds
nothing when repeated.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.operators.detect import Detection
from fleetspark.operators.readings import KEY, readings_accept
from fleetspark.plans.storage import append_rows, path_exists, read_stored, replace_partitions, spread_by, with_month
from fleetspark.session import materialize

TM = ["tenant_id", "machine_id"]
SUMMARY_KEY = [*TM, "window_start"]
TENANT_MONTH = ["tenant_id", "month"]
SCHEMAS = {
    "readings": "tenant_id string, machine_id string, sensor_name string, ts timestamp, value double, "
                "upload_id bigint, line bigint, month date",
    "summary": "tenant_id string, machine_id string, window_start timestamp, window_end timestamp, "
               "reading_count bigint, anomalous_reading_count bigint, max_anomaly_score int, health_status string, "
               "month date",
    "anomalies": "tenant_id string, machine_id string, detected_at timestamp, anomaly_score int, severity string, "
                 "triggered_reasons string, month date",
    "marks": "source string, tenant_id string, machine_id string, last_window_end timestamp",
    "loads": "source string, loaded_at timestamp, rows_read bigint, rows_added bigint",
}
SCHEMAS["served"] = SCHEMAS["summary"]
PARTITIONS = {"marks": ["source"], "loads": ["source"]}
SUMMARY_SOURCE, SERVED_SOURCE = "sensor_summary", "served_summary"


@dataclass
class Batch:
    """What one batch changed: new readings, and results from each affected machine's first new hour (``_h``) on."""

    readings: DataFrame
    summary: DataFrame
    anomalies: DataFrame
    first_hours: DataFrame


class ServingStore:
    """Tables of detection results under one folder, for all tenants."""

    def __init__(self, spark: SparkSession, base: str, detection: Detection, registry: DataFrame):
        """``detection`` supplies rules, physical thresholds and machines; its own readings aren't used."""
        self.spark, self.base, self.detection, self.registry = spark, base, detection, registry

    def path(self, table: str) -> str:
        return os.path.join(self.base, table)

    def read(self, table: str) -> DataFrame:
        """A stored table, empty before the first load."""
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], SCHEMAS[table]).limit(0)  # known to be empty: joins with it cost nothing
        return read_stored(self.spark, self.path(table), SCHEMAS[table], PARTITIONS.get(table, TENANT_MONTH))

    def new_readings(self, arrivals: DataFrame) -> tuple[DataFrame, int]:
        """Accepted readings whose key isn't stored yet, with ``month``, and how many arrivals there were."""
        batch = with_month(readings_accept(arrivals, self.registry), "ts")
        if path_exists(self.spark, self.path("readings")):
            batch = batch.join(self.read("readings"), [*KEY, "month"], "left_anti")
        return materialize(batch), arrivals.count()

    def insert(self, arrivals: DataFrame) -> DataFrame:
        """Append new readings, first write wins, and return them."""
        new, arrived = self.new_readings(arrivals)
        self.append(new, "readings")
        self._count("readings", arrived, new)
        return new.drop("month")

    def add(self, arrivals: DataFrame) -> Batch:
        """Score a batch of arrivals and store readings, results and marks."""
        new, arrived = self.new_readings(arrivals)
        first = new.join(self.detection.rules.select("tenant_id", "sensor_name"), ["tenant_id", "sensor_name"],
                         "left_semi").groupBy(*TM).agg(F.date_trunc("hour", F.min("ts")).alias("_h"))
        first = materialize(first)
        scores = materialize(self.detection.on(self._in_scope(new, first)).scores)
        results = self.detection.scored(scores)
        kept = {}
        for table, found, at in (("summary", results.summary, "window_start"),
                                 ("anomalies", results.anomalies, "detected_at")):
            kept[table] = materialize(with_month(found.join(first, TM).where(F.col(at) >= F.col("_h")).drop("_h"), at))
            self._replace_from(table, kept[table], first, at)
        self.append(new, "readings")
        self.advance(SUMMARY_SOURCE, self.read("summary").groupBy("tenant_id").agg(F.max("window_end").alias("_end")),
                     ["tenant_id"])
        self._count(SUMMARY_SOURCE, arrived, new)
        return Batch(new.drop("month"), kept["summary"].drop("month"), kept["anomalies"].drop("month"), first)

    def _in_scope(self, new: DataFrame, first: DataFrame) -> DataFrame:
        """New readings, and the stored ones from the hour that holds the earliest baseline reading on."""
        windows = self.detection.rules.groupBy("tenant_id").agg(F.max("window_n").alias("_n"))
        back = Window.partitionBy(*TM).orderBy(F.col("window_start").desc())
        needed = (self.read("summary").join(first, TM).where(F.col("window_start") < F.col("_h"))
                  .withColumn("_later", F.sum("reading_count").over(back) - F.col("reading_count"))
                  .join(windows, "tenant_id").where(F.col("_later") < F.col("_n"))
                  .groupBy(*TM).agg(F.min("window_start").alias("_from")))
        start = materialize(first.join(needed, TM, "left").select(*TM, F.coalesce("_from", "_h").alias("_from")))
        stored = self.read("readings")
        if path_exists(self.spark, self.path("readings")):
            # The months since are listed, so that the scan leaves out all other partitions.
            since = start.groupBy("tenant_id").agg(F.trunc(F.min("_from"), "month").alias("_since"))
            months = self.read("summary").select(*TENANT_MONTH).distinct().join(since, "tenant_id").where(
                F.col("month") >= F.col("_since")).select(*TENANT_MONTH)
            stored = stored.join(F.broadcast(months), TENANT_MONTH, "left_semi")  # a row per tenant and month
        stored = stored.join(F.broadcast(start), TM).where(F.col("ts") >= F.col("_from"))  # a row per machine
        columns = [*KEY, "value"]
        return stored.select(*columns).unionByName(new.join(F.broadcast(first), TM, "left_semi").select(*columns))

    def _replace_from(self, table: str, kept: DataFrame, first: DataFrame, at: str) -> None:
        """Replace each affected machine's rows since ``_h`` by ``kept``, rewriting only partitions that change."""
        stored = self.read(table)
        gone = stored.join(first, TM).where(F.col(at) >= F.col("_h"))
        touched = materialize(gone.select(*TENANT_MONTH).union(kept.select(*TENANT_MONTH)).distinct())
        rest = (stored.join(touched, TENANT_MONTH, "left_semi").join(first, TM, "left")
                .where(F.col("_h").isNull() | (F.col(at) < F.col("_h"))).drop("_h"))
        replace_partitions(rest.unionByName(kept), touched, self.path(table), TENANT_MONTH, ["machine_id", at])

    def advance(self, source: str, reached: DataFrame, key: list[str]) -> None:
        """Move the marks of a source up to ``_end`` per ``key``, never back."""
        stored = self.read("marks").where(F.col("source") == source)
        moved = stored.unionByName(reached.select(F.lit(source).alias("source"), *key, F.col("_end").alias(
            "last_window_end")), allowMissingColumns=True)
        moved = materialize(moved.groupBy("source", "tenant_id", "machine_id").agg(
            F.max("last_window_end").alias("last_window_end")))
        replace_partitions(moved, moved, self.path("marks"), ["source"])

    def serve(self) -> DataFrame:
        """Load summary windows past each machine's mark into the served table; rows already there never change."""
        served = self.read("served")
        marks = self.read("marks").where(F.col("source") == SERVED_SOURCE).select(*TM, "last_window_end")
        summary = self.read("summary")
        new = materialize(summary.join(marks, TM, "left")
                          .where(F.col("last_window_end").isNull() | (F.col("window_start") >= F.col("last_window_end")))
                          .drop("last_window_end").join(served, [*SUMMARY_KEY, "month"], "left_anti"))
        self.append(new, "served")
        self.advance(SERVED_SOURCE, new.groupBy(*TM).agg(F.max("window_end").alias("_end")), TM)
        self._count(SERVED_SOURCE, summary.count(), new)
        return new.drop("month")

    def append(self, rows: DataFrame, table: str) -> None:
        append_rows(spread_by(rows, TENANT_MONTH), self.path(table), TENANT_MONTH)

    def _count(self, source: str, rows_read: int, added: DataFrame) -> None:
        counts = added.agg(F.lit(source).alias("source"), F.current_timestamp().alias("loaded_at"),
                           F.lit(rows_read).cast("bigint").alias("rows_read"), F.count("*").alias("rows_added"))
        append_rows(counts, self.path("loads"), ["source"])
