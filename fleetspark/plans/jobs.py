"""Batch jobs: compose operators, write their outputs, return the headline table.

Outputs are partitioned by ``tenant_id`` and ``month`` (never by machine: one
tiny file per machine does not scale) and sorted by machine and time inside
files, so tenant and time filters prune partitions and row groups.
Each job overwrites its outputs, so a rerun yields identical tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.parse import utc_timestamp
from fleetspark.operators.detect import Detection
from fleetspark.operators.documents import Corpus, chunk_stats, docs_by_type, manifest_diff
from fleetspark.operators.maintenance import maintenance_clean, maintenance_quarantine, reference_clean
from fleetspark.operators.readings import readings_accept, readings_rejects
from fleetspark.operators.risk import repair_shares, risk_replay
from fleetspark.operators.settings import tenant_calibration
from fleetspark.operators.telemetry import TelemetryRun, ingest_quality_checks, telemetry_drop_report
from fleetspark.plans.storage import (output_dir, read_back, read_stored, replace_partitions, replace_tenant, run_dir,
                                      with_month, write_table)
from fleetspark.session import materialize
from fleetspark.sources import Tables

TENANT_MONTH = ["tenant_id", "month"]
CHUNK_SCHEMA = ("tenant_id string, chunk_id string, doc_id string, chunk_index int, section string, text string, "
                "index_text string, citation string, doc_type string, failure_modes array<string>")


class GateFailure(RuntimeError):
    """Raised when an enforced input gate fails; nothing has been written."""


def long_detect_run(spark: SparkSession, t: Tables, out_root: str | None = None) -> DataFrame:
    """Accept, detect and write readings, rejects, anomalies and hourly summary for all tenants."""
    accepted = materialize(readings_accept(t.sensor_readings, t.sensor_registry))  # for the table and for detection
    rejects = readings_rejects(t.sensor_readings, t.sensor_registry)
    d = Detection(accepted, t.sensor_registry, t.tenant_settings, t.machines, materialized=True)
    base = output_dir(spark, "long_detect_run", out_root)
    write_table(with_month(accepted, "ts"), os.path.join(base, "readings"), TENANT_MONTH,
                ["machine_id", "ts"])
    write_table(rejects, os.path.join(base, "rejects"), ["tenant_id"])
    write_table(with_month(d.anomalies, "detected_at"), os.path.join(base, "anomalies"), TENANT_MONTH,
                ["machine_id", "detected_at"])
    summary_path = write_table(with_month(d.summary, "window_start"), os.path.join(base, "summary"),
                               TENANT_MONTH, ["machine_id", "window_start"])
    return read_back(summary_path, with_month(d.summary, "window_start"), TENANT_MONTH).drop("month")


def partition_layout(spark: SparkSession, t: Tables, out_root: str | None = None) -> DataFrame:
    """Write accepted readings by tenant and month; report one row per written partition."""
    accepted = readings_accept(t.sensor_readings, t.sensor_registry)
    readings = with_month(accepted, "ts")
    path = write_table(readings, output_dir(spark, "readings_by_month", out_root), TENANT_MONTH, ["machine_id", "ts"])
    return read_back(path, readings, TENANT_MONTH).groupBy("tenant_id", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))


def tenant_replace(spark: SparkSession, t: Tables, tenant: str = "brightwater-pumps",
                   before: dt.datetime = dt.datetime(2026, 2, 20), out_root: str | None = None) -> DataFrame:
    """Reload one tenant's hourly summary rows in a shared table, other tenants untouched."""
    from fleetspark.operators.readings import readings_accept_with_arrival
    accepted = readings_accept_with_arrival(t.sensor_readings, t.sensor_registry)
    old = Detection(accepted.where(F.col("received_at") < utc_timestamp(before)).drop("received_at"),
                    t.sensor_registry, t.tenant_settings, t.machines).summary
    path = output_dir(spark, "shared_summary", out_root)
    write_table(old, path, ["tenant_id"], ["machine_id", "window_start"])
    only = {n: getattr(t, n).where(F.col("tenant_id") == tenant)
            for n in ["sensor_readings", "sensor_registry", "tenant_settings", "machines"]}
    fresh = Detection(readings_accept(only["sensor_readings"], only["sensor_registry"]),
                      only["sensor_registry"], only["tenant_settings"], only["machines"]).summary
    replace_tenant(spark, fresh.withColumn("tenant_id", F.lit(tenant)), path, tenant, ["tenant_id"])
    return read_back(path, old, ["tenant_id"])


def telemetry_batch_run(spark: SparkSession, t: Tables, enforce: bool = False,
                        out_root: str | None = None) -> DataFrame:
    """Gates, cleaning, scoring, then hourly summary and anomalies written for all tenants."""
    gates = ingest_quality_checks(t.telemetry, t.failure_reference)
    if enforce and gates.where(~F.col("passed")).limit(1).count() > 0:
        raise GateFailure("input gates failed; nothing written")
    run = TelemetryRun(t)
    base = output_dir(spark, "telemetry_batch_run", out_root)
    write_table(gates, os.path.join(base, "gates"))
    write_table(telemetry_drop_report(t.telemetry), os.path.join(base, "drop_report"))
    scores = run.scores(with_reasons=True)
    anomalies = scores.where(F.col("anomaly_score") > 0).select(
        "tenant_id", "machine_id", F.col("ts").alias("detected_at"), "anomaly_score", "severity",
        "triggered_reasons")
    write_table(with_month(anomalies, "detected_at"), os.path.join(base, "anomalies"), TENANT_MONTH,
                ["machine_id", "detected_at"])
    write_table(maintenance_clean(t.maintenance_log), os.path.join(base, "maintenance_clean"))
    write_table(maintenance_quarantine(t.maintenance_log), os.path.join(base, "maintenance_quarantine"))
    write_table(reference_clean(t.failure_reference), os.path.join(base, "reference_clean"))
    summary = run.summary
    path = write_table(with_month(summary, "window_start"), os.path.join(base, "summary"), TENANT_MONTH,
                       ["machine_id", "window_start"])
    return read_back(path, with_month(summary, "window_start"), TENANT_MONTH).drop("month")


def document_ingest(spark: SparkSession, t: Tables, force: bool = False, out_root: str | None = None) -> DataFrame:
    """Parse, diff, gate, chunk and write chunks and the new manifest of every unblocked tenant.

    What a blocked tenant had stored before stays as it is.
    """
    corpus = Corpus(t.maint_docs)
    diff = manifest_diff(corpus.valid, t.doc_manifest)
    tenants = t.maint_docs.select("tenant_id").union(t.doc_manifest.select("tenant_id")).distinct()
    if not force:
        tenants = tenants.join(diff.where("blocked").select("tenant_id").distinct(), "tenant_id", "left_anti")
    allowed = corpus.valid.join(tenants, "tenant_id", "left_semi")
    chunks = corpus.chunks.join(tenants, "tenant_id", "left_semi")
    manifest = allowed.select("tenant_id", "doc_id", "content_hash", "version")
    base = output_dir(spark, "document_ingest", out_root)
    write_table(corpus.parsed.where(F.col("problem").isNotNull()).select("path", "tenant_id", "doc_id", "problem"),
                os.path.join(base, "invalid_documents"))
    write_table(diff, os.path.join(base, "manifest_diff"))
    replace_partitions(chunks, tenants, os.path.join(base, "chunks"), ["tenant_id"], fmt="json")
    write_table(chunk_stats(chunks), os.path.join(base, "chunk_stats"))
    write_table(docs_by_type(allowed, chunks), os.path.join(base, "docs_by_type"))
    path = replace_partitions(manifest, tenants, os.path.join(base, "manifest"), ["tenant_id"])
    return read_stored(spark, path, manifest.schema, ["tenant_id"]).join(tenants, "tenant_id", "left_semi")


def saved_chunks(spark: SparkSession, out_root: str) -> DataFrame:
    """The chunks that ``document_ingest`` saved under ``out_root``."""
    return read_stored(spark, os.path.join(output_dir(spark, "document_ingest", out_root), "chunks"), CHUNK_SCHEMA,
                       ["tenant_id"], fmt="json")


def risk_replay_run(spark: SparkSession, t: Tables, repair_days: int = 7, out_root: str | None = None) -> DataFrame:
    """Write every machine's risk of each past day, and how often repairs followed at each risk level."""
    replay = risk_replay(Detection.from_tables(t).summary, tenant_calibration(t.tenant_settings, t.sensor_registry),
                         maintenance_clean(t.maintenance_log), repair_days)
    base = out_root or run_dir(spark, "risk_replay")
    path = write_table(with_month(replay, "day"), os.path.join(base, "replay"), TENANT_MONTH, ["machine_id", "day"])
    stored = read_back(path, with_month(replay, "day"), TENANT_MONTH).drop("month")
    write_table(repair_shares(stored), os.path.join(base, "repair_shares"))
    return stored


# --- entry points over a folder of input tables -------------------------------------------

def long_detect_run_at(spark, root: str) -> DataFrame:
    return long_detect_run(spark, Tables(spark, root))


def partition_layout_at(spark, root: str) -> DataFrame:
    return partition_layout(spark, Tables(spark, root))


def tenant_replace_at(spark, root: str) -> DataFrame:
    return tenant_replace(spark, Tables(spark, root))


def telemetry_batch_run_at(spark, root: str) -> DataFrame:
    return telemetry_batch_run(spark, Tables(spark, root))


def document_ingest_at(spark, root: str) -> DataFrame:
    return document_ingest(spark, Tables(spark, root))


def risk_replay_at(spark, root: str) -> DataFrame:
    return risk_replay_run(spark, Tables(spark, root))
