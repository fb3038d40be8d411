"""Declared schemas for every input table and a lazy reader.

Parquet files carry their own schema, but the engine never trusts inference:
each scan is projected and cast to the declared types below, once, at the
source, so timestamps are always session-UTC ``TIMESTAMP`` and keys never mix
types.  Only the columns a plan uses survive column pruning, so the cast costs
nothing for unused columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I, B, TS, DT = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                         T.BooleanType(), T.TimestampType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": _schema(
        ("upload_id", L), ("line", L), ("tenant_id", S), ("machine_id", S), ("sensor_name", S),
        ("ts", TS), ("value", D), ("unit", S), ("received_at", TS)),
    "export_rows": _schema(
        ("upload_id", L), ("line", L), ("asset_tag", S), ("read_time", S), ("area", S),
        ("asset_class", S), ("press_kpa", S), ("amps_milli", S), ("brg_temp_f", S), ("vib_in_s", S)),
    "uploads": _schema(
        ("upload_id", L), ("tenant_id", S), ("filename", S), ("format", S), ("mapping", S),
        ("sha256", S), ("size_bytes", L), ("created_at", TS)),
    "machines": _schema(
        ("tenant_id", S), ("machine_id", S), ("production_line", S), ("type", S), ("name", S),
        ("install_date", DT), ("location", S), ("updated_at", TS)),
    "sensor_registry": _schema(
        ("tenant_id", S), ("sensor_name", S), ("unit", S), ("normal_min", D), ("normal_max", D),
        ("z_score_threshold", D), ("enabled", B)),
    "tenant_settings": _schema(("tenant_id", S), ("config", S), ("updated_at", TS)),
    "failure_reference": _schema(
        ("udi", L), ("product_id", S), ("type", S), ("air_temperature_k", D),
        ("process_temperature_k", D), ("rotational_speed_rpm", D), ("torque_nm", D),
        ("tool_wear_min", D), ("machine_failure", I), ("twf", I), ("hdf", I), ("pwf", I),
        ("osf", I), ("rnf", I)),
    "telemetry": _schema(
        ("tenant_id", S), ("machine_id", S), ("ts", TS), ("production_line", S), ("type", S),
        ("air_temperature_k", D), ("process_temperature_k", D), ("rotational_speed_rpm", D),
        ("torque_nm", D), ("tool_wear_min", D), ("production_rate", D),
        ("energy_consumption_kwh", D), ("defect_rate", D), ("injected_scenario_active", S)),
    "maintenance_log": _schema(
        ("record_id", L), ("tenant_id", S), ("machine_id", S), ("event_date", S),
        ("event_type", S), ("technician_notes", S), ("resolved", S)),
    "maint_docs": _schema(("path", S), ("tenant_id", S), ("content", S), ("modified_at", TS)),
    "doc_manifest": _schema(("tenant_id", S), ("doc_id", S), ("content_hash", S), ("version", S)),
    "questions": _schema(
        ("question_id", L), ("tenant_id", S), ("asked_at", TS), ("question", S),
        ("explicit_machine_id", S), ("expected_doc_id", S)),
    "reports": _schema(
        ("report_id", L), ("tenant_id", S), ("machine_id", S), ("created_at", TS), ("evidence", S),
        ("what_changed", T.ArrayType(S)), ("summary", S), ("causes", T.ArrayType(S)), ("action", S),
        ("limitations", S)),
    "term_vectors": _schema(("term", S), ("vector", T.ArrayType(T.FloatType()))),
    "mapping_drafts": _schema(("draft_id", L), ("tenant_id", S), ("submitted_at", TS), ("mapping", S)),
    "relevance_cases": _schema(
        ("case_id", L), ("tenant_id", S), ("query", S), ("expected_doc_id", S), ("within_top", I)),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and cast it to the declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the input tables under one folder: ``Tables(spark, root).machines``.

    All times are UTC, so the session's time zone is set to it.
    """

    def __init__(self, spark: SparkSession, root: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
