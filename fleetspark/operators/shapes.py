"""Output shapes of accepted readings: wide rows per timestamp, readings with machine attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.machines import UNASSIGNED, machine_upsert_keep_known
from fleetspark.operators.readings import readings_accept
from fleetspark.sources import Tables

# The milling sensors pivoted into wide rows, in column order.
WIDE_SENSORS = ["air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm",
                "tool_wear_min", "production_rate", "energy_consumption_kwh", "defect_rate"]


def readings_pivot_wide(accepted: DataFrame, sensors: list[str] = WIDE_SENSORS) -> DataFrame:
    """One row per (tenant, machine, ts) with one column per sensor (null when absent).

    Conditional aggregation over a fixed column list: one hash aggregate, no
    distinct-value discovery job as ``pivot`` without values would need.
    """
    rows = accepted.where(F.col("sensor_name").isin(*sensors))
    return rows.groupBy("tenant_id", "machine_id", "ts").agg(
        *[F.max(F.when(F.col("sensor_name") == s, F.col("value"))).alias(s) for s in sensors])


def enrich_machines(accepted: DataFrame, machines_current: DataFrame) -> DataFrame:
    dim = machines_current.select("tenant_id", "machine_id", "production_line", "type")
    j = accepted.join(dim, ["tenant_id", "machine_id"], "left")
    return j.select("tenant_id", "machine_id", "sensor_name", "ts", "value",
                    F.coalesce("production_line", F.lit(UNASSIGNED)).alias("production_line"), "type")


def readings_pivot_wide_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return readings_pivot_wide(readings_accept(t.sensor_readings, t.sensor_registry))


def enrich_machines_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich_machines(readings_accept(t.sensor_readings, t.sensor_registry),
                           machine_upsert_keep_known(t.machines))
