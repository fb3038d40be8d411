"""Fleet, machine and history queries over the detection outputs.

Every query is the set version: all tenants and machines at once.  Callers
filter by tenant or machine and Catalyst pushes the filter to the scans.
"Latest per machine" uses ``max_by`` (a hash aggregate, no sort); "top k per
machine" uses ``row_number() <= k``, which Spark plans as a per-partition
``WindowGroupLimit`` before the final window.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.parse import utc_timestamp
from fleetspark.operators.detect import Detection
from fleetspark.operators.readings import readings_accept
from fleetspark.sources import Tables

TM = ["tenant_id", "machine_id"]


def top_per_machine(df: DataFrame, order: list, limit: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked per (tenant, machine) by ``order``; keep rank <= limit (all when None)."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*TM).orderBy(*order)))
    return ranked if limit is None else ranked.where(F.col(rank_col) <= limit)


def machine_list(machines_current: DataFrame, accepted: DataFrame) -> DataFrame:
    latest = accepted.groupBy(*TM).agg(F.max("ts").alias("last_reading_ts"))
    out = machines_current.join(latest, TM, "left")
    return out.select(*TM, "production_line", "type", "name", "location",
                      F.col("last_reading_ts").isNotNull().alias("has_readings"), "last_reading_ts")


def summary_history(summary: DataFrame, since=None, until=None, limit: int = 168) -> DataFrame:
    rows = summary
    if since is not None:
        rows = rows.where(F.col("window_start") >= utc_timestamp(since))
    if until is not None:
        rows = rows.where(F.col("window_start") <= utc_timestamp(until))
    return top_per_machine(rows, [F.col("window_start").desc()], limit)


def machine_health(summary: DataFrame) -> DataFrame:
    cols = ["window_start", "health_status", "max_anomaly_score", "anomalous_reading_count",
            "reading_count"]
    latest = summary.groupBy(*TM).agg(
        F.max_by(F.struct(*cols), "window_start").alias("_l"))
    return latest.select(*TM, *[F.col("_l")[c].alias(c) for c in cols])


def anomaly_history(anomalies: DataFrame, since=None, severity: str | None = None,
                    limit: int = 100) -> DataFrame:
    rows = anomalies
    if since is not None:
        rows = rows.where(F.col("detected_at") >= utc_timestamp(since))
    if severity is not None:
        rows = rows.where(F.col("severity") == severity)
    return top_per_machine(rows, [F.col("detected_at").desc()], limit)


def fleet_status(machines_current: DataFrame, summary: DataFrame) -> DataFrame:
    health = machine_health(summary)
    dim = machines_current.select(*TM, "production_line", "type")
    return dim.join(health, TM, "inner").select(
        *TM, "production_line", "type", "window_start", "health_status", "max_anomaly_score",
        "anomalous_reading_count", "reading_count")


def fleet_trend(summary: DataFrame, windows: int = 24) -> DataFrame:
    rows = summary.select(*TM, "window_start", "window_end", "health_status", "max_anomaly_score",
                          "anomalous_reading_count", "reading_count")
    return top_per_machine(rows, [F.col("window_start").desc()], windows)


def trend_floor(summary: DataFrame, windows: int = 24) -> DataFrame:
    """Earliest window_start among each machine's last ``windows`` summary windows."""
    return (fleet_trend(summary, windows).groupBy(*TM)
            .agg(F.min("window_start").alias("trend_floor")))


def fleet_recent_high(summary: DataFrame, anomalies: DataFrame, windows: int = 24) -> DataFrame:
    floors = trend_floor(summary, windows)
    high = anomalies.where(F.col("severity") == "HIGH").join(floors, TM, "inner") \
        .where(F.col("detected_at") >= F.col("trend_floor"))
    return high.groupBy(*TM, "trend_floor").agg(
        F.count(F.lit(1)).alias("high_count"), F.max("detected_at").alias("latest_high_at"))


def inspection_ranking(anomalies: DataFrame, since="2026-02-23T00:00:00", top_n: int = 5) -> DataFrame:
    per = (anomalies.where(F.col("detected_at") >= utc_timestamp(since)).groupBy(*TM).agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.count_if(F.col("severity") == "HIGH").alias("high_count"),
        F.max("detected_at").alias("latest_detected_at")))
    w = Window.partitionBy("tenant_id").orderBy(
        F.col("high_count").desc(), F.col("anomaly_count").desc(), F.col("machine_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)


def readings_history(accepted: DataFrame, sensor_name: str | None = None, since=None, until=None,
                     limit: int = 1000) -> DataFrame:
    rows = accepted.select(*TM, "sensor_name", "ts", "value")
    if sensor_name is not None:
        rows = rows.where(F.col("sensor_name") == sensor_name)
    if since is not None:
        rows = rows.where(F.col("ts") >= utc_timestamp(since))
    if until is not None:
        rows = rows.where(F.col("ts") <= utc_timestamp(until))
    return top_per_machine(rows, [F.col("ts").desc(), F.col("sensor_name")], limit)


def machine_totals(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy(*TM).agg(
        F.max("anomaly_score").alias("peak_score"),
        F.count(F.lit(1)).alias("anomalous_readings"),
        F.count_if(F.col("severity") == "HIGH").alias("high_events"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"))


def tenant_tables(t: Tables, tenant: str) -> dict[str, DataFrame]:
    """Input tables restricted to one tenant (the filter reaches every scan)."""
    names = ["sensor_readings", "sensor_registry", "tenant_settings", "machines"]
    return {n: getattr(t, n).where(F.col("tenant_id") == tenant) for n in names}


# --- entry points over a folder of input tables -------------------------------------------

def machine_list_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = Detection.from_tables(t)
    return machine_list(d.machines, d.accepted)


def summary_history_at(spark, root: str) -> DataFrame:
    return summary_history(Detection.from_tables(Tables(spark, root)).summary)


def machine_health_at(spark, root: str) -> DataFrame:
    return machine_health(Detection.from_tables(Tables(spark, root)).summary)


def anomaly_history_at(spark, root: str) -> DataFrame:
    return anomaly_history(Detection.from_tables(Tables(spark, root)).anomalies)


def fleet_status_at(spark, root: str) -> DataFrame:
    d = Detection.from_tables(Tables(spark, root))
    return fleet_status(d.machines, d.summary)


def fleet_trend_at(spark, root: str) -> DataFrame:
    return fleet_trend(Detection.from_tables(Tables(spark, root)).summary)


def fleet_recent_high_at(spark, root: str) -> DataFrame:
    d = Detection.from_tables(Tables(spark, root), materialized=True)
    return fleet_recent_high(d.summary, d.anomalies)


def inspection_ranking_at(spark, root: str) -> DataFrame:
    return inspection_ranking(Detection.from_tables(Tables(spark, root)).anomalies)


def readings_history_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return readings_history(readings_accept(t.sensor_readings, t.sensor_registry))


def machine_totals_at(spark, root: str) -> DataFrame:
    return machine_totals(Detection.from_tables(Tables(spark, root)).anomalies)


def tenant_scope_at(spark, root: str, tenant: str = "halvard-tooling") -> DataFrame:
    """Fleet status of one tenant computed from that tenant's rows only."""
    only = tenant_tables(Tables(spark, root), tenant)
    accepted = readings_accept(only["sensor_readings"], only["sensor_registry"])
    d = Detection(accepted, only["sensor_registry"], only["tenant_settings"], only["machines"])
    return fleet_status(d.machines, d.summary)
