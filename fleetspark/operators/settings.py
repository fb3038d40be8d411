"""Tenant settings, calibration and the per-sensor rules table.

Settings arrive as a change log of JSON patches.  They are folded by a shallow
top-level merge in time order (a later patch replaces a whole top-level key),
then typed fields are read from the merged document.  Registry plus settings
give the rules table: one row per valid (tenant, sensor) carrying everything
detection needs, so detection joins rules instead of closing over config.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.sources import Tables

# Defaults for every calibration value a tenant may leave out.
DEFAULTS = {
    "z_score_threshold": 3.0,
    "rolling_window_readings": 288,
    "pack_enabled": False,
    "sustained_medium_rate": 0.05,
    "sustained_high_rate": 0.25,
    "min_trend_windows": 6,
    "coverage_floor": 0.3,
}

# Physical rule pack thresholds and the settings keys that may replace them.
PACK_DEFAULTS = {
    "twf_wear_min_minutes": 200.0,
    "twf_wear_max_minutes": 240.0,
    "hdf_temp_diff_k": 8.6,
    "hdf_rotational_speed_rpm": 1380.0,
    "pwf_min_power_w": 3500.0,
    "pwf_max_power_w": 9000.0,
}

# Reason labels of the milling sensors; any other sensor is labelled from its name.
SENSOR_LABELS = {
    "torque_nm": "Torque",
    "tool_wear_min": "Tool wear",
    "production_rate": "Production rate",
    "defect_rate": "Defect rate",
    "energy_consumption_kwh": "Energy consumption",
}

SENSOR_NAME_PATTERN = r"^[a-z][a-z0-9_]{0,63}$"
TENANT_ID_PATTERN = r"^[a-z0-9][a-z0-9_-]{0,47}$"

_ANOMALY_SCHEMA = "struct<z_score_threshold:double, rolling_window_readings:int>"
_RISK_SCHEMA = "struct<sustained_medium_rate:double, sustained_high_rate:double, min_trend_windows:int>"
_PACK_SCHEMA = "struct<" + ", ".join(f"{k}:double" for k in PACK_DEFAULTS) + ">"
_MACHINE_ID_SCHEMA = ("struct<id_prefix:string, code_separators:string, digit_width:int, "
                      "word_pattern:string>")


def merged_settings(settings: DataFrame) -> DataFrame:
    """Per tenant, the merged settings as ``map<string,string>`` of top-level key -> JSON text.

    A shallow merge in time order means that each top-level key has the value of the latest
    valid patch that carries it.  Patches that are not a JSON object are skipped; a tenant
    appears when it has at least one valid patch.
    """
    patch = F.from_json("config", "map<string, variant>")
    entries = settings.select("tenant_id", "updated_at", patch.alias("patch")).where("patch is not null").select(
        "tenant_id", "updated_at", F.explode_outer("patch").alias("key", "value"))
    latest = entries.groupBy("tenant_id", "key").agg(
        F.max_by(F.struct(F.to_json("value").alias("json")), "updated_at")["json"].alias("json"))
    found = F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "json")))
    return latest.groupBy("tenant_id").agg(F.map_from_entries(found).alias("settings"))


def settings_fields(merged: DataFrame) -> DataFrame:
    """Typed fields read from the merged settings document (nulls where absent)."""
    cfg = F.col("settings")
    anomaly = F.from_json(cfg["anomaly"], _ANOMALY_SCHEMA)
    risk = F.from_json(cfg["risk"], _RISK_SCHEMA)
    coverage = F.from_json(F.concat(F.lit('{"v":'), cfg["rag_min_term_coverage_lexical"], F.lit("}")),
                           "struct<v:double>")["v"]
    pack = F.get_json_object(cfg["anomaly"], "$.rule_packs.ai4i")
    machine_id = F.from_json(cfg["machine_id"], _MACHINE_ID_SCHEMA)
    return merged.select(
        "tenant_id",
        anomaly["z_score_threshold"].alias("z_score_threshold"),
        anomaly["rolling_window_readings"].alias("rolling_window_readings"),
        F.coalesce(F.trim(pack).startswith("{"), F.lit(False)).alias("pack_enabled"),
        risk["sustained_medium_rate"].alias("sustained_medium_rate"),
        risk["sustained_high_rate"].alias("sustained_high_rate"),
        risk["min_trend_windows"].alias("min_trend_windows"),
        coverage.alias("coverage_floor"),
        machine_id["id_prefix"].alias("id_prefix"),
    )


def settings_merge(settings: DataFrame) -> DataFrame:
    """One row per tenant with a valid patch: the typed fields of its merged settings."""
    return settings_fields(merged_settings(settings))


def tenant_calibration(settings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every tenant of registry or settings with a value (or its default) for each key."""
    tenants = (registry.select("tenant_id").unionByName(settings.select("tenant_id"))
               .distinct())
    fields = settings_merge(settings)
    out = tenants.join(fields, "tenant_id", "left")
    return out.select(
        "tenant_id",
        *[F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in DEFAULTS.items()],
    )


def pack_thresholds(settings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per tenant, the physical rule pack switch and its six thresholds."""
    merged = merged_settings(settings)
    pack = F.from_json(F.get_json_object(F.col("settings")["anomaly"], "$.rule_packs.ai4i"),
                       _PACK_SCHEMA)
    fields = merged.select("tenant_id", *[pack[k].alias(k) for k in PACK_DEFAULTS])
    cal = tenant_calibration(settings, registry).select("tenant_id", "pack_enabled")
    out = cal.join(fields, "tenant_id", "left")
    return out.select("tenant_id", "pack_enabled",
                      *[F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in PACK_DEFAULTS.items()])


def sensor_label(sensor: Column) -> Column:
    """Human label of a sensor: fixed names for milling sensors, else 'Name with spaces'."""
    spaced = F.regexp_replace(sensor, "_", " ")
    generic = F.concat(F.upper(F.substring(spaced, 1, 1)), F.lower(F.substring(spaced, 2, 1 << 20)))
    label = None
    for name, text in SENSOR_LABELS.items():
        label = (F.when(sensor == name, F.lit(text)) if label is None
                 else label.when(sensor == name, F.lit(text)))
    return label.otherwise(generic)


def registry_valid(registry: DataFrame) -> Column:
    """Domain rules a registry row must meet to become a rule."""
    return (F.col("sensor_name").rlike(SENSOR_NAME_PATTERN)
            & (F.col("normal_min").isNull() | F.col("normal_max").isNull()
               | (F.col("normal_min") <= F.col("normal_max")))
            & (F.col("z_score_threshold").isNull() | (F.col("z_score_threshold") > 0)))


def rules_table(registry: DataFrame, settings: DataFrame) -> DataFrame:
    """Effective detection rule per valid (tenant, sensor).

    The per-sensor z threshold overrides the tenant's; window length and the pack
    switch are the tenant's.  Invalid registry rows are left out.
    """
    cal = (tenant_calibration(settings, registry)
           .withColumnRenamed("z_score_threshold", "tenant_z"))
    valid = registry.dropDuplicates(["tenant_id", "sensor_name"]).where(registry_valid(registry))
    joined = valid.join(F.broadcast(cal), "tenant_id", "left")
    return joined.select(
        "tenant_id", "sensor_name", "unit", "normal_min", "normal_max",
        F.coalesce(F.col("z_score_threshold"), F.col("tenant_z")).alias("z_threshold"),
        F.col("rolling_window_readings").cast("int").alias("window_n"),
        "enabled", "pack_enabled", sensor_label(F.col("sensor_name")).alias("label"),
    )


# --- entry points over a folder of input tables -------------------------------------------

def settings_merge_at(spark, root: str) -> DataFrame:
    return settings_merge(Tables(spark, root).tenant_settings)


def tenant_calibration_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tenant_calibration(t.tenant_settings, t.sensor_registry)


def rules_table_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rules_table(t.sensor_registry, t.tenant_settings)
