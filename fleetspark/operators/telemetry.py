"""Wide telemetry (one row per machine and time): gates, cleaning, physical
features, rule pack flags, trailing-baseline scores and the hourly summary.

Scoring reuses the long-form detection path: clean rows are unpivoted to
(machine, sensor, ts, value) for the tenant's enabled rule sensors, ranked per
machine and scored with the same halo-blocked trailing window, then folded
back to one score per row.  Nothing is ever sorted per whole machine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.detect import (PACK_REASONS, _reason_sort_key, _sorted_texts, _trailing_stats,
                                         _with_flags, health_status, severity, timestamp_ranks)
from fleetspark.functions.text import decimal_text
from fleetspark.operators.settings import pack_thresholds, rules_table
from fleetspark.sources import Tables

TM = ["tenant_id", "machine_id"]
KEY = ["tenant_id", "machine_id", "ts"]

MEASURES = ["air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm",
            "tool_wear_min", "production_rate", "energy_consumption_kwh", "defect_rate"]

# Physically plausible inclusive ranges of the core measures; rows outside are dropped.
PLAUSIBLE = {
    "air_temperature_k": (250.0, 350.0),
    "process_temperature_k": (250.0, 360.0),
    "rotational_speed_rpm": (0.0, 5000.0),
    "torque_nm": (0.0, 200.0),
    "tool_wear_min": (0.0, 10000.0),
}

# Minimum rows and critical columns of the batch input gates.
ROW_GATES = {"telemetry": 100000, "failure_reference": 9000}
NULL_GATE_COLUMNS = ["machine_id", "ts", "air_temperature_k", "process_temperature_k",
                     "rotational_speed_rpm", "torque_nm", "tool_wear_min"]


def _plausible() -> Column:
    ok = None
    for c, (lo, hi) in PLAUSIBLE.items():
        cond = F.col(c).isNotNull() & F.col(c).between(lo, hi)
        ok = cond if ok is None else ok & cond
    return ok


def telemetry_clean(telemetry: DataFrame) -> DataFrame:
    """One row per (tenant, machine, ts), physically plausible core measures only."""
    return telemetry.dropDuplicates(KEY).where(_plausible())


def telemetry_drop_report(telemetry: DataFrame) -> DataFrame:
    per_key = telemetry.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.first(c).alias(c) for c in PLAUSIBLE])
    r = per_key.agg(F.sum("_n").alias("rows_before"), F.count(F.lit(1)).alias("_keys"),
                    F.count_if(_plausible()).alias("rows_after"))
    return r.select(
        F.col("rows_before").cast("bigint"),
        (F.col("rows_before") - F.col("_keys")).cast("bigint").alias("duplicates_removed"),
        (F.col("_keys") - F.col("rows_after")).cast("bigint").alias("out_of_range_removed"),
        F.col("rows_after").cast("bigint"),
        (F.lit(100.0) * (F.col("rows_before") - F.col("rows_after")) / F.col("rows_before")).alias("dropped_pct"))


def features(df: DataFrame) -> DataFrame:
    power = F.col("torque_nm") * F.col("rotational_speed_rpm") * (2 * math.pi / 60)
    return df.select("*", power.alias("power_w"),
                     (F.col("process_temperature_k") - F.col("air_temperature_k")).alias("temp_diff_k"),
                     (F.col("tool_wear_min") * F.col("torque_nm")).alias("wear_torque_product"))


def derived_features(clean: DataFrame) -> DataFrame:
    return features(clean).select(*KEY, "power_w", "temp_diff_k", "wear_torque_product")


def with_rule_flags(clean: DataFrame, pack: DataFrame) -> DataFrame:
    """Clean rows with the four pack flags (false where the tenant's pack is off)."""
    f = features(clean).join(F.broadcast(pack), "tenant_id", "left")
    limit = (F.when(F.col("type") == "L", 11000.0).when(F.col("type") == "M", 12000.0)
             .otherwise(13000.0))
    on = F.coalesce(F.col("pack_enabled"), F.lit(False))
    flags = {
        "flag_twf": F.col("tool_wear_min").between(F.col("twf_wear_min_minutes"), F.col("twf_wear_max_minutes")),
        "flag_hdf": (F.col("temp_diff_k") < F.col("hdf_temp_diff_k"))
        & (F.col("rotational_speed_rpm") < F.col("hdf_rotational_speed_rpm")),
        "flag_pwf": (F.col("power_w") < F.col("pwf_min_power_w")) | (F.col("power_w") > F.col("pwf_max_power_w")),
        "flag_osf": F.col("wear_torque_product") > limit,
    }
    return f.select(*clean.columns, *[(on & F.coalesce(c, F.lit(False))).alias(n) for n, c in flags.items()])


def rule_flags(clean: DataFrame, pack: DataFrame) -> DataFrame:
    return with_rule_flags(clean, pack).select(*KEY, "flag_twf", "flag_hdf", "flag_pwf", "flag_osf")


def reading_deltas(clean: DataFrame) -> DataFrame:
    """Change of torque and tool wear since the machine's previous row.

    Rows are ordered within (machine, day); each day's first row takes its
    previous values from the last row of the machine's previous day, found on a
    per-day table, so a busy machine never lands in one task.
    """
    rows = clean.select(*KEY, "torque_nm", "tool_wear_min").withColumn("_day", F.date_trunc("day", "ts"))
    w = Window.partitionBy(*TM, "_day").orderBy("ts")
    rows = rows.select("*", F.lag("torque_nm").over(w).alias("_pt"), F.lag("tool_wear_min").over(w).alias("_pw"),
                       (F.row_number().over(w) == 1).alias("_first"))
    last = (rows.groupBy(*TM, "_day").agg(F.max_by(F.struct("torque_nm", "tool_wear_min"), "ts").alias("_last")))
    prev = last.select(*TM, "_day", F.lag("_last").over(Window.partitionBy(*TM).orderBy("_day")).alias("_prev"))
    j = rows.join(prev, [*TM, "_day"], "left")
    pt = F.when(F.col("_first"), F.col("_prev.torque_nm")).otherwise(F.col("_pt"))
    pw = F.when(F.col("_first"), F.col("_prev.tool_wear_min")).otherwise(F.col("_pw"))
    return j.select(*KEY, (F.col("torque_nm") - pt).alias("torque_delta"),
                    (F.col("tool_wear_min") - pw).alias("wear_delta"))


def telemetry_scores(clean: DataFrame, rules: DataFrame, pack: DataFrame, with_reasons: bool = False) -> DataFrame:
    """Per clean row: anomaly score, severity and anomalous flag (plus reasons on request)."""
    flagged = with_rule_flags(clean, pack)
    sensors = rules.where(F.col("enabled") & F.col("sensor_name").isin(*MEASURES))
    long = clean.select(*KEY, F.inline(F.array(*[
        F.struct(F.lit(m).alias("sensor_name"), F.col(m).alias("value")) for m in MEASURES])))
    long = long.join(F.broadcast(sensors), ["tenant_id", "sensor_name"])
    ranks = timestamp_ranks(clean.select(*KEY))
    stats = _trailing_stats(long.join(ranks, KEY))
    fl = _with_flags(stats).withColumn("z_flag", F.col("z_flag") & F.col("value").isNotNull()) \
        .withColumn("range_flag", F.col("range_flag") & F.col("value").isNotNull())
    key = _reason_sort_key()
    z_text = F.concat(F.col("label"), F.lit(" statistically unlike this machine's recent history"))
    r_text = F.concat(F.col("label"), F.lit(" outside its normal range ["), decimal_text(F.col("normal_min")),
                      F.lit(", "), decimal_text(F.col("normal_max")), F.lit("] "), F.col("unit"))
    item = lambda text: F.struct(key.alias("o"), F.col("sensor_name").alias("s"), text.alias("text"))
    per = fl.groupBy(*KEY).agg(
        F.count_if("z_flag").alias("_z"), F.count_if("range_flag").alias("_r"),
        F.collect_list(F.when(F.col("z_flag"), item(z_text))).alias("_zt"),
        F.collect_list(F.when(F.col("range_flag"), item(r_text))).alias("_rt"))
    j = flagged.join(per, KEY, "left")
    pack_count = sum((F.col(n).cast("int") for n, _ in PACK_REASONS), F.lit(0))
    score = (pack_count + F.coalesce(F.col("_z"), F.lit(0)) + F.coalesce(F.col("_r"), F.lit(0))).cast("int")
    out = j.select("*", score.alias("anomaly_score"))
    cols = [*KEY, "anomaly_score", severity(F.col("anomaly_score")).alias("severity"),
            (F.col("anomaly_score") > 0).alias("anomalous")]
    if with_reasons:
        pack_texts = F.array_compact(F.array(*[F.when(F.col(n), F.lit(t)) for n, t in PACK_REASONS]))
        empty = F.array().cast("array<struct<o:int,s:string,text:string>>")
        reasons = F.array_join(F.concat(pack_texts, _sorted_texts(F.coalesce(F.col("_zt"), empty)),
                                        _sorted_texts(F.coalesce(F.col("_rt"), empty))), "; ")
        cols.append(reasons.alias("triggered_reasons"))
    return out.select(*cols)


def telemetry_hourly_summary(clean: DataFrame, scores: DataFrame) -> DataFrame:
    j = clean.join(scores.select(*KEY, "anomaly_score"), KEY).withColumn("window_start", F.date_trunc("hour", "ts"))
    avg = lambda c, n: F.avg(c).alias(n)
    agg = j.groupBy(*TM, "window_start").agg(
        avg("air_temperature_k", "avg_air_temp_k"), avg("process_temperature_k", "avg_process_temp_k"),
        avg("rotational_speed_rpm", "avg_rotational_speed_rpm"), avg("torque_nm", "avg_torque_nm"),
        F.max("tool_wear_min").alias("tool_wear_min"), avg("production_rate", "avg_production_rate"),
        avg("energy_consumption_kwh", "avg_energy_consumption_kwh"), avg("defect_rate", "avg_defect_rate"),
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("anomaly_score") > 0).alias("anomalous_reading_count"),
        F.max("anomaly_score").alias("max_anomaly_score"))
    return agg.select(
        *TM, "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "avg_air_temp_k", "avg_process_temp_k", "avg_rotational_speed_rpm", "avg_torque_nm", "tool_wear_min",
        "avg_production_rate", "avg_energy_consumption_kwh", "avg_defect_rate", "reading_count",
        "anomalous_reading_count", "max_anomaly_score", health_status(F.col("max_anomaly_score")).alias("health_status"))


def telemetry_unpivot(telemetry: DataFrame) -> DataFrame:
    long = telemetry.select("tenant_id", "machine_id", "ts", F.inline(F.array(*[
        F.struct(F.lit(m).alias("sensor_name"), F.col(m).alias("value")) for m in MEASURES])))
    return long.where(F.col("value").isNotNull())


def flag_counts(clean: DataFrame, pack: DataFrame) -> DataFrame:
    f = rule_flags(clean, pack)
    return f.groupBy(*TM).agg(F.count(F.lit(1)).alias("rows"),
                              *[F.count_if(f"flag_{m}").alias(f"{m}_count") for m in ("twf", "hdf", "pwf", "osf")])


def scenario_detection_check(clean: DataFrame, scores: DataFrame) -> DataFrame:
    j = clean.select(*KEY, "injected_scenario_active").join(scores.select(*KEY, "anomaly_score"), KEY)
    outside = j.where(F.col("injected_scenario_active").isNull()).groupBy(*TM).agg(
        F.avg((F.col("anomaly_score") > 0).cast("double")).alias("outside_rate"))
    per = j.where(F.col("injected_scenario_active").isNotNull()).groupBy(
        *TM, F.col("injected_scenario_active").alias("scenario")).agg(
        F.count(F.lit(1)).alias("scenario_rows"),
        F.count_if(F.col("anomaly_score") > 0).alias("detected_rows"),
        F.min("ts").alias("first_ts"),
        F.min(F.when(F.col("anomaly_score") > 0, F.col("ts"))).alias("first_detected_ts"))
    return per.join(outside, TM, "left").select(
        *TM, "scenario", "scenario_rows", "detected_rows", "first_ts", "first_detected_ts",
        (F.col("detected_rows") > 0).alias("detected"), "outside_rate")


def ingest_quality_checks(telemetry: DataFrame, reference: DataFrame) -> DataFrame:
    """Row-count and critical-null gates as check rows, one aggregation per table."""
    t = telemetry.agg(F.count(F.lit(1)).alias("n"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in NULL_GATE_COLUMNS])
    def check(name: str, column, observed: str, threshold: int) -> Column:
        return F.struct(F.lit("telemetry").alias("table_name"), F.lit(name).alias("check"),
                        F.lit(column).cast("string").alias("column_name"),
                        F.col(observed).cast("bigint").alias("observed"),
                        F.lit(threshold).cast("bigint").alias("threshold"))

    t_rows = t.select(F.inline(F.array(check("row_count", None, "n", ROW_GATES["telemetry"]),
                                       *[check("null_count", c, c, 0) for c in NULL_GATE_COLUMNS])))
    r_rows = reference.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("failure_reference").alias("table_name"), F.lit("row_count").alias("check"),
        F.lit(None).cast("string").alias("column_name"), "observed",
        F.lit(ROW_GATES["failure_reference"]).cast("bigint").alias("threshold"))
    rows = t_rows.unionByName(r_rows)
    passed = F.when(F.col("check") == "row_count", F.col("observed") >= F.col("threshold")) \
        .otherwise(F.col("observed") == 0)
    return rows.select("table_name", "check", "column_name", F.col("observed").cast("bigint"),
                       "threshold", passed.alias("passed"))


class TelemetryRun:
    """Lazy telemetry tables of one input folder."""

    def __init__(self, t: Tables):
        self.t = t
        self.clean = telemetry_clean(t.telemetry)
        self.rules = rules_table(t.sensor_registry, t.tenant_settings)
        self.pack = pack_thresholds(t.tenant_settings, t.sensor_registry)

    def scores(self, with_reasons: bool = False) -> DataFrame:
        return telemetry_scores(self.clean, self.rules, self.pack, with_reasons)

    @property
    def summary(self) -> DataFrame:
        return telemetry_hourly_summary(self.clean, self.scores())


# --- entry points over a folder of input tables -------------------------------------------

def telemetry_clean_at(spark, root: str) -> DataFrame:
    return telemetry_clean(Tables(spark, root).telemetry)


def telemetry_drop_report_at(spark, root: str) -> DataFrame:
    return telemetry_drop_report(Tables(spark, root).telemetry)


def derived_features_at(spark, root: str) -> DataFrame:
    return derived_features(telemetry_clean(Tables(spark, root).telemetry))


def rule_flags_at(spark, root: str) -> DataFrame:
    r = TelemetryRun(Tables(spark, root))
    return rule_flags(r.clean, r.pack)


def reading_deltas_at(spark, root: str) -> DataFrame:
    return reading_deltas(telemetry_clean(Tables(spark, root).telemetry))


def telemetry_scores_at(spark, root: str) -> DataFrame:
    return TelemetryRun(Tables(spark, root)).scores()


def telemetry_hourly_summary_at(spark, root: str) -> DataFrame:
    return TelemetryRun(Tables(spark, root)).summary


def telemetry_unpivot_at(spark, root: str) -> DataFrame:
    return telemetry_unpivot(Tables(spark, root).telemetry)


def flag_counts_at(spark, root: str) -> DataFrame:
    r = TelemetryRun(Tables(spark, root))
    return flag_counts(r.clean, r.pack)


def scenario_detection_check_at(spark, root: str) -> DataFrame:
    r = TelemetryRun(Tables(spark, root))
    return scenario_detection_check(r.clean, r.scores())


def ingest_quality_checks_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest_quality_checks(t.telemetry, t.failure_reference)
