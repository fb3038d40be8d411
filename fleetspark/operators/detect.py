"""Anomaly detection over canonical long readings, for all tenants in one plan.

Pipeline: accepted readings of rule sensors -> machine timestamp ranks ->
trailing baseline per (machine, sensor) over the N preceding machine
timestamps -> z and range flags -> per-timestamp score with the physical rule
pack -> anomaly events and the hourly machine summary.

Scale notes
* Ranks: distinct machine timestamps are numbered within (machine, hour) and
  offset by a prefix sum of earlier hours, so no task ever holds a whole
  machine's history, however hot the machine.
* Baseline: ranks are cut into blocks of N, and a task takes a run of blocks of one (machine,
  sensor) with the block before them, so no task holds a whole history.  Every tenant has its
  own N, yet all share one plan.
* Scores aggregate by (machine, hour, ts) with map-side partial aggregation; the
  hourly summary reuses that hour-keyed partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.text import decimal_text
from fleetspark.operators.machines import machine_upsert_keep_known
from fleetspark.operators.readings import readings_accept
from fleetspark.operators.settings import pack_thresholds, rules_table
from fleetspark.session import materialize
from fleetspark.sources import Tables

MIN_TASK_RANKS = 1 << 14      # fewest ranks of a (machine, sensor) that are kept together
TASK_BLOCKS = 16              # fewest blocks of N ranks, so that the extra block adds 1/16 at most
TASK_READINGS = 1 << 18       # readings whose baselines one task works out, however many there are in all
STD_GUARD = 0.01              # deviations at or below this never produce a z-score

# Reason texts of the physical rule pack, in report order.
PACK_REASONS = [
    ("flag_twf", "Tool wear in AI4I TWF failure window (200-240 min)"),
    ("flag_hdf", "Heat dissipation failure pattern: low temp differential + low rotational speed"),
    ("flag_pwf", "Power outside safe operating band (torque x rotational speed)"),
    ("flag_osf", "Overstrain: tool_wear x torque exceeds type-specific threshold"),
]

# Sensors listed first in reasons, in this order; all others follow alphabetically.
REASON_SENSOR_ORDER = ["torque_nm", "tool_wear_min", "production_rate", "defect_rate",
                       "energy_consumption_kwh"]

# Overstrain limits of wear x torque by machine type (other or unknown: the last).
OSF_LIMITS = {"L": 11000.0, "M": 12000.0}
OSF_LIMIT_OTHER = 13000.0

PACK_SENSORS = ["air_temperature_k", "process_temperature_k", "rotational_speed_rpm",
                "torque_nm", "tool_wear_min"]

TM = ["tenant_id", "machine_id"]


def severity(score: Column) -> Column:
    return (F.when(score >= 3, F.lit("HIGH")).when(score >= 1, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def health_status(max_score: Column) -> Column:
    return (F.when(max_score >= 3, F.lit("AT_RISK")).when(max_score >= 1, F.lit("WATCH"))
            .otherwise(F.lit("HEALTHY")))


def rule_readings(accepted: DataFrame, rules: DataFrame) -> DataFrame:
    """Accepted readings of rule sensors with their rule columns (rules are config-sized)."""
    return accepted.join(F.broadcast(rules), ["tenant_id", "sensor_name"], "inner")


def timestamp_ranks(rows: DataFrame) -> DataFrame:
    """(tenant_id, machine_id, ts, rank): each machine's distinct timestamps numbered 1, 2, ..."""
    keys = (rows.select(*TM, "ts").withColumn("hour", F.date_trunc("hour", "ts"))
            .dropDuplicates([*TM, "hour", "ts"]))
    keys = keys.withColumn(
        "_in_hour", F.row_number().over(Window.partitionBy(*TM, "hour").orderBy("ts")))
    per_hour = keys.groupBy(*TM, "hour").agg(F.max("_in_hour").alias("_n"))
    before = Window.partitionBy(*TM).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(*TM, "hour", F.coalesce(F.sum("_n").over(before), F.lit(0))
                              .alias("_offset"))
    return (keys.join(offsets, [*TM, "hour"])
            .select(*TM, "ts", (F.col("_offset") + F.col("_in_hour")).cast("long").alias("rank")))


def with_ranks(rows: DataFrame) -> DataFrame:
    """Readings with the ``rank`` of their timestamp, as in ``timestamp_ranks``.

    Readings are shuffled once, by (machine, hour); only counts per hour are joined to them.
    """
    rows = rows.withColumn("hour", F.date_trunc("hour", "ts"))
    per_hour = rows.select(*TM, "hour", "ts").distinct().groupBy(*TM, "hour").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*TM).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(*TM, "hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_hour = F.dense_rank().over(Window.partitionBy(*TM, "hour").orderBy("ts"))
    return (rows.withColumn("_in_hour", in_hour).join(offsets, [*TM, "hour"])
            .withColumn("rank", F.col("_offset") + F.col("_in_hour")).drop("hour", "_in_hour", "_offset"))


def _trailing_stats(ranked: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add baseline_mean / baseline_std / baseline_count over ranks r-N .. r-1 per sensor.

    Ranks are cut into blocks of N, so that each window is the end of one block and the start
    of the next.  Running moments from both ends of every block give the two parts, which are
    merged without subtracting anything: a row costs the same whatever N is, and an extreme
    reading changes only the windows that hold it.  With N = 0 (or less) the baseline is empty.
    """
    n = F.greatest(F.col("window_n").cast("long"), F.lit(1))
    per_task = F.greatest(F.lit(TASK_BLOCKS), F.ceil(F.lit(MIN_TASK_RANKS) / n))  # blocks of N
    step = F.floor((F.col("rank") - 1) / n)
    home = F.floor(step / per_task)
    last = F.pmod(step + 1, per_task) == 0
    # A task's last block also goes to the next task, whose first block it precedes.
    dealt = ranked.select("*", F.posexplode(
        F.when(last, F.array(home, home + 1)).otherwise(F.array(home))).alias("_copy", "_task"))
    # What follows from the rank is worked out after the shuffle, so that it isn't sent.
    dealt = dealt.repartition(*([tasks] if tasks else []), *TM, "sensor_name", "_task").select(
        "*", step.alias("_step"), F.pmod(F.col("rank") - 1, n).alias("_at"), last.alias("_last"))

    def part(offset: int, before: bool) -> Column:
        return F.struct((F.col("_step") + offset).alias("_block"), F.lit(before).alias("_before"))

    parts = (F.when(F.col("_copy") == 1, F.array(part(1, True))).when(F.col("_last"), F.array(part(0, False)))
             .otherwise(F.array(part(0, False), part(1, True))))
    rows = dealt.select("*", F.inline(parts))
    block = Window.partitionBy(*TM, "sensor_name", "_task", "_block")
    value = F.when(F.col("window_n") > 0, F.col("value"))

    def moments(name: str, of: Column, over) -> list[Column]:
        return [F.count(of).over(over).alias(f"_n{name}"), F.avg(of).over(over).alias(f"_mean{name}"),
                F.var_pop(of).over(over).alias(f"_var{name}")]

    ending = block.orderBy(F.col("_at").desc(), F.col("_before").desc()).rowsBetween(Window.unboundedPreceding, 0)
    starting = block.orderBy("_at", "_before").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(*ranked.columns, "_before", *moments("1", F.when(F.col("_before"), value), ending),
                       *moments("2", F.when(~F.col("_before"), value), starting)).where(~F.col("_before"))
    n1, n2, total = F.col("_n1"), F.col("_n2"), F.col("_n1") + F.col("_n2")
    mean1, mean2 = F.coalesce("_mean1", "_mean2"), F.coalesce("_mean2", "_mean1")
    squares = (F.coalesce(F.col("_var1") * n1, F.lit(0.0)) + F.coalesce(F.col("_var2") * n2, F.lit(0.0))
               + (mean2 - mean1) * (mean2 - mean1) * n1 * n2 / total)
    return rows.select(*ranked.columns,
                       F.when(total > 0, mean1 * (n1 / total) + mean2 * (n2 / total)).alias("baseline_mean"),
                       F.when(total > 1, F.sqrt(squares / (total - 1))).alias("baseline_std"),
                       total.alias("baseline_count"))


def baseline_frame(accepted: DataFrame, rules: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every rule-sensor reading with its rank, rule columns and trailing statistics, worked out in ``tasks`` tasks."""
    rows = rule_readings(accepted, rules.select("tenant_id", "sensor_name", "window_n"))
    return rule_readings(_trailing_stats(with_ranks(rows), tasks).drop("window_n"), rules)


def rolling_baseline(accepted: DataFrame, rules: DataFrame) -> DataFrame:
    """Per enabled-sensor reading: mean, sample deviation and count of its baseline."""
    b = baseline_frame(accepted, rules).where(F.col("enabled"))
    return b.select(*TM, "sensor_name", "ts", "value", "baseline_mean", "baseline_std",
                    "baseline_count")


def _with_flags(b: DataFrame) -> DataFrame:
    std, mean, v = F.col("baseline_std"), F.col("baseline_mean"), F.col("value")
    z = F.when(std.isNotNull() & (std > STD_GUARD), (v - mean) / std).otherwise(F.lit(0.0))
    lo, hi = F.col("normal_min"), F.col("normal_max")
    out_of_range = ((lo.isNotNull() & (v < lo)) | (hi.isNotNull() & (v > hi)))
    enabled = F.coalesce(F.col("enabled"), F.lit(False))
    return b.select(
        "*", z.alias("z"),
        (enabled & (F.abs(z) > F.col("z_threshold"))).alias("z_flag"),
        (enabled & F.coalesce(out_of_range, F.lit(False))).alias("range_flag"),
    )


def reading_flags(accepted: DataFrame, rules: DataFrame) -> DataFrame:
    """Per enabled-sensor reading: z-score, z flag and range flag (never null)."""
    f = _with_flags(baseline_frame(accepted, rules)).where(F.col("enabled"))
    return f.select(*TM, "sensor_name", "ts", "z", "z_flag", "range_flag")


def _reason_sort_key() -> Column:
    order = F.lit(len(REASON_SENSOR_ORDER))
    for i, s in reversed(list(enumerate(REASON_SENSOR_ORDER))):
        order = F.when(F.col("sensor_name") == s, F.lit(i)).otherwise(order)
    return order


def _sorted_texts(items: Column) -> Column:
    return F.transform(F.array_sort(items), lambda e: e["text"])


def score_frame(accepted: DataFrame, rules: DataFrame, pack: DataFrame,
                machines_current: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per machine timestamp: pack flags, score, severity and ordered reason texts."""
    f = _with_flags(baseline_frame(accepted, rules, tasks))
    key = _reason_sort_key()
    z_text = F.concat(F.col("label"), F.lit(" statistically unlike this machine's recent history"))
    r_text = F.concat(F.col("label"), F.lit(" outside its normal range ["),
                      decimal_text(F.col("normal_min")), F.lit(", "),
                      decimal_text(F.col("normal_max")), F.lit("] "), F.col("unit"))
    item = lambda text: F.struct(key.alias("o"), F.col("sensor_name").alias("s"), text.alias("text"))
    pack_values = [F.max(F.when(F.col("sensor_name") == s, F.col("value"))).alias(s)
                   for s in PACK_SENSORS]
    per_ts = (f.withColumn("hour", F.date_trunc("hour", "ts"))
              .groupBy(*TM, "hour", "ts").agg(
                  F.count_if("z_flag").alias("_z"),
                  F.count_if("range_flag").alias("_r"),
                  F.collect_list(F.when(F.col("z_flag"), item(z_text))).alias("_zt"),
                  F.collect_list(F.when(F.col("range_flag"), item(r_text))).alias("_rt"),
                  *pack_values))
    mtype = machines_current.select(*TM, F.col("type").alias("_type"))
    scored = (per_ts.join(F.broadcast(pack), "tenant_id", "left")
              .join(mtype, TM, "left"))
    wear, torque = F.col("tool_wear_min"), F.col("torque_nm")
    rpm = F.col("rotational_speed_rpm")
    power = torque * rpm * (2 * math.pi / 60)
    temp_diff = F.col("process_temperature_k") - F.col("air_temperature_k")
    osf_limit = F.lit(OSF_LIMIT_OTHER)
    for t, lim in reversed(list(OSF_LIMITS.items())):
        osf_limit = F.when(F.col("_type") == t, F.lit(lim)).otherwise(osf_limit)
    on = F.coalesce(F.col("pack_enabled"), F.lit(False))
    flags = {
        "flag_twf": wear.between(F.col("twf_wear_min_minutes"), F.col("twf_wear_max_minutes")),
        "flag_hdf": (temp_diff < F.col("hdf_temp_diff_k")) & (rpm < F.col("hdf_rotational_speed_rpm")),
        "flag_pwf": (power < F.col("pwf_min_power_w")) | (power > F.col("pwf_max_power_w")),
        "flag_osf": wear * torque > osf_limit,
    }
    scored = scored.select(
        *TM, "hour", "ts", "_z", "_r", "_zt", "_rt",
        *[(on & F.coalesce(c, F.lit(False))).alias(n) for n, c in flags.items()])
    pack_count = sum((F.col(n).cast("int") for n in flags), F.lit(0))
    score = (pack_count + F.col("_z") + F.col("_r")).cast("int")
    pack_texts = F.array_compact(F.array(*[F.when(F.col(n), F.lit(t)) for n, t in PACK_REASONS]))
    reasons = F.array_join(F.concat(pack_texts, _sorted_texts(F.col("_zt")),
                                    _sorted_texts(F.col("_rt"))), "; ")
    return scored.select(
        *TM, "hour", "ts", *flags.keys(),
        score.alias("anomaly_score"), severity(score).alias("severity"),
        reasons.alias("triggered_reasons"))


def reading_scores_from(scores: DataFrame) -> DataFrame:
    return scores.select(*TM, "ts", "flag_twf", "flag_hdf", "flag_pwf", "flag_osf",
                         "anomaly_score", "severity")


def machine_anomalies_from(scores: DataFrame) -> DataFrame:
    return (scores.where(F.col("anomaly_score") > 0)
            .select(*TM, F.col("ts").alias("detected_at"), "anomaly_score", "severity",
                    "triggered_reasons"))


def machine_hourly_summary_from(scores: DataFrame) -> DataFrame:
    agg = scores.groupBy(*TM, "hour").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("anomaly_score") > 0).alias("anomalous_reading_count"),
        F.max("anomaly_score").alias("max_anomaly_score"))
    return agg.select(
        *TM, F.col("hour").alias("window_start"),
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "reading_count", "anomalous_reading_count", "max_anomaly_score",
        health_status(F.col("max_anomaly_score")).alias("health_status"))


def sensor_hourly(accepted: DataFrame) -> DataFrame:
    """Hourly average, min, max and count per (machine, sensor) for every vocabulary."""
    return (accepted.withColumn("window_start", F.date_trunc("hour", "ts"))
            .groupBy(*TM, "sensor_name", "window_start").agg(
                F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                F.max("value").alias("max_value"), F.count(F.lit(1)).alias("reading_count")))


class Detection:
    """Detection inputs and outputs over one set of accepted readings.

    Every attribute is a DataFrame.  The first one that needs scores has the accepted readings
    written to the shared checkpoint folder, as ranks and values both read them.
    """

    def __init__(self, accepted: DataFrame, registry: DataFrame, settings: DataFrame,
                 machines: DataFrame, materialized: bool = False, written: bool = False):
        """``materialized=True`` writes the score table once to the shared checkpoint
        folder; use it when several outputs (summary, anomalies, ...) are read.
        ``written=True`` says that ``accepted`` is a written table already."""
        self.accepted = accepted
        self.materialized, self.written = materialized, written
        self.rules = rules_table(registry, settings)
        self.pack = pack_thresholds(settings, registry)
        self.machines = machine_upsert_keep_known(machines)
        self._scores = None

    def on(self, accepted: DataFrame, written: bool = False) -> "Detection":
        """The same rules, pack and machine dimension applied to other accepted readings."""
        other = object.__new__(Detection)
        other.accepted, other.materialized, other.written = accepted, self.materialized, written
        other.rules, other.pack, other.machines = self.rules, self.pack, self.machines
        other._scores = None
        return other

    def scored(self, scores: DataFrame) -> "Detection":
        """Outputs over scores that are already worked out."""
        other = self.on(self.accepted)
        other._scores = scores
        return other

    @classmethod
    def from_tables(cls, t: Tables, materialized: bool = False) -> "Detection":
        accepted = readings_accept(t.sensor_readings, t.sensor_registry)
        return cls(accepted, t.sensor_registry, t.tenant_settings, t.machines, materialized)

    @property
    def scores(self) -> DataFrame:
        """Per-timestamp scores; written once per run since summary and anomalies both read them."""
        if self._scores is None:
            accepted = self.accepted.select(*TM, "sensor_name", "ts", "value")
            accepted = accepted if self.written else materialize(accepted)
            # Adaptive execution joins partitions by their compressed size, and readings compress too well for that.
            tasks = max(accepted.sparkSession.sparkContext.defaultParallelism, -(-accepted.count() // TASK_READINGS))
            frame = score_frame(accepted, self.rules, self.pack, self.machines, tasks)
            self._scores = materialize(frame) if self.materialized else frame
        return self._scores

    @property
    def reading_scores(self) -> DataFrame:
        return reading_scores_from(self.scores)

    @property
    def anomalies(self) -> DataFrame:
        return machine_anomalies_from(self.scores)

    @property
    def summary(self) -> DataFrame:
        return machine_hourly_summary_from(self.scores)

    @property
    def sensor_hourly(self) -> DataFrame:
        return sensor_hourly(self.accepted)


# --- entry points over a folder of input tables -------------------------------------------

def rolling_baseline_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rolling_baseline(readings_accept(t.sensor_readings, t.sensor_registry),
                            rules_table(t.sensor_registry, t.tenant_settings))


def reading_flags_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reading_flags(readings_accept(t.sensor_readings, t.sensor_registry),
                         rules_table(t.sensor_registry, t.tenant_settings))


def reading_scores_at(spark, root: str) -> DataFrame:
    return Detection.from_tables(Tables(spark, root)).reading_scores


def machine_anomalies_at(spark, root: str) -> DataFrame:
    return Detection.from_tables(Tables(spark, root)).anomalies


def machine_hourly_summary_at(spark, root: str) -> DataFrame:
    return Detection.from_tables(Tables(spark, root)).summary


def sensor_hourly_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sensor_hourly(readings_accept(t.sensor_readings, t.sensor_registry))


def sensor_coverage(accepted: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (machine, rule sensor): readings, the machine's timestamps, their ratio, first and last reading.

    A sensor missing at some machine timestamps leaves those ranks empty in its
    baseline; this shows how often that happens.  Two aggregations with partial
    aggregation, joined on (tenant, machine).
    """
    rows = rule_readings(accepted, rules)
    per_machine = rows.select(*TM, "ts").distinct().groupBy(*TM).agg(F.count(F.lit(1)).alias("machine_timestamps"))
    per_sensor = rows.groupBy(*TM, "sensor_name").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    j = per_sensor.join(per_machine, TM)
    return j.select(*TM, "sensor_name", "readings", "machine_timestamps",
                    (F.col("readings") / F.col("machine_timestamps")).alias("coverage"), "first_ts", "last_ts")


def sensor_coverage_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sensor_coverage(readings_accept(t.sensor_readings, t.sensor_registry),
                           rules_table(t.sensor_registry, t.tenant_settings))
