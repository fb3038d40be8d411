"""Risk, change and cause evidence for every machine in one plan.

Each machine's evidence (latest health, last 24 windows, recent anomalies,
failure modes, documents, maintenance) is a set of joins keyed by
(tenant_id, machine_id); the per-machine Python loop of an interactive
assistant becomes one batch table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.detect import Detection, severity
from fleetspark.operators.fleet import fleet_trend, machine_health, trend_floor
from fleetspark.operators.maintenance import failure_mode_rates, maintenance_clean, reference_clean
from fleetspark.operators.settings import tenant_calibration
from fleetspark.sources import Tables

TM = ["tenant_id", "machine_id"]

# Phrases in reason texts that implicate a failure mode (matched lower-cased).
MODE_PHRASES = [
    ("TWF", "ai4i twf failure window"),
    ("HDF", "heat dissipation failure pattern"),
    ("PWF", "power outside safe operating band"),
    ("OSF", "overstrain"),
    ("RNF", "statistically unlike this machine's recent history"),
]

RISK_ORDER = {"HIGH": 0, "UNKNOWN": 1, "MEDIUM": 2, "LOW": 3}
RECOMMENDATIONS = {"HIGH": "inspect_now", "MEDIUM": "schedule_inspection", "LOW": "no_priority",
                   "UNKNOWN": "insufficient_evidence"}


def failure_modes_of(text: Column) -> Column:
    """Sorted distinct failure modes named or implied by a reasons text."""
    words = F.transform(F.regexp_extract_all(text, F.lit(r"(?i)\b(TWF|HDF|PWF|OSF|RNF)\b"), F.lit(1)),
                        lambda w: F.upper(w))
    low = F.lower(text)
    phrases = F.array_compact(F.array(*[F.when(low.contains(p), F.lit(m)) for m, p in MODE_PHRASES]))
    return F.array_sort(F.array_distinct(F.concat(words, phrases)))


def anomaly_failure_modes(anomalies: DataFrame) -> DataFrame:
    return anomalies.select(*TM, "detected_at",
                            failure_modes_of(F.col("triggered_reasons")).alias("modes"))


def risk_level(medium_event: Column) -> Column:
    """HIGH, MEDIUM or LOW from ``status``, ``rate`` (null: too few windows), ``recent_high`` and a tenant's limits."""
    alarming = F.coalesce(F.col("status") == "AT_RISK", F.lit(False)) | F.col("recent_high")
    watched = F.coalesce(F.col("status") == "WATCH", F.lit(False)) | medium_event
    return (F.when(alarming | (F.col("rate") >= F.col("sustained_high_rate")), F.lit("HIGH"))
            .when(F.when(F.col("rate").isNull(), watched).otherwise(F.col("rate") >= F.col("sustained_medium_rate")),
                  F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def fleet_risk(machines_current: DataFrame, summary: DataFrame, anomalies: DataFrame,
               calibration: DataFrame, windows: int = 24) -> DataFrame:
    machines = machines_current.select(*TM).unionByName(summary.select(*TM)).distinct()
    health = machine_health(summary).select(*TM, F.col("health_status").alias("status"),
                                            F.col("max_anomaly_score").alias("latest_score"))
    trend = fleet_trend(summary, windows).groupBy(*TM).agg(
        F.count(F.lit(1)).alias("trend_rows"), F.sum("reading_count").alias("trend_readings"),
        F.sum("anomalous_reading_count").alias("trend_anomalous"),
        F.min("window_start").alias("floor"))
    events = (anomalies.join(trend.select(*TM, "floor"), TM, "left")
              .where(F.col("floor").isNull() | (F.col("detected_at") >= F.col("floor")))
              .groupBy(*TM).agg(F.count_if(F.col("severity") == "HIGH").alias("_high"),
                                F.count_if(F.col("severity") == "MEDIUM").alias("_medium")))
    has_anoms = anomalies.select(*TM).distinct().withColumn("_has_anomalies", F.lit(True))
    cal = calibration.select("tenant_id", "min_trend_windows", "sustained_medium_rate",
                             "sustained_high_rate")
    j = (machines.join(health, TM, "left").join(trend, TM, "left").join(events, TM, "left")
         .join(has_anoms, TM, "left").join(F.broadcast(cal), "tenant_id", "left"))
    rate = F.when((F.col("trend_rows") >= F.col("min_trend_windows")) & (F.col("trend_readings") > 0),
                  F.col("trend_anomalous") / F.col("trend_readings"))
    j = j.withColumn("rate", rate).withColumn("recent_high", F.coalesce(F.col("_high") > 0, F.lit(False)))
    no_evidence = F.col("status").isNull() & F.col("_has_anomalies").isNull()
    risk = F.when(no_evidence, F.lit("UNKNOWN")).otherwise(risk_level(F.coalesce(F.col("_medium") > 0, F.lit(False))))
    j = j.withColumn("risk_level", risk)
    order = F.lit(None).cast("int")
    for k, v in RISK_ORDER.items():
        order = F.when(F.col("risk_level") == k, F.lit(v)).otherwise(order)
    w = Window.partitionBy("tenant_id").orderBy(
        order, F.col("latest_score").desc_nulls_last(), F.col("trend_anomalous").desc_nulls_last(),
        F.col("machine_id"))
    return j.select(*TM, "risk_level", F.col("rate").alias("anomalous_rate"),
                    F.col("status").alias("health_status"), "recent_high",
                    F.row_number().over(w).alias("fleet_rank"),
                    (F.col("risk_level") != "LOW").alias("flagged"))


def risk_replay(summary: DataFrame, calibration: DataFrame, maintenance: DataFrame, repair_days: int = 7,
                windows: int = 24) -> DataFrame:
    """Each machine's risk at the end of every day with a summary window, and whether a repair followed.

    All days come from one pass: a day is judged from the ``windows`` hourly windows up to its last
    one.  Every anomaly lies in one of them, so the highest score of an hour tells its worst event.
    """
    line = Window.partitionBy(*TM).orderBy("window_start")
    trend = line.rowsBetween(1 - windows, 0)
    day = F.to_date("window_start")
    ends = summary.select(
        *TM, day.alias("day"), F.lead(day).over(line).alias("_next"), F.col("health_status").alias("status"),
        F.count("*").over(trend).alias("trend_rows"), F.sum("reading_count").over(trend).alias("trend_readings"),
        F.sum("anomalous_reading_count").over(trend).alias("trend_anomalous"),
        F.max("max_anomaly_score").over(trend).alias("_worst")).where("_next is null or _next > day")
    limits = calibration.select("tenant_id", "min_trend_windows", "sustained_medium_rate", "sustained_high_rate")
    judged = ends.join(F.broadcast(limits), "tenant_id", "left")
    rate = F.when((F.col("trend_rows") >= F.col("min_trend_windows")) & (F.col("trend_readings") > 0),
                  F.col("trend_anomalous") / F.col("trend_readings"))
    judged = (judged.withColumn("rate", rate)
              .withColumn("recent_high", F.coalesce(severity(F.col("_worst")) == "HIGH", F.lit(False))))
    before = F.sequence(F.date_sub("event_date", repair_days), F.date_sub("event_date", 1))
    repaired = (maintenance.where("event_type = 'corrective'").select(*TM, F.explode(before).alias("day")).distinct()
                .withColumn("repaired", F.lit(True)))
    return judged.join(repaired, [*TM, "day"], "left").select(
        *TM, "day", risk_level(F.coalesce(severity(F.col("_worst")) == "MEDIUM", F.lit(False))).alias("risk_level"),
        F.col("rate").alias("anomalous_rate"), "recent_high", F.coalesce("repaired", F.lit(False)).alias("repaired"))


def repair_shares(replay: DataFrame) -> DataFrame:
    """Per tenant and risk level: machine days, and the share of them that a repair followed."""
    return replay.groupBy("tenant_id", "risk_level").agg(
        F.count("*").alias("machine_days"), F.avg(F.col("repaired").cast("double")).alias("repaired_share"))


def recent_vs_baseline(summary: DataFrame, sensor_hourly: DataFrame, recent: int = 24,
                       history: int = 168, min_windows: int = 48) -> DataFrame:
    defect = (sensor_hourly.where(F.col("sensor_name") == "defect_rate")
              .select(*TM, "window_start", F.col("avg_value").alias("d")))
    w = Window.partitionBy(*TM).orderBy(F.col("window_start").desc())
    ranked = (summary.select(*TM, "window_start", "reading_count", "anomalous_reading_count")
              .withColumn("_rank", F.row_number().over(w))
              .withColumn("_windows", F.count(F.lit(1)).over(Window.partitionBy(*TM)))
              .where((F.col("_windows") >= min_windows) & (F.col("_rank") <= recent + history))
              .join(defect, [*TM, "window_start"], "left"))
    is_recent = F.col("_rank") <= recent

    def seg(cond: Column, name: str) -> list[Column]:
        rc = F.when(cond, F.col("reading_count"))
        an = F.when(cond, F.col("anomalous_reading_count"))
        wd = F.when(cond & F.col("d").isNotNull(), F.col("d") * F.col("reading_count"))
        wr = F.when(cond & F.col("d").isNotNull(), F.col("reading_count"))
        return [F.sum(rc).alias(f"{name}_readings"), F.sum(an).alias(f"{name}_anom"),
                F.sum(wd).alias(f"{name}_dw"), F.sum(wr).alias(f"{name}_dr"),
                F.count(rc).alias(f"{name}_windows")]

    agg = ranked.groupBy(*TM).agg(*seg(is_recent, "r"), *seg(~is_recent, "b"))
    rate = lambda n: F.try_divide(F.col(f"{n}_anom").cast("double"), F.col(f"{n}_readings"))
    drate = lambda n: F.try_divide(F.col(f"{n}_dw"), F.col(f"{n}_dr"))
    agg = agg.select(*TM, rate("r").alias("recent_anomalous_rate"),
                     rate("b").alias("baseline_anomalous_rate"),
                     drate("r").alias("recent_defect_rate"), drate("b").alias("baseline_defect_rate"),
                     F.col("b_windows").alias("_bw"))
    new, old = F.col("recent_anomalous_rate"), F.col("baseline_anomalous_rate")
    mult = F.when(new.isNotNull() & old.isNotNull() & (old > 0), F.round(new / old, 1))
    note = (F.when(mult.isNull(), F.lit(None).cast("string")).when(mult >= 1.5, F.lit("spike"))
            .when(mult <= 0.67, F.lit("drop")).otherwise(F.lit("within noise")))
    return agg.select(*TM, "recent_anomalous_rate", "baseline_anomalous_rate", "recent_defect_rate",
                      "baseline_defect_rate", mult.alias("multiplier"), note.alias("note"),
                      F.round(F.col("_bw") / 24.0, 1).alias("baseline_days"))


def trend_delta(summary: DataFrame, sensor_hourly: DataFrame, windows: int = 24) -> DataFrame:
    trend = fleet_trend(summary, windows)
    ends = trend.groupBy(*TM).agg(
        F.count(F.lit(1)).alias("_n"), F.max("window_start").alias("newest"),
        F.min("window_start").alias("oldest")).where(F.col("_n") >= 2)
    metrics = (sensor_hourly.where(F.col("sensor_name").isin("defect_rate", "production_rate"))
               .select(*TM, F.col("sensor_name").alias("metric"), "window_start", "avg_value"))
    new = metrics.withColumnRenamed("window_start", "newest").withColumnRenamed("avg_value", "new_value")
    old = metrics.withColumnRenamed("window_start", "oldest").withColumnRenamed("avg_value", "old_value")
    j = (ends.join(new, [*TM, "newest"]).join(old, [*TM, "oldest", "metric"])
         .where(F.col("new_value").isNotNull() & F.col("old_value").isNotNull()))
    delta = F.col("new_value") - F.col("old_value")
    return (j.where(F.abs(delta) >= 1e-9)
            .select(*TM, "metric", "old_value", "new_value", delta.alias("delta"),
                    F.when(delta > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction")))


def cause_candidates(summary: DataFrame, anomalies: DataFrame, valid_docs: DataFrame,
                     mode_rates: DataFrame, windows: int = 24) -> DataFrame:
    floors = trend_floor(summary, windows)
    recent = (anomalies.join(floors, TM, "inner").where(F.col("detected_at") >= F.col("trend_floor"))
              .select(*TM, "detected_at",
                      F.posexplode(F.split("triggered_reasons", "; ")).alias("pos", "reason")))
    first = recent.groupBy(*TM, "reason").agg(
        F.min(F.struct((-F.unix_micros("detected_at")).alias("t"), F.col("pos").alias("p"))).alias("_first"))
    w = Window.partitionBy(*TM).orderBy("_first")
    reasons = first.select(*TM, "reason", F.row_number().over(w).alias("reason_rank"),
                           failure_modes_of(F.col("reason")).alias("modes"))
    doc_modes = (valid_docs.select("tenant_id", "doc_id", F.explode("failure_modes").alias("mode"))
                 .distinct())
    rm = reasons.select(*TM, "reason", F.explode("modes").alias("mode"))
    docs = (rm.join(doc_modes, ["tenant_id", "mode"]).groupBy(*TM, "reason")
            .agg(F.array_sort(F.collect_set("doc_id")).alias("doc_ids")))
    rates = mode_rates.select("mode", "share_of_real_failures")
    base = (rm.join(F.broadcast(rates), "mode").groupBy(*TM, "reason")
            .agg(F.map_from_entries(F.collect_list(F.struct("mode", "share_of_real_failures")))
                 .alias("base_rates")))
    out = reasons.join(docs, [*TM, "reason"], "left").join(base, [*TM, "reason"], "left")
    doc_ids = F.coalesce(F.col("doc_ids"), F.array().cast("array<string>"))
    return out.select(*TM, "reason", "reason_rank", "modes", doc_ids.alias("doc_ids"),
                      (F.size(doc_ids) > 0).alias("confirmed"),
                      F.coalesce(F.col("base_rates"), F.create_map().cast("map<string,double>"))
                      .alias("base_rates"))


def machine_evidence(risk: DataFrame, summary: DataFrame, causes: DataFrame,
                     maintenance: DataFrame) -> DataFrame:
    health = machine_health(summary).select(*TM, F.col("window_start").alias("latest_window_start"),
                                            "health_status")
    cited = (causes.select(*TM, "reason_rank", F.explode("doc_ids").alias("doc_id"))
             .groupBy(*TM, "doc_id").agg(F.min("reason_rank").alias("r"))
             .groupBy(*TM).agg(F.array_sort(F.collect_list(F.struct("r", "doc_id"))).alias("_c")))
    w = Window.partitionBy(*TM).orderBy(F.col("event_date").desc(), F.col("record_id").desc())
    maint = (maintenance.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 3)
             .groupBy(*TM).agg(F.array_sort(F.collect_list(F.struct(
                 F.col("_n"), F.struct("event_date", "event_type", "resolved").alias("m")))).alias("_m")))
    rec = F.lit(None).cast("string")
    for k, v in RECOMMENDATIONS.items():
        rec = F.when(F.col("risk_level") == k, F.lit(v)).otherwise(rec)
    j = (risk.select(*TM, "risk_level").join(health, TM, "left").join(cited, TM, "left")
         .join(maint, TM, "left"))
    return j.select(
        *TM, "risk_level", "latest_window_start",
        F.col("health_status"),
        F.coalesce(F.transform("_c", lambda e: e["doc_id"]), F.array().cast("array<string>")).alias("citations"),
        F.coalesce(F.transform("_m", lambda e: e["m"]),
                   F.array().cast("array<struct<event_date:date,event_type:string,resolved:boolean>>"))
        .alias("maintenance"),
        rec.alias("recommendation"))


class Evidence:
    """All evidence tables of one input folder, as lazy DataFrames."""

    def __init__(self, t: Tables):
        from fleetspark.operators.documents import valid_documents
        self.t = t
        self.detection = Detection.from_tables(t, materialized=True)
        self.calibration = tenant_calibration(t.tenant_settings, t.sensor_registry)
        self.valid_docs = valid_documents(t.maint_docs)
        self.rates = failure_mode_rates(reference_clean(t.failure_reference))

    @property
    def risk(self) -> DataFrame:
        d = self.detection
        return fleet_risk(d.machines, d.summary, d.anomalies, self.calibration)

    @property
    def causes(self) -> DataFrame:
        d = self.detection
        return cause_candidates(d.summary, d.anomalies, self.valid_docs, self.rates)

    @property
    def evidence(self) -> DataFrame:
        return machine_evidence(self.risk, self.detection.summary, self.causes,
                                maintenance_clean(self.t.maintenance_log))


# --- entry points over a folder of input tables -------------------------------------------

def fleet_risk_at(spark, root: str) -> DataFrame:
    return Evidence(Tables(spark, root)).risk


def recent_vs_baseline_at(spark, root: str) -> DataFrame:
    d = Detection.from_tables(Tables(spark, root))
    return recent_vs_baseline(d.summary, d.sensor_hourly)


def trend_delta_at(spark, root: str) -> DataFrame:
    d = Detection.from_tables(Tables(spark, root))
    return trend_delta(d.summary, d.sensor_hourly)


def anomaly_failure_modes_at(spark, root: str) -> DataFrame:
    return anomaly_failure_modes(Detection.from_tables(Tables(spark, root)).anomalies)


def cause_candidates_at(spark, root: str) -> DataFrame:
    return Evidence(Tables(spark, root)).causes


def machine_evidence_at(spark, root: str) -> DataFrame:
    return Evidence(Tables(spark, root)).evidence


def fleet_investigation(ev: "Evidence", targets: DataFrame) -> DataFrame:
    """One row per machine: risk, change, causes, citations, recommendation and question count."""
    d = ev.detection
    risk = ev.risk
    change = recent_vs_baseline(d.summary, d.sensor_hourly).select(*TM, "multiplier", "note")
    causes = ev.causes.groupBy(*TM).agg(
        F.count(F.lit(1)).alias("cause_count"),
        F.array_sort(F.collect_list(F.struct("reason_rank", "reason"))).alias("_c"))
    evidence = ev.evidence.select(*TM, "citations", "recommendation")
    asked = (targets.where(F.col("verdict") == "machine")
             .groupBy("tenant_id", F.col("target").alias("machine_id")).agg(F.count(F.lit(1)).alias("question_count")))
    j = (risk.join(change, TM, "left").join(causes, TM, "left").join(evidence, TM, "left")
         .join(asked, TM, "left"))
    return j.select(*TM, "risk_level", "fleet_rank", "anomalous_rate", "multiplier", "note",
                    F.coalesce("cause_count", F.lit(0)).cast("bigint").alias("cause_count"),
                    F.coalesce(F.transform("_c", lambda e: e["reason"]), F.array().cast("array<string>")).alias("causes"),
                    "citations", "recommendation",
                    F.coalesce("question_count", F.lit(0)).cast("bigint").alias("question_count"))


def fleet_investigation_at(spark, root: str) -> DataFrame:
    from fleetspark.operators.questions import question_targets
    from fleetspark.plans.storage import output_dir, read_back, write_table
    t = Tables(spark, root)
    ev = Evidence(t)
    targets = question_targets(t.questions, t.tenant_settings, ev.detection.machines)
    table = fleet_investigation(ev, targets)
    path = write_table(table, output_dir(spark, "fleet_investigation"), ["tenant_id"], ["machine_id"])
    return read_back(path, table, ["tenant_id"])
