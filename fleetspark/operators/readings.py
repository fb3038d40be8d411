"""Canonical long readings from raw arrivals, with every rejected row accounted for.

Arrivals are trimmed, checked against the tenant's registry, converted to the
registry unit and de-duplicated on the reading key (first by ``received_at``,
``upload_id``, ``line`` wins).  ``readings_rejects`` lists each arrival that was not
accepted with a reason, so ``accepted + rejected + null-valued = arrivals``.

Scale: arrivals are hash-partitioned once on (tenant, machine, ts); the
de-duplication window (keyed by the full reading key) and the later join to
machine timestamp ranks both reuse that partitioning, and the key spreads a
hot machine over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.units import finite, with_converted
from fleetspark.sources import Tables

KEY = ["tenant_id", "machine_id", "sensor_name", "ts"]
MAX_MACHINE_ID = 64
WHITE_SPACE = " \t\n\r\f\x0b"

# Reject codes of arriving readings, in the order the first applicable one is chosen.
REJECT_CODES = ["missing_machine_id", "machine_id_too_long", "unknown_sensor", "non_numeric",
                "non_finite", "bad_unit", "duplicate_row", "conflicting_duplicate"]


def registry_units(registry: DataFrame) -> DataFrame:
    """(tenant_id, sensor_name, unit_to) for every registered sensor, valid or not."""
    return (registry.select("tenant_id", "sensor_name", F.col("unit").alias("unit_to"))
            .dropDuplicates(["tenant_id", "sensor_name"]))


def _trimmed(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(
        "upload_id", "line", "tenant_id",
        *(F.trim(c, F.lit(WHITE_SPACE)).alias(c) for c in ("machine_id", "sensor_name")),
        "ts", "value", F.trim("unit", F.lit(WHITE_SPACE)).alias("unit"), "received_at",
    )


def unit_convert(arrivals: DataFrame, registry: DataFrame) -> DataFrame:
    """Every arrival of a registered sensor with its value in the registry unit.

    ``converted`` is null when the value is not finite or the unit is unknown or of
    another dimension.  Repeated arrivals stay repeated.
    """
    reg = registry_units(registry)
    rows = _trimmed(arrivals).join(F.broadcast(reg), ["tenant_id", "sensor_name"], "inner")
    unit_from = F.when(F.col("unit").isNull() | (F.col("unit") == ""), F.col("unit_to")) \
        .otherwise(F.col("unit"))
    rows = with_converted(rows.withColumn("unit_from", unit_from), "value", "unit_from", "unit_to", "converted")
    return rows.select("upload_id", "line", "tenant_id", "machine_id", "sensor_name", "ts", "value",
                       "unit_from", "unit_to", "converted")


def classify_arrivals(arrivals: DataFrame, registry: DataFrame, by_key: bool = True) -> DataFrame:
    """Every non-null-valued arrival with its converted value and a provisional code.

    ``code`` is null for candidates; candidates still compete on the reading key.
    The frame is hash-partitioned on (tenant_id, machine_id, ts), unless ``by_key`` is false: then nothing is
    shuffled, for uses that only count candidates or collect a few distinct values of them.
    """
    reg = registry_units(registry)
    # Only the key is computed before the shuffle; lookups and conversions run on
    # the reduce side, spread over all tasks whatever the input file layout.
    rows = _trimmed(arrivals).where(F.col("value").isNotNull())
    if by_key:
        rows = rows.repartition("tenant_id", "machine_id", "ts")
    rows = rows.join(F.broadcast(reg), ["tenant_id", "sensor_name"], "left")
    unit_from = F.when(F.col("unit").isNull() | (F.col("unit") == ""), F.col("unit_to")) \
        .otherwise(F.col("unit"))
    rows = with_converted(rows.withColumn("_unit_from", unit_from), "value", "_unit_from", "unit_to",
                          "converted").drop("_unit_from")
    code = (F.when(F.col("machine_id") == "", F.lit("missing_machine_id"))
            .when(F.length("machine_id") > MAX_MACHINE_ID, F.lit("machine_id_too_long"))
            .when(F.col("unit_to").isNull(), F.lit("unknown_sensor"))
            .when(F.isnan("value"), F.lit("non_numeric"))
            .when(~finite(F.col("value")), F.lit("non_finite"))
            .when(F.col("converted").isNull(), F.lit("bad_unit")))
    return rows.withColumn("code", code)


def _ranked_candidates(classified: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy("received_at", "upload_id", "line")
    cand = classified.where(F.col("code").isNull())
    return (cand.withColumn("_pos", F.row_number().over(w))
            .withColumn("_winner_value", F.first("converted").over(w)))


def readings_accept(arrivals: DataFrame, registry: DataFrame) -> DataFrame:
    """One canonical reading per key: converted value plus the winner's upload and line."""
    ranked = _ranked_candidates(classify_arrivals(arrivals, registry))
    return ranked.where(F.col("_pos") == 1).select(
        *KEY, F.col("converted").alias("value"), "upload_id", "line")


def readings_accept_with_arrival(arrivals: DataFrame, registry: DataFrame) -> DataFrame:
    """Accepted readings plus the winner's ``received_at`` (for incremental runs)."""
    ranked = _ranked_candidates(classify_arrivals(arrivals, registry))
    return ranked.where(F.col("_pos") == 1).select(
        *KEY, F.col("converted").alias("value"), "upload_id", "line", "received_at")


def readings_rejects(arrivals: DataFrame, registry: DataFrame) -> DataFrame:
    """Every arrival not accepted (null values excepted), with its reason code.

    Over-long machine ids are reported once per (tenant, upload, machine) with the
    number of rows dropped.
    """
    classified = classify_arrivals(arrivals, registry)
    out_cols = ["tenant_id", "upload_id", "line", "code", "machine_id", "sensor_name",
                "raw_value", "rejected_count"]
    too_long = (_trimmed(arrivals).where(F.col("value").isNotNull() & (F.length("machine_id") > MAX_MACHINE_ID))
                .groupBy("tenant_id", "upload_id", "machine_id")
                .agg(F.count(F.lit(1)).alias("rejected_count"))
                .select("tenant_id", "upload_id", F.lit(None).cast("bigint").alias("line"),
                        F.lit("machine_id_too_long").alias("code"), "machine_id",
                        F.lit(None).cast("string").alias("sensor_name"),
                        F.lit(None).cast("double").alias("raw_value"), "rejected_count"))
    # Candidates compete among themselves; all other arrivals have their code already.
    w = Window.partitionBy(*KEY, F.col("code").isNull()).orderBy("received_at", "upload_id", "line")
    dup_code = F.when(F.col("converted") == F.col("_winner_value"), F.lit("duplicate_row")) \
        .otherwise(F.lit("conflicting_duplicate"))
    single = (classified.withColumn("_pos", F.row_number().over(w))
              .withColumn("_winner_value", F.first("converted").over(w))
              .withColumn("code", F.coalesce("code", F.when(F.col("_pos") > 1, dup_code)))
              .where(F.col("code").isNotNull() & (F.col("code") != "machine_id_too_long"))
              .select("tenant_id", "upload_id", "line", "code", "machine_id", "sensor_name",
                      F.col("value").alias("raw_value"), F.lit(1).cast("bigint").alias("rejected_count")))
    return single.unionByName(too_long).select(*out_cols)


def run_metrics(arrivals: DataFrame, registry: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per upload: rows in, loaded, rejected and skipped as empty (null value)."""
    ins = arrivals.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("value").isNull()).alias("rows_empty"))
    loaded = (readings_accept(arrivals, registry).groupBy("upload_id")
              .agg(F.count(F.lit(1)).alias("rows_loaded")))
    rejected = (readings_rejects(arrivals, registry).groupBy("upload_id")
                .agg(F.sum("rejected_count").alias("rows_rejected")))
    tenants = uploads.select("upload_id", "tenant_id").dropDuplicates(["upload_id"])
    out = (ins.join(loaded, "upload_id", "left").join(rejected, "upload_id", "left")
           .join(tenants, "upload_id", "left"))
    return out.select(
        "upload_id", "tenant_id", "rows_in",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
        "rows_empty",
    )


# --- entry points over a folder of input tables -------------------------------------------

def unit_convert_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unit_convert(t.sensor_readings, t.sensor_registry)


def readings_accept_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return readings_accept(t.sensor_readings, t.sensor_registry)


def readings_rejects_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return readings_rejects(t.sensor_readings, t.sensor_registry)


def run_metrics_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return run_metrics(t.sensor_readings, t.sensor_registry, t.uploads)
