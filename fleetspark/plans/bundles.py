"""Loading saved onboarding bundles into a serving store, from the stored files alone.

``tenant_onboarding`` saves one bundle per accepted upload.  They count as loaded one after
another, in order of their upload: a later bundle's machine rows replace earlier ones, and of
readings with one key the first stays.  All of that is worked out for all bundles at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.plans.onboarding import tenant_onboarding
from fleetspark.plans.storage import (append_rows, output_dir, path_exists, read_stored, replace_partitions, run_dir,
                                      spread_by, with_month)
from fleetspark.session import materialize
from fleetspark.sources import Tables
from fleetspark.sources.tables import SCHEMAS

TM = ["tenant_id", "machine_id"]
KEY = [*TM, "sensor_name", "ts"]
BUNDLE = {
    "bundles": "upload_id bigint, tenant_id string, created_at timestamp",
    "readings": "tenant_id string, machine_id string, sensor_name string, ts timestamp, value double, "
                "upload_id bigint, line bigint",
    "machines": "upload_id bigint, tenant_id string, machine_id string, production_line string, type string",
    "registry": SCHEMAS["sensor_registry"],
}
STORE = {
    "registry": (SCHEMAS["sensor_registry"], ["tenant_id"]),
    "machines": ("tenant_id string, machine_id string, production_line string, type string, last_upload_id bigint",
                 ["tenant_id"]),
    "readings": (f"{BUNDLE['readings']}, month date", ["tenant_id", "month"]),
    "loads": ("upload_id bigint, readings_read bigint, readings_inserted bigint, tenant_id string", ["tenant_id"]),
}


def read_store(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the serving store, empty before the first load."""
    schema, partition_by = STORE[table]
    path = os.path.join(store, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_stored(spark, path, schema, partition_by)


def load_bundles(spark: SparkSession, saved: str, store: str) -> DataFrame:
    """Load every bundle saved under ``saved``; return what each brought (upload_id, readings_read, readings_inserted)."""
    def bundle(table: str) -> DataFrame:
        return spark.read.schema(BUNDLE[table]).parquet(os.path.join(saved, table))

    order = bundle("bundles").select("upload_id", F.struct("created_at", "upload_id").alias("_order"))
    registry = bundle("registry")
    replace_partitions(registry, registry, os.path.join(store, "registry"), ["tenant_id"])

    latest = F.max_by(F.struct("production_line", "type", "upload_id"), "_order")
    listed = bundle("machines").join(order, "upload_id").groupBy(*TM).agg(latest.alias("_m")).select(
        *TM, "_m.production_line", "_m.type", F.col("_m.upload_id").alias("last_upload_id"))
    known = read_store(spark, store, "machines").join(listed.select("tenant_id").distinct(), "tenant_id", "left_semi")
    machines = materialize(listed.unionByName(known.join(listed, TM, "left_anti")))
    replace_partitions(machines, machines, os.path.join(store, "machines"), ["tenant_id"], ["machine_id"])

    readings = bundle("readings")
    first = F.min_by(F.struct("value", "upload_id", "line"), "_order")
    new = (readings.join(order, "upload_id").groupBy(*KEY).agg(first.alias("_r")).select(*KEY, "_r.*"))
    new = materialize(with_month(new, "ts").join(read_store(spark, store, "readings"), [*KEY, "month"], "left_anti"))
    per_upload = F.count("*").alias("readings_inserted")
    loads = materialize(readings.groupBy("upload_id", "tenant_id").agg(F.count("*").alias("readings_read"))
                        .join(new.groupBy("upload_id").agg(per_upload), "upload_id", "left")
                        .na.fill(0, ["readings_inserted"]))
    by_month = ["tenant_id", "month"]
    append_rows(spread_by(new, by_month), os.path.join(store, "readings"), by_month)
    append_rows(loads, os.path.join(store, "loads"), ["tenant_id"])
    return loads


def stored_machines(spark: SparkSession, store: str) -> DataFrame:
    """Every machine of the store with what is known of its readings."""
    readings = read_store(spark, store, "readings").groupBy(*TM).agg(
        F.count("*").alias("readings"), F.array_sort(F.collect_set("sensor_name")).alias("sensors"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return read_store(spark, store, "machines").join(readings, TM, "left").select(
        *TM, "production_line", "type", F.coalesce("readings", F.lit(0).cast("bigint")).alias("readings"),
        F.coalesce("sensors", F.array().cast("array<string>")).alias("sensors"), "first_ts", "last_ts",
        "last_upload_id")


# --- entry points over a folder of input tables -------------------------------------------

def bundle_load_at(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "bundle_load")
    tenant_onboarding(spark, Tables(spark, root), allow_partial=True, out_root=base)
    store = os.path.join(base, "store")
    load_bundles(spark, output_dir(spark, "tenant_onboarding", base), store)
    return stored_machines(spark, store)
