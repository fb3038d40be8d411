"""Machine dimension: fold change records into one current row per machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.sources import Tables

UNASSIGNED = "UNASSIGNED"
MACHINE_TYPES = ("L", "M", "H")


def clean_line(line: Column) -> Column:
    """Production line, with null or blank meaning UNASSIGNED."""
    trimmed = F.trim(line)
    return F.when(line.isNull() | (trimmed == ""), F.lit(UNASSIGNED)).otherwise(line)


def clean_type(kind: Column) -> Column:
    """Machine type trimmed and upper-cased; null unless L, M or H."""
    up = F.upper(F.trim(kind))
    return F.when(up.isin(*MACHINE_TYPES), up)


def machine_upsert_keep_known(machines: DataFrame) -> DataFrame:
    """One current row per (tenant_id, machine_id).

    Records apply in ``updated_at`` order; a later UNASSIGNED line or missing type
    never erases a known one, so the current line is the latest known line and the
    current type the latest known type.  Name, install date and location take the
    latest non-null value.  One hash aggregate, no sort.
    """
    rec = machines.select(
        "tenant_id", "machine_id", "updated_at", "name", "install_date", "location",
        clean_line(F.col("production_line")).alias("line"),
        clean_type(F.col("type")).alias("kind"),
    )
    ts = F.col("updated_at")

    def latest(c: str, known: Column) -> Column:
        return F.max_by(F.col(c), F.when(known, ts))

    out = rec.groupBy("tenant_id", "machine_id").agg(
        latest("line", F.col("line") != UNASSIGNED).alias("production_line"),
        latest("kind", F.col("kind").isNotNull()).alias("type"),
        latest("name", F.col("name").isNotNull()).alias("name"),
        latest("install_date", F.col("install_date").isNotNull()).alias("install_date"),
        latest("location", F.col("location").isNotNull()).alias("location"),
        F.max(ts).alias("updated_at"),
    )
    return out.select(
        "tenant_id", "machine_id",
        F.coalesce("production_line", F.lit(UNASSIGNED)).alias("production_line"),
        "type", "name", "install_date", "location", "updated_at",
    )


def machine_upsert_keep_known_at(spark, root: str) -> DataFrame:
    return machine_upsert_keep_known(Tables(spark, root).machines)
