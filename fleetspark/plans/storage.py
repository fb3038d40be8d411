"""Writing tables: whole-table overwrite, touched-partition overwrite, one-tenant replace.

Writes go through Spark's own overwrite semantics; the library never deletes
paths itself.  Job outputs live under the shared folder the cluster names in
``spark.checkpoint.dir`` unless the caller passes another root.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.session import scratch_root


def output_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    return os.path.join(root or os.path.join(scratch_root(spark), "tables"), name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a store holds this path, asked through Spark's own file systems."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job that keeps its own store."""
    return os.path.join(scratch_root(spark), "runs", name, uuid.uuid4().hex)


def with_month(df: DataFrame, ts_col: str) -> DataFrame:
    """Add ``month`` = first day of the row's UTC month (the time partition column)."""
    return df.withColumn("month", F.trunc(F.col(ts_col).cast("date"), "month"))


def spread_by(df: DataFrame, columns: list[str]) -> DataFrame:
    """Bring rows of one partition together; adaptive execution splits large ones over several tasks."""
    return df.hint("rebalance", *columns)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, fmt: str = "parquet") -> str:
    """Overwrite a whole table (rerun replaces, never appends)."""
    if partition_by:
        df = spread_by(df, partition_by)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         sort_within: list[str] | None = None, fmt: str = "parquet") -> str:
    """Replace only the partitions present in ``df``; others stay untouched."""
    out = spread_by(df, partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))
    return path


def append_rows(df: DataFrame, path: str, partition_by: list[str]) -> str:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return path


def replace_partitions(fresh: DataFrame, affected: DataFrame, path: str, partition_by: list[str],
                       sort_within: list[str] | None = None, fmt: str = "parquet") -> str:
    """Replace every partition listed in ``affected`` by its rows in ``fresh``, in one job.

    Spark stages the new files and swaps whole partitions in when all are written, so a
    failed job leaves the old ones.  A partition without fresh rows keeps one row with
    nothing but its partition values, which ``read_stored`` leaves out.
    """
    empty = affected.select(*partition_by).distinct().join(fresh.select(*partition_by).distinct(), partition_by,
                                                           "left_anti")
    return overwrite_partitions(fresh.unionByName(empty, allowMissingColumns=True), path, partition_by, sort_within, fmt)


def read_stored(spark: SparkSession, path: str, schema: StructType | str, partition_by: list[str],
                fmt: str = "parquet") -> DataFrame:
    """A stored table with its declared types, without the rows that stand for empty partitions."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    data = [F.col(f.name).isNotNull() for f in schema.fields if f.name not in partition_by]
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).format(fmt).load(path).where(reduce(or_, data)).select(*names)


def read_back(path: str, written: DataFrame, partition_by: list[str]) -> DataFrame:
    """A table as it was written: a tenant named 007 stays text."""
    return read_stored(written.sparkSession, path, written.schema, partition_by)


def replace_tenant(spark: SparkSession, fresh: DataFrame, path: str, tenant: str,
                   partition_by: list[str]) -> str:
    """Replace every partition of one tenant (see ``replace_values``)."""
    return replace_values(spark, fresh, path, "tenant_id", tenant, partition_by)


def replace_values(spark: SparkSession, fresh: DataFrame, path: str, column: str, value,
                   partition_by: list[str] | None = None) -> str:
    """Static overwrite of ``column = value``: its partitions are replaced by ``fresh``.

    Partitions of that value the fresh rows no longer cover are emptied by
    Spark's static partition overwrite; other values' partitions are not touched.
    """
    partition_by = partition_by or [column]
    name = f"fleetspark_replace_{uuid.uuid4().hex[:12]}"
    cols = [c for c in fresh.columns if c not in partition_by]
    types = dict(fresh.dtypes)
    ddl = ", ".join(f"`{c}` {types[c]}" for c in cols + partition_by)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) "
              f"LOCATION '{path}'")
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
        view = f"{name}_src"
        fresh.where(F.col(column) == F.lit(value)).createOrReplaceTempView(view)
        rest = [p for p in partition_by if p != column]
        literal = f"'{value}'" if isinstance(value, str) else str(value)
        spec = ", ".join([f"{column} = {literal}"] + rest)
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        try:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) "
                      f"SELECT {', '.join(f'`{c}`' for c in cols + rest)} FROM {view}")
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return path
