"""Uniform shuffle into shards of exact size by a hypergeometric communication matrix.

Rows are dealt in three steps.  The number of rows each input block sends to each shard
is drawn exactly (multivariate hypergeometric), so shard sizes differ by one at most.
Each block permutes its rows and cuts them by those numbers.  After the exchange each
shard permutes what it received.

Defined cases: a null text has 0 bytes; repeated rows each get their own slot; an empty
table gives an empty result.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.session import materialize

BLOCK_BITS = 20  # rows per block: a block is one task's local permutation
SLOT_GROUP_ROWS = 4096


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """One exact draw at any population size, by inverting the distribution around its mode."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    spread = int(40 * np.sqrt(draws * (good / total) * (bad / total) + 1)) + 40
    low, high = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logp = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logp - logp.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; the columns sum to near-equal shard sizes."""
    rng = np.random.default_rng(seed)
    total = sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in block_rows:
        rest, open_room, line = rows, sum(room), []
        for s in range(shards):
            open_room -= room[s]
            n = draw_hypergeometric(rng, room[s], open_room, rest)
            line.append(n)
            rest -= n
        room = [r - n for r, n in zip(room, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Each row as ``document``, with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    The rows are written once with their row number, so that a lost executor can't
    change what was dealt.  Spark's driver holds one count per block of a million rows.
    """
    spark = rows.sparkSession
    stored = materialize(rows.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("_row")))
    block = F.shiftright("_row", BLOCK_BITS)
    counts = stored.groupBy(block.alias("b")).count().orderBy("b").collect()
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    ends = [{"_block": r["b"], "_ends": np.cumsum(line).tolist()} for r, line in zip(counts, matrix)]
    plan = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(ends)), "array<struct<_block: bigint, _ends: array<bigint>>>")))
    local = Window.partitionBy("_block").orderBy(F.xxhash64("_row", F.lit(seed)), "_row")
    dealt = (stored.withColumn("_block", block)
             .withColumn("_rank", F.row_number().over(local))
             .join(plan, "_block")
             .withColumn("shard", F.size(F.filter("_ends", lambda e: e < F.col("_rank"))).cast("int"))
             .drop("_block", "_ends", "_rank"))
    groups = max(1, sum(r["count"] for r in counts) // shards // SLOT_GROUP_ROWS)
    second = F.xxhash64("_row", F.lit(seed), F.lit("slot"))
    dealt = materialize(dealt.withColumn("_group", F.pmod(second, F.lit(groups))))
    before = (Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy("shard", "_group").count()
              .select("shard", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("shard", "_group").orderBy(F.xxhash64("_row", F.lit(seed), F.lit("order")), "_row")
    return (dealt.withColumn("_at", F.row_number().over(inside))
            .join(starts, ["shard", "_group"])
            .withColumn("slot", F.col("_start") + F.col("_at") - 1)
            .drop("_row", "_group", "_at", "_start"))


def document_shards_at(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, 24).select(
        "document.*", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
