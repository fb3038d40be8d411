"""Dense vectors: exact cosine top-k for every vector, and last-write-wins upsert.

Exact search compares every vector with every other, so it is tiled: vectors
are split into B blocks, each (query block, candidate block) pair is one
co-grouped task that scores its tile with numpy and emits only its top-k per
query, and a final ``row_number() <= k`` merges the tiles.  No pair is ever
emitted as a row; work per task is bounded by the block size, not the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.tiles import SLICE_ROWS, best_columns
from fleetspark.session import materialize, ship_package
from fleetspark.sources import Tables

DEFAULT_K = 5
DEFAULT_FLOOR = 0.75
BLOCK_ROWS = 4096


def _tile_topk(k: int, floor: float, same_label: bool):
    def run(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "vec_id": pd.Series([], dtype="int64"),
                              "score": pd.Series([], dtype="float64")})
        if queries.empty or cands.empty:
            return empty
        found = [empty]
        cands = cands.sort_values("vec_id").assign(_dim=lambda c: c["embedding"].map(len))
        queries = queries.assign(_dim=queries["embedding"].map(len))
        for dim, qg in queries.groupby("_dim"):
            cg = cands[cands["_dim"] == dim]
            if cg.empty:
                continue
            qm = np.vstack(qg["embedding"].to_numpy()).astype(np.float64)
            cm = np.vstack(cg["embedding"].to_numpy()).astype(np.float64)
            qn, cn = np.linalg.norm(qm, axis=1), np.linalg.norm(cm, axis=1)
            qok, cok = qn > 0, cn > 0
            qm, qg, qn = qm[qok], qg[qok], qn[qok]
            cm, cg, cn = cm[cok], cg[cok], cn[cok]
            if len(cg) == 0:
                continue
            qid, cid = qg["vec_id"].to_numpy(), cg["vec_id"].to_numpy()
            for start in range(0, len(qg), SLICE_ROWS):
                part = slice(start, start + SLICE_ROWS)
                sims = (qm[part] @ cm.T) / np.outer(qn[part], cn)
                mask = (qid[part, None] != cid[None, :]) & (sims >= floor)
                if same_label:
                    mask &= qg["label"].to_numpy()[part, None] == cg["label"].to_numpy()[None, :]
                row, column = best_columns(np.where(mask, sims, -np.inf), k)
                found.append(pd.DataFrame({"query_id": qid[part][row], "vec_id": cid[column], "score": sims[row, column]}))
        return pd.concat(found[1:] or found, ignore_index=True)
    return run


def vector_topk(vectors: DataFrame, k: int = DEFAULT_K, floor: float = DEFAULT_FLOOR,
                same_label: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact cosine top-k neighbours (excluding itself) of every vector.

    Each vector is copied once per block (B = ceil(n / block_rows)) so that every
    (query block, candidate block) tile meets in one task.
    """
    valid = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0))
    n_blocks = max(1, math.ceil(valid.count() / block_rows))
    blocks = valid.select("vec_id", "embedding", "label").withColumn(
        "_blk", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_other")
    q = blocks.select("*", others).select(F.col("_blk").alias("_qb"), F.col("_other").alias("_cb"),
                                          "vec_id", "embedding", "label")
    c = blocks.select("*", others).select(F.col("_other").alias("_qb"), F.col("_blk").alias("_cb"),
                                          "vec_id", "embedding", "label")
    ship_package(vectors.sparkSession)
    tiles = (q.groupBy("_qb", "_cb").cogroup(c.groupBy("_qb", "_cb"))
             .applyInPandas(lambda a, b: _tile_topk(k, floor, same_label)(a, b),
                            "query_id long, vec_id long, score double"))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    return (tiles.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_upsert(store: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(store after upsert, refused rows): batch rows of the store's dimension replace or add by vec_id."""
    dim = store.agg(F.max(F.size("embedding"))).first()[0]
    checked = batch.withColumn("_ok", F.coalesce(F.size("embedding") == F.lit(dim), F.lit(False)))
    accepted = checked.where("_ok").select("vec_id", "embedding", "label")
    refused = checked.where(~F.col("_ok")).select("vec_id", F.size("embedding").alias("dimension"))
    merged = accepted.unionByName(store.select("vec_id", "embedding", "label")
                                  .join(accepted.select("vec_id"), "vec_id", "left_anti"))
    return merged, refused


# --- entry points over a folder of input tables -------------------------------------------

def vector_topk_at(spark, root: str) -> DataFrame:
    return vector_topk(Tables(spark, root).embeddings)




def lsh_plan(n: int, floor: float, target_recall: float = 0.95, block_rows: int = BLOCK_ROWS) -> tuple[int, int]:
    """(bits per table, tables) for random-hyperplane LSH.

    A pair with cosine c shares one hyperplane bit with probability
    p = 1 - arccos(c) / pi.  Bits grow with the data so candidate sets shrink;
    tables are as many as needed for a pair at the floor to collide in at least
    one table with probability ``target_recall``.
    """
    p = 1.0 - math.acos(max(-1.0, min(1.0, floor))) / math.pi
    bits = int(min(12, max(2, round(math.log2(max(2.0, n / block_rows))) + 4)))
    hit = p ** bits
    tables = int(math.ceil(math.log(1 - target_recall) / math.log(1 - hit))) if hit < 1 else 1
    return bits, max(1, tables)


def _signatures(bits: int, tables: int, seed: int):
    """Add hash table and bucket; vectors of different length get different planes and never meet in a tile."""
    weights = 1 << np.arange(bits)

    def sign(batches):
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_table=pd.Series([], dtype="int32"), _bucket=pd.Series([], dtype="int64"))
                continue
            for dim, same in pdf.groupby(pdf["embedding"].map(len)):
                planes = np.random.default_rng([seed, dim]).standard_normal((tables, bits, dim))
                m = np.vstack(same["embedding"].to_numpy()).astype(np.float64)
                for t in range(tables):  # one at a time: all tables together are many times the batch
                    code = ((m @ planes[t].T) > 0).astype(np.int64) @ weights
                    yield same.assign(_table=np.int32(t), _bucket=code)
    return sign


def vector_topk_approx(vectors: DataFrame, k: int = DEFAULT_K, floor: float = DEFAULT_FLOOR,
                       same_label: bool = False, target_recall: float = 0.95,
                       block_rows: int = BLOCK_ROWS, seed: int = 7) -> DataFrame:
    """Approximate cosine top-k: exact scores among vectors sharing an LSH bucket.

    Vectors sharing a bucket in any table are compared tile by tile (buckets larger
    than ``block_rows`` are split into sub-blocks), each tile emitting only its
    top-k; pairs found in several tables are merged.  Every returned score is the
    exact cosine of a real pair.
    """
    valid = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)) \
        .select("vec_id", "embedding", "label")
    n = valid.count()
    if n == 0:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    bits, tables = lsh_plan(n, floor, target_recall, block_rows)
    schema = "vec_id long, embedding array<float>, label int, _table int, _bucket long"
    ship_package(vectors.sparkSession)
    signed = valid.mapInPandas(_signatures(bits, tables, seed), schema)
    signed = materialize(signed)
    sizes = signed.groupBy("_table", "_bucket").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_rows))).cast("int").alias("_subs"))
    signed = (signed.alias("v").join(sizes.alias("z"), ["_table", "_bucket"])
              .withColumn("_sub", F.pmod(F.xxhash64("vec_id"), F.col("_subs")).cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("_subs") - 1)).alias("_other")
    same = [F.col(x).alias(x) for x in ("_table", "_bucket", "vec_id", "embedding", "label")]
    q = signed.select("*", others).select(F.col("_sub").alias("_qs"), F.col("_other").alias("_cs"), *same)
    c = signed.select("*", others).select(F.col("_other").alias("_qs"), F.col("_sub").alias("_cs"), *same)
    key = ["_table", "_bucket", "_qs", "_cs"]
    tiles = (q.groupBy(*key).cogroup(c.groupBy(*key))
             .applyInPandas(lambda a, b: _tile_topk(k, floor, same_label)(a, b),
                            "query_id long, vec_id long, score double"))
    pairs = tiles.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_topk_approx_at(spark, root: str) -> DataFrame:
    return vector_topk_approx(Tables(spark, root).embeddings)
