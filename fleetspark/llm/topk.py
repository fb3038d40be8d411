"""Exact top-k by inner product: columnar branch and bound.

Vectors are packed into blocks that hold one row per dimension.  For some queries at a time,
scores are summed over a few dimensions at a time.  The lengths of what is left of both vectors
bound the rest of the sum, and candidates that can't reach any query's k-th best score are dropped.

Defined cases: null vectors and those with null or non-finite components take no part;
equal scores go to the smaller id; vectors of other lengths count as filled up with
zeros; with fewer than k candidates all are returned; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.session import materialize, ship_package

STEP = 16  # dimensions summed between two rounds of dropping candidates
BLOCK_ROWS = 16384
QUERIES = 64  # scored together
_BLOCK = "ids binary, data binary, dims int"


def _packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of vectors in vertical layout: all values of a dimension lie together."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def block() -> pd.DataFrame:
            table = pd.concat(held)
            held.clear()
            dims = max(map(len, table["v"]), default=0)
            data = np.zeros((dims, len(table)), dtype=np.int64)
            for i, v in enumerate(table["v"]):
                data[:len(v), i] = v
            return pd.DataFrame({"ids": [table["id"].to_numpy(np.int64).tobytes()],
                                 "data": [data.tobytes()], "dims": [dims]})

        for batch in batches:
            for start in range(0, len(batch), block_rows):
                held.append(batch.iloc[start:start + block_rows])
                if sum(map(len, held)) >= block_rows:
                    yield block()
        if held:
            yield block()

    return rows.mapInPandas(run, _BLOCK)


def _unpack(ids: bytes, data: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(ids, dtype=np.int64)
    return keys, np.frombuffer(data, dtype=np.int64).reshape(dims, len(keys))


def _tail_norms(data: np.ndarray) -> np.ndarray:
    """Per step and vector, the length of the part from that step on."""
    squares = np.add.reduceat(data.astype(np.float64) ** 2, np.arange(0, len(data), STEP), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def search_block(q_ids: np.ndarray, queries: np.ndarray, q_tail: np.ndarray, ids: np.ndarray, data: np.ndarray,
                 tail: np.ndarray, k: int) -> pd.DataFrame:
    """The block's ``k`` best candidates for each of some queries, a query itself left out.

    Doubles hold whole numbers up to 2**53 exactly; where a score may pass that, Python's own integers are used.
    """
    exact = float(q_tail[0].max()) * float(tail[0].max()) < 2 ** 52
    queries, data = (x.astype(np.float64 if exact else object) for x in (queries, data))
    own = ids == q_ids[:, None]
    alive = np.arange(len(ids))
    partial = np.zeros((len(q_ids), len(ids)), dtype=data.dtype)
    for step, start in enumerate(range(0, len(queries), STEP)):
        partial = partial + queries[start:start + STEP].T @ data[start:start + STEP]
        if len(alive) > k + 1 and step + 1 < len(tail):
            rest = q_tail[step + 1][:, None] * (tail[step + 1][alive] * (1 + 1e-9)) + 1
            sure = np.where(own, -np.inf, partial - rest)
            floor = np.partition(sure, -k, axis=1)[:, -k:][:, :1]
            keep = (partial + rest >= floor).any(axis=0)
            if keep.mean() < 0.7:  # moving the rest together pays
                alive, partial, data, own = alive[keep], partial[:, keep], data[:, keep], own[:, keep]
    if len(alive) > k + 1:
        floor = np.partition(np.where(own, -np.inf, partial), -k, axis=1)[:, -k:][:, :1]
        row, column = np.nonzero((partial >= floor) & ~own)
    else:
        row, column = np.nonzero(~own)
    found = pd.DataFrame({"query_id": q_ids[row], "vec_id": ids[alive[column]],
                          "score": partial[row, column].astype(np.int64)})
    order = np.lexsort((found["vec_id"], -found["score"], row))
    first = np.searchsorted(row[order], row[order])
    return found.iloc[order[np.arange(len(order)) - first < k]]


def exact_topk(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best rows for each query among ``vectors`` (columns ``id``, ``v``: whole numbers).

    Blocks of queries meet blocks of candidates, so a task holds one of each.
    """
    ship_package(vectors.sparkSession)
    candidates = materialize(_packed(vectors, BLOCK_ROWS))
    queries = materialize(_packed(vectors.where(is_query), BLOCK_ROWS // 16))
    pairs = candidates.crossJoin(queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, data = _unpack(row.ids, row.data, row.dims)
                q_ids, q_data = _unpack(row.q_ids, row.q_data, row.q_dims)
                dims = min(len(data), len(q_data))
                data, q_data = data[:dims], q_data[:dims]
                if not dims:
                    data, q_data = np.zeros((1, len(ids)), np.int64), np.zeros((1, len(q_ids)), np.int64)
                tail, q_tail = _tail_norms(data), _tail_norms(q_data)
                for at in range(0, len(q_ids), QUERIES):
                    some = slice(at, at + QUERIES)
                    yield search_block(q_ids[some], q_data[:, some], q_tail[:, some], ids, data, tail, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(run, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_at(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    rows = spark.read.parquet(os.path.join(root, "embeddings.parquet"))
    usable = rows.where("vec_id is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = usable.select(F.col("vec_id").alias("id"),
                          F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("v"))
    return exact_topk(whole, F.col("id") % 20 == 0)
