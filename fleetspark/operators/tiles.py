"""Searches of all queries against all passages of a tenant, cut into tiles.

A tenant's queries and passages are dealt into blocks, and every pair of blocks meets in one task.
Only the best passages of each query leave it, so no pair is ever a row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

SLICE_ROWS = 256  # queries whose scores are held at once


def tiles(queries: DataFrame, key: list[str], passages: DataFrame, query_rows: int, passage_rows: int) -> PandasCogroupedOps:
    """Blocks of about ``query_rows`` queries, each with every block of about ``passage_rows`` passages of its tenant.

    ``key`` tells a tenant's queries apart; passages have a ``chunk_id``.
    """
    def blocks(rows: int) -> Column:
        return F.ceil(F.count("*") / rows).cast("int")

    grid = (queries.groupBy("tenant_id").agg(blocks(query_rows).alias("_across"))
            .join(passages.groupBy("tenant_id").agg(blocks(passage_rows).alias("_down")), "tenant_id"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def dealt(n: str, *by: str) -> Column:
        # Both sides need the same type here: rows meet by the hash of their tile, and that of 0L isn't that of 0.
        return F.pmod(F.xxhash64(*by), n).cast("int")

    q = queries.join(grid, "tenant_id").select(*queries.columns, every("_down").alias("_p"), dealt("_across", *key).alias("_q"))
    p = passages.join(grid, "tenant_id").select(*passages.columns, every("_across").alias("_q"),
                                                dealt("_down", "chunk_id").alias("_p"))
    tile = ["tenant_id", "_q", "_p"]
    return q.groupBy(*tile).cogroup(p.groupBy(*tile))


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, columns) of the ``k`` highest finite scores of each row; of equal ones the first columns count."""
    take = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - take, axis=1)[:, scores.shape[1] - take, None]
    above, level = scores > least, scores == least
    free = take - above.sum(axis=1, keepdims=True)
    return np.nonzero((above | (level & (level.cumsum(axis=1, dtype=np.int32) <= free))) & np.isfinite(scores))
