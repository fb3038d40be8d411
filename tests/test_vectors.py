"""Exact vector search against a brute-force numpy computation; upsert laws."""

import numpy as np
import pandas as pd
import pytest

from fleetspark.operators import vectors as vector_search
from fleetspark.operators.vectors import vector_topk, vector_upsert
from fleetspark.sources import Tables


def brute_force(pdf, k, floor):
    ids = pdf["vec_id"].to_numpy()
    m = np.vstack(pdf["embedding"].to_numpy()).astype(np.float64)
    norms = np.linalg.norm(m, axis=1)
    sims = (m @ m.T) / np.outer(norms, norms)
    out = set()
    for i, q in enumerate(ids):
        cand = [(-sims[i, j], ids[j]) for j in range(len(ids)) if j != i and sims[i, j] >= floor]
        for rank, (s, v) in enumerate(sorted(cand)[:k], start=1):
            out.add((int(q), rank, int(v)))
    return out


@pytest.mark.parametrize("floor", [0.75, 0.0])
def test_exact_topk_matches_brute_force(spark, small_dir, floor):
    emb = Tables(spark, small_dir).embeddings
    got = {(r.query_id, r.rank, r.vec_id) for r in vector_topk(emb, 5, floor, block_rows=64).collect()}
    assert got == brute_force(emb.toPandas(), 5, floor)


def test_upsert_replaces_and_refuses(spark):
    store = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 1), (3, [1.0, 1.0], 2)],
                                  "vec_id long, embedding array<float>, label int")
    batch = spark.createDataFrame([(1, [-1.0, 0.0], 0), (4, [0.5, 0.5], 3), (5, [1.0], 1), (6, None, 1)],
                                  "vec_id long, embedding array<float>, label int")
    merged, refused = vector_upsert(store, batch)
    got = {r.vec_id: list(r.embedding) for r in merged.collect()}
    assert got == {1: [-1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 1.0], 4: [0.5, 0.5]}
    assert sorted(r.vec_id for r in refused.collect()) == [5, 6]


@pytest.mark.parametrize("floor", [0.75, 0.3])
def test_approx_topk_recall_and_exact_scores(spark, small_dir, floor):
    from fleetspark.operators.vectors import vector_topk_approx
    emb = Tables(spark, small_dir).embeddings
    exact = {(r.query_id, r.vec_id): r.score for r in vector_topk(emb, 5, floor).collect()}
    approx = vector_topk_approx(emb, 5, floor, block_rows=64).collect()
    found = {(r.query_id, r.vec_id): r.score for r in approx}
    pdf = emb.toPandas().set_index("vec_id")
    for (q, v), s in found.items():
        a = np.asarray(pdf.loc[q, "embedding"], dtype=np.float64)
        b = np.asarray(pdf.loc[v, "embedding"], dtype=np.float64)
        assert abs(s - a @ b / (np.linalg.norm(a) * np.linalg.norm(b))) < 1e-6
        assert s >= floor
    if exact:
        recall = len(set(exact) & set(found)) / len(exact)
        assert recall >= 0.9


def test_hash_tables_leave_one_at_a_time():
    """Many tables of a batch at once would hold the batch as many times."""
    batch = pd.DataFrame({"vec_id": range(50), "embedding": list(np.eye(50)), "label": 0})
    parts = list(vector_search._signatures(4, 6, 1)([batch]))
    assert [len(p) for p in parts] == [50] * 6 and sorted(p["_table"].iloc[0] for p in parts) == list(range(6))
