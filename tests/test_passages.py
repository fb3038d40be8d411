"""Word-vector embeddings, the passage index and dense search against plain numpy."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.operators.documents import STOP_WORDS
from fleetspark.operators.embeddings import (embed_texts_at, nearest_passages, retrieval_backend_compare,
                                             retrieval_backend_compare_at, text_vectors)
from fleetspark.plans import passages as index
from fleetspark.plans.jobs import document_ingest, saved_chunks
from fleetspark.sources import Tables

VECTORS = [("wear", [3.0, 0.0]), ("pump", [0.0, 2.0]), ("Pump", [5.0, 5.0]), ("zero", [0.0, 0.0]), ("none", None),
           ("straße", [-1.0, 0.0]), ("odd", [1.0, 2.0, 3.0, 4.0])]


@pytest.fixture(scope="module")
def words(spark):
    return spark.createDataFrame(VECTORS[:6], "term string, vector array<float>")


def plain_vectors(terms):
    found = {}
    for term, vector in sorted(((r.term, r.vector) for r in terms), key=lambda r: (r[0] == r[0].lower(), r[0])):
        if vector is not None and np.any(vector):
            found[term.lower()] = np.array(vector, float) / np.linalg.norm(vector)
    return found


def plain_embedding(text, vectors):
    said = [w for w in re.findall(r"[^\W_]+", (text or "").lower()) if w not in STOP_WORDS and w in vectors]
    total = sum((vectors[w] for w in said), np.zeros(1))
    length = np.linalg.norm(total)
    return total / length if length > 0 else None


def test_text_vectors(spark, words):
    texts = [(1, "Wear of the PUMP, pump!"), (2, "Straße wear"), (3, None), (4, "zero none of it"), (5, "")]
    found = {r.id: r.embedding for r in
             text_vectors(spark.createDataFrame(texts, "id long, text string"), ["id"], "text", words).collect()}
    assert found[1] == pytest.approx([1 / 5 ** 0.5, 2 / 5 ** 0.5])
    assert {found[i] for i in (2, 3, 4, 5)} == {None}  # opposite words cancel out


def test_search_matches_numpy_over_saved_chunks(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    document_ingest(spark, t, force=True, out_root=str(tmp_path))
    chunks = saved_chunks(spark, str(tmp_path))
    stored = index.update_passages(spark, chunks, t.term_vectors, str(tmp_path / "passages"))
    vectors = plain_vectors(t.term_vectors.collect())
    rows = [(r, plain_embedding(r.index_text, vectors)) for r in chunks.collect()]
    rows = [(r, v) for r, v in rows if v is not None]
    questions = t.questions.collect()
    for chosen in ({}, {"doc_type": "sop"}, {"failure_mode": "twf"}):
        got = {}
        for r in index.dense_search(t.questions, stored, t.term_vectors, floor=0.6, **chosen).collect():
            got.setdefault(r.question_id, {})[r.rank] = r
        for q in questions:
            v = plain_embedding(q.question, vectors)
            scores = [] if v is None else sorted((float(v @ w) for r, w in rows if r.tenant_id == q.tenant_id
                                                  and chosen.get("doc_type") in (None, r.doc_type)
                                                  and (not chosen.get("failure_mode") or "TWF" in r.failure_modes)),
                                                 reverse=True)
            expected = [s for s in scores if s >= 0.6][:5]
            mine = got.get(q.question_id, {})
            assert sorted(mine) == list(range(1, len(expected) + 1))
            assert [mine[i + 1].score for i in range(len(expected))] == pytest.approx(expected)
            assert all(r.tenant_id == q.tenant_id for r in mine.values())


def test_tiles_give_the_same_ranks(spark):
    rng = np.random.default_rng(2)
    rows = [(i, f"t{i % 2}", [float(x) for x in v / np.linalg.norm(v)]) for i, v in enumerate(rng.normal(size=(60, 3)))]
    passages = spark.createDataFrame([(t, f"c{i:03}", v) for i, t, v in rows],
                                     "tenant_id string, chunk_id string, embedding array<double>")
    queries = spark.createDataFrame(rows, "query_id long, tenant_id string, embedding array<double>")
    whole, tiled = ({(r.query_id, r.rank): r.chunk_id for r in nearest_passages(queries, passages, 4, -1.0, n).collect()}
                    for n in (1000, 7))
    assert whole == tiled and len(whole) == 240
    assert all(whole[i, 1] == f"c{i:03}" for i in range(60))


@pytest.fixture
def partitions_kept_apart(spark):
    """As with large tables: rows meet by their keys alone, as small partitions aren't put together."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_queries_meet_passages_in_every_partition(spark, partitions_kept_apart):
    passages = spark.createDataFrame([(f"t{i}", f"c{j}", [1.0, 0.0]) for i in range(12) for j in range(3)],
                                     "tenant_id string, chunk_id string, embedding array<double>")
    queries = spark.createDataFrame([(3 * i + j, f"t{i}", [1.0, 0.0]) for i in range(12) for j in range(3)],
                                    "query_id long, tenant_id string, embedding array<double>")
    for rows in (1000, 1):
        found = nearest_passages(queries, passages, 2, 0.5, rows).collect()
        assert sorted((r.tenant_id, r.rank, r.chunk_id) for r in found) == sorted(
            (f"t{i}", rank, f"c{rank - 1}") for i in range(12) for _ in range(3) for rank in (1, 2))


def test_index_update_keeps_replaces_and_drops(spark, words, tmp_path):
    path = str(tmp_path / "index")

    def chunks(*rows):
        return spark.createDataFrame([(t, c, "d", "sop", ["TWF"], text) for t, c, text in rows],
                                     "tenant_id string, chunk_id string, doc_id string, doc_type string, "
                                     "failure_modes array<string>, index_text string")

    index.update_passages(spark, chunks(("a", "1", "wear"), ("a", "2", "pump"), ("007", "1", "pump")), words, path)
    other = words.withColumn("vector", F.transform("vector", lambda x: -x))  # shows which vectors are worked out anew
    index.update_passages(spark, chunks(("a", "1", "wear"), ("a", "3", "pump")), other, path)
    found = {(r.tenant_id, r.chunk_id): r.embedding for r in index.stored_passages(spark, path).collect()}
    assert found == {("a", "1"): [1.0, 0.0], ("a", "3"): [0.0, -1.0], ("007", "1"): [0.0, 1.0]}


def test_backends_are_compared_in_every_partition(spark, words, partitions_kept_apart):
    tenants = [f"t{i}" for i in range(8)]
    chunks = spark.createDataFrame([(t, f"{d}--000", d, "sop", ["TWF"], text) for t in tenants
                                    for d, text in (("A", "wear"), ("B", "pump"))],
                                   "tenant_id string, chunk_id string, doc_id string, doc_type string, "
                                   "failure_modes array<string>, index_text string")
    cases = spark.createDataFrame([(i, t, "Pump", "B", 1) for i, t in enumerate(tenants)],
                                  "case_id long, tenant_id string, query string, expected_doc_id string, within_top int")
    floors = spark.createDataFrame([(t, 0.5) for t in tenants], "tenant_id string, coverage_floor double")
    found = retrieval_backend_compare(cases, chunks, floors, words).collect()
    assert {(r.tenant_id, r.lexical_rank, r.dense_rank) for r in found} == {(t, 1, 1) for t in tenants}


def test_every_text_keeps_its_row_and_dense_search_finds_cases(spark, sf_dir):
    t = Tables(spark, sf_dir)
    embedded = embed_texts_at(spark, sf_dir)
    assert embedded.where("kind = 'question'").count() == t.questions.count()
    compared = retrieval_backend_compare_at(spark, sf_dir).collect()
    assert len(compared) == t.relevance_cases.count()
    assert any(r.dense_rank for r in compared) and any(r.lexical_rank for r in compared)
