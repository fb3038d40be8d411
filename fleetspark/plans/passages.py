"""The passage index: vectors of saved document chunks, kept per tenant and searched by cosine.

Updating it embeds only chunks whose text is new or changed, drops those that are gone, and
replaces whole tenants.  Searching filters by the stored metadata before anything is ranked.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.embeddings import DEFAULT_K, DENSE_FLOOR, nearest_passages, text_vectors
from fleetspark.plans.jobs import document_ingest, saved_chunks
from fleetspark.plans.storage import path_exists, read_stored, replace_partitions, run_dir
from fleetspark.session import materialize
from fleetspark.sources import Tables

PASSAGE_SCHEMA = ("tenant_id string, chunk_id string, doc_id string, doc_type string, failure_modes array<string>, "
                  "text_hash string, embedding array<double>")
PASSAGE = ["tenant_id", "chunk_id"]


def stored_passages(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, PASSAGE_SCHEMA, ["tenant_id"])


def update_passages(spark: SparkSession, chunks: DataFrame, term_vectors: DataFrame, path: str) -> DataFrame:
    """Bring the index at ``path`` in line with ``chunks`` for every tenant that has any; return it.

    Tenants without a chunk in ``chunks`` keep what they have.  All vectors must come from the same
    word vectors: start a new index for new ones.
    """
    wanted = chunks.select(*PASSAGE, "doc_id", "doc_type", "failure_modes", "index_text",
                           F.sha2("index_text", 256).alias("text_hash"))
    known = wanted.select(*PASSAGE, "text_hash").limit(0).withColumn("embedding", F.lit(None).cast("array<double>"))
    if path_exists(spark, path):
        known = stored_passages(spark, path).select(*PASSAGE, "text_hash", "embedding")
    kept = wanted.join(known, [*PASSAGE, "text_hash"])
    new = wanted.join(known, [*PASSAGE, "text_hash"], "left_anti")
    fresh = new.join(text_vectors(new, PASSAGE, "index_text", term_vectors), PASSAGE, "left")
    # The index is read and replaced in one go, so what goes in is written down first.
    passages = materialize(kept.unionByName(fresh).drop("index_text"))
    replace_partitions(passages, passages.select("tenant_id"), path, ["tenant_id"], ["chunk_id"])
    return stored_passages(spark, path)


def dense_search(questions: DataFrame, passages: DataFrame, term_vectors: DataFrame, k: int = DEFAULT_K,
                 floor: float = DENSE_FLOOR, doc_type: str | None = None, doc_id: str | None = None,
                 failure_mode: str | None = None) -> DataFrame:
    """For each question the ``k`` passages of its tenant that are closest in meaning and pass the filters."""
    if doc_type is not None:
        passages = passages.where(F.col("doc_type") == doc_type)
    if doc_id is not None:
        passages = passages.where(F.col("doc_id") == doc_id)
    if failure_mode is not None:
        passages = passages.where(F.array_contains("failure_modes", failure_mode.upper()))
    asked = text_vectors(questions, ["tenant_id", "question_id"], "question", term_vectors)
    found = nearest_passages(asked.withColumnRenamed("question_id", "query_id"), passages, k, floor)
    return (found.join(passages.select(*PASSAGE, "doc_id"), PASSAGE)
            .select(F.col("query_id").alias("question_id"), "tenant_id", "rank", "chunk_id", "doc_id", "score"))


# --- entry points over a folder of input tables -------------------------------------------

def dense_search_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = run_dir(spark, "dense_search")
    document_ingest(spark, t, force=True, out_root=base)
    passages = update_passages(spark, saved_chunks(spark, base), t.term_vectors, os.path.join(base, "passages"))
    return dense_search(t.questions, passages, t.term_vectors)
