"""Text embeddings and dense retrieval over document chunks.

``text_vectors`` embeds texts with a table of word vectors, by joins and sums alone.
``embed_texts`` runs any other model, given as ``embed_fn(list[str]) -> list[vector]``, over
Arrow batches and refuses a batch whose vector count differs from its text count;
``hashing_embedder`` is such a model for when no word vectors are at hand.
``nearest_passages`` ranks a tenant's chunks by cosine for each of its queries.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.documents import STOP_WORDS, Corpus
from fleetspark.operators.retrieval import LexicalIndex
from fleetspark.operators.settings import tenant_calibration
from fleetspark.operators.tiles import SLICE_ROWS, best_columns, tiles
from fleetspark.session import ship_package
from fleetspark.sources import Tables

EmbedFn = Callable[[Sequence[str]], Sequence[Sequence[float]]]
DEFAULT_DIM = 64
DENSE_FLOOR = 0.75
DEFAULT_K = 5
BLOCK_ROWS = 4096  # queries or passages in one tile
_TOKEN = re.compile(r"[a-z0-9]+")
_STOP = set(STOP_WORDS)


class EmbeddingCountMismatch(RuntimeError):
    """The model returned a different number of vectors than texts it was given."""


def hashing_embedder(dim: int = DEFAULT_DIM) -> EmbedFn:
    """Signed feature hashing of lower-cased [a-z0-9] tokens (stop words removed)."""
    def embed(texts: Sequence[str]) -> list[list[float]]:
        out = []
        for text in texts:
            v = np.zeros(dim)
            for tok in _TOKEN.findall((text or "").lower()):
                if tok in _STOP:
                    continue
                h = zlib.crc32(tok.encode("utf-8"))
                v[h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).tolist())
        return out
    return embed


def embed_texts(df: DataFrame, text_col: str, keep: list[str], embed_fn: EmbedFn,
                batch_size: int = 256) -> DataFrame:
    """``keep`` columns plus ``embedding`` for every row, embedded ``batch_size`` texts at a time."""
    def run(batches):
        for pdf in batches:
            parts = []
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                vectors = list(embed_fn(chunk[text_col].fillna("").tolist()))
                if len(vectors) != len(chunk):
                    raise EmbeddingCountMismatch(f"{len(vectors)} vectors for {len(chunk)} texts")
                parts.append(chunk[keep].assign(embedding=[np.asarray(v, dtype=np.float32).tolist()
                                                           for v in vectors]))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    ship_package(df.sparkSession)
    fields = ", ".join(f"{c} {t}" for c, t in df.select(*keep).dtypes)
    return df.select(*keep, text_col).mapInPandas(run, f"{fields}, embedding array<float>")


def unit(vector: Column) -> Column:
    """The vector at length 1; null if it is null, zero or not finite."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    usable = (length > 0) & ~F.isnan(length) & (length != float("inf"))
    return F.when(usable, F.transform(vector, lambda x: x / length))


def word_directions(term_vectors: DataFrame) -> DataFrame:
    """(word, direction): one unit vector per lower-cased term; of several spellings the lower-case one counts."""
    word = F.lower("term")
    usable = term_vectors.select("term", word.alias("word"), unit(F.col("vector").cast("array<double>"))
                                 .alias("direction")).where(F.col("direction").isNotNull())
    return usable.groupBy("word").agg(F.min_by("direction", F.struct(F.col("term") != F.col("word"), "term"))
                                      .alias("direction"))


def text_vectors(texts: DataFrame, key: list[str], text_col: str, term_vectors: DataFrame) -> DataFrame:
    """``key`` columns plus ``embedding``: the sum of the directions of a text's words, at length 1.

    ``key`` must be unique.  Stop words don't count; a text without known words has a null embedding.
    """
    words = word_directions(term_vectors)
    size = words.agg(F.max(F.size("direction"))).first()[0] or 0
    said = F.regexp_extract_all(F.lower(text_col), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    found = (texts.select(*key, F.explode(said).alias("word")).where(~F.col("word").isin(STOP_WORDS))
             .join(words.where(F.size("direction") == size), "word"))
    sums = found.groupBy(*key).agg(F.count("*").alias("_n"), *(F.sum(F.col("direction")[i]).alias(f"_{i}")
                                                               for i in range(size)))
    total = F.array(*(F.col(f"_{i}") for i in range(size))).cast("array<double>")
    return texts.select(*key).join(sums.select(*key, unit(total).alias("embedding")), key, "left")


def embed_corpus_and_questions(chunks: DataFrame, questions: DataFrame, term_vectors: DataFrame) -> DataFrame:
    """Embeddings of chunk index texts and question texts: (kind, tenant_id, item_id, embedding)."""
    key = ["kind", "tenant_id", "item_id"]
    c = chunks.select(F.lit("chunk").alias("kind"), "tenant_id", F.col("chunk_id").alias("item_id"),
                      F.col("index_text").alias("text"))
    q = questions.select(F.lit("question").alias("kind"), "tenant_id",
                         F.col("question_id").cast("string").alias("item_id"), F.col("question").alias("text"))
    return text_vectors(c.unionByName(q), key, "text", term_vectors)


def _tile(k: int, floor: float):
    def run(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        p = p.sort_values("chunk_id", ignore_index=True)
        found = [q[["tenant_id", "query_id"]].head(0).assign(chunk_id="", score=0.0)]
        for start in range(0, len(q) if len(p) else 0, SLICE_ROWS):
            part = q.iloc[start:start + SLICE_ROWS]
            scores = np.vstack(part["embedding"].to_numpy()) @ np.vstack(p["embedding"].to_numpy()).T
            row, column = best_columns(np.where(scores >= floor, scores, -np.inf), k)
            found.append(part[["tenant_id", "query_id"]].iloc[row].assign(chunk_id=p["chunk_id"].to_numpy()[column],
                                                                          score=scores[row, column]))
        return pd.concat(found[1:] or found, ignore_index=True)
    return run


def nearest_passages(queries: DataFrame, passages: DataFrame, k: int = DEFAULT_K, floor: float = DENSE_FLOOR,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per query the k passages of its own tenant with the highest cosine: (query_id, tenant_id, rank, chunk_id, score).

    ``queries`` has query_id, tenant_id and embedding, ``passages`` tenant_id, chunk_id and embedding, at length 1.
    A tenant's queries and passages are cut into tiles of at most about ``block_rows`` each way, one task per tile,
    and only a tile's best passages leave it.
    """
    q = queries.where(F.col("embedding").isNotNull()).select("query_id", "tenant_id", "embedding")
    p = passages.where(F.col("embedding").isNotNull()).select("tenant_id", "chunk_id", "embedding")
    ship_package(queries.sparkSession)
    kind = dict(queries.dtypes)["query_id"]
    found = tiles(q, ["query_id"], p, block_rows, block_rows).applyInPandas(
        _tile(k, floor), f"tenant_id string, query_id {kind}, chunk_id string, score double")
    best = Window.partitionBy("tenant_id", "query_id").orderBy(F.col("score").desc(), "chunk_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "tenant_id", "rank", "chunk_id", "score"))


def retrieval_backend_compare(cases: DataFrame, chunks: DataFrame, calibration: DataFrame, term_vectors: DataFrame,
                              k: int = DEFAULT_K, floor: float = DENSE_FLOOR) -> DataFrame:
    """Per search case: at which rank lexical and dense search find the expected document, and whether high enough.

    ``cases`` has case_id, tenant_id, query, expected_doc_id and within_top.  ``dense_regressed`` marks cases that
    lexical search answers within the wanted top and dense search doesn't.
    """
    queries = cases.select(F.col("case_id").alias("query_id"), "tenant_id", F.col("query").alias("text"))
    lexical = LexicalIndex(chunks).search(queries, ["query_id"], calibration.select("tenant_id", "coverage_floor"), k)
    passages = text_vectors(chunks, ["tenant_id", "chunk_id"], "index_text", term_vectors)
    dense = nearest_passages(text_vectors(queries, ["tenant_id", "query_id"], "text", term_vectors), passages, k, floor)
    dense = dense.join(chunks.select("tenant_id", "chunk_id", "doc_id"), ["tenant_id", "chunk_id"])
    found = lexical.select("query_id", "doc_id", F.col("rank").alias("lexical"), F.lit(None).cast("int").alias("dense"))
    found = found.unionByName(dense.select("query_id", "doc_id", F.lit(None).cast("int").alias("lexical"),
                                           F.col("rank").alias("dense")))
    ranks = found.groupBy(F.col("query_id").alias("case_id"), F.col("doc_id").alias("expected_doc_id")).agg(
        F.min("lexical").alias("lexical_rank"), F.min("dense").alias("dense_rank"))

    def high(rank: str) -> Column:
        return F.coalesce(F.col(rank) <= F.col("within_top"), F.lit(False))

    return (cases.join(ranks, ["case_id", "expected_doc_id"], "left")
            .select("case_id", "tenant_id", "expected_doc_id", "within_top", "lexical_rank", "dense_rank",
                    high("lexical_rank").alias("lexical_hit"), high("dense_rank").alias("dense_hit"),
                    (high("lexical_rank") & ~high("dense_rank")).alias("dense_regressed")))


# --- entry points over a folder of input tables -------------------------------------------

def embed_texts_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return embed_corpus_and_questions(Corpus(t.maint_docs).chunks, t.questions, t.term_vectors)


def retrieval_backend_compare_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retrieval_backend_compare(t.relevance_cases, Corpus(t.maint_docs).chunks,
                                     tenant_calibration(t.tenant_settings, t.sensor_registry), t.term_vectors)
