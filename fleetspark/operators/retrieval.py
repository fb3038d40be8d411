"""Lexical (BM25) retrieval for many queries at once, per tenant corpus.

Common words link nearly every query to nearly every chunk of its tenant, so queries and chunks
meet in tiles: a task scores a block of queries against a block of chunks, and only the best k
chunks of each query leave it.  Statistics (idf, average length) always cover the tenant's whole
corpus, before any filter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.documents import Corpus, tokens
from fleetspark.operators.risk import Evidence
from fleetspark.operators.settings import tenant_calibration
from fleetspark.operators.tiles import SLICE_ROWS, best_columns, tiles
from fleetspark.session import materialize, ship_package
from fleetspark.sources import Tables

K1 = 1.5
B = 0.75
DEFAULT_K = 5
QUERY_ROWS = 1 << 14   # queries in one tile
CHUNK_ROWS = 1 << 12   # chunks in one tile
COMMON = 16            # a word in more than one of so many chunks gets a value for every chunk


def _word_rows(words: pd.Index, chunks: pd.DataFrame) -> list[tuple[np.ndarray | slice, np.ndarray, np.ndarray | int]]:
    """Per word: the places of the chunks that have it, its weight there, and 1 where it occurs."""
    n, length = len(chunks), chunks["_tok"].map(len).to_numpy()
    word = words.get_indexer(np.concatenate(chunks["_tok"].to_numpy()))
    at = np.repeat(np.arange(n), length)[word >= 0]
    found, tf = np.unique(word[word >= 0] * n + at, return_counts=True)
    word, at = np.divmod(found, n)
    weight = tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[at] / chunks["avg_len"].to_numpy()[at]))
    ends = np.searchsorted(word, np.arange(len(words) + 1))
    rows = []
    for start, end in zip(ends, ends[1:]):
        places, values = at[start:end], weight[start:end]
        if len(places) * COMMON > n:
            full, here = np.zeros(n), np.zeros(n, dtype=np.int32)
            full[places], here[places] = values, 1
            rows.append((slice(None), full, here))
        else:
            rows.append((places, values, 1))
    return rows


def _best_chunks(key: list[str], k: int):
    """The best ``k`` chunks of a tile for each of its queries."""
    def run(queries: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("chunk_id", ignore_index=True)
        found = []
        if len(queries) and len(chunks):
            words = pd.Index(np.unique(np.concatenate(queries["_words"].to_numpy())))
            rows = _word_rows(words, chunks)
            modes = {mode: np.array([m is not None and mode in m for m in chunks["failure_modes"]])
                     for mode in queries["_mode"].dropna().unique()}
        for start in range(0, len(queries) if len(chunks) else 0, SLICE_ROWS):
            part = queries.iloc[start:start + SLICE_ROWS]
            scores, cover = np.zeros((len(part), len(chunks))), np.zeros((len(part), len(chunks)))
            asked = zip(part["_words"], part["_factors"], part["_distinct"], part["_mode"])
            for i, (said, factors, distinct, mode) in enumerate(asked):
                hits = np.zeros(len(chunks), dtype=np.int32)
                for word, factor in zip(words.get_indexer(said), factors):
                    places, weight, here = rows[word]
                    scores[i, places] += factor * weight
                    hits[places] += here
                cover[i] = hits / distinct
                if mode in modes:
                    scores[i, ~modes[mode]] = 0
            floors = part["_floor"].to_numpy()[:, None]
            row, column = best_columns(np.where((scores > 0) & (cover >= floors), scores, -np.inf), k)
            found.append(part[[*key, "tenant_id"]].iloc[row].assign(
                chunk_id=chunks["chunk_id"].to_numpy()[column], score=scores[row, column], coverage=cover[row, column]))
        if not found:
            return queries[[*key, "tenant_id"]].head(0).assign(chunk_id="", score=0.0, coverage=0.0)
        return pd.concat(found, ignore_index=True)
    return run


class LexicalIndex:
    """Words and statistics of every tenant's chunks, written once for all searches."""

    def __init__(self, chunks: DataFrame):
        self.chunks = materialize(chunks.withColumn("_tok", tokens(F.col("index_text"))))
        tenant = self.chunks.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n_chunks"),
                                                      F.avg(F.size("_tok")).alias("avg_len"))
        self.lengths = tenant.select("tenant_id", "avg_len")
        df = (self.chunks.select("tenant_id", F.explode(F.array_distinct("_tok")).alias("term"))
              .groupBy("tenant_id", "term").agg(F.count(F.lit(1)).alias("df")))
        self.idf = materialize(df.join(tenant, "tenant_id").select(
            "tenant_id", "term",
            F.log(F.lit(1.0) + (F.col("n_chunks") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf")))

    def search(self, queries: DataFrame, key: list[str], floors: DataFrame, k: int = DEFAULT_K,
               doc_type: str | None = None, doc_id: str | None = None, failure_mode: str | None = None,
               query_rows: int = QUERY_ROWS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
        """Top-k chunks per query.

        ``queries`` has the ``key`` columns (unique within a tenant), ``tenant_id``, ``text`` and optionally a
        ``mode_filter`` column (per-query failure-mode filter).  ``floors`` maps
        tenant_id -> coverage_floor.  Returns key, tenant_id, rank, chunk_id, doc_id,
        score, coverage.
        """
        mode = F.upper("mode_filter") if "mode_filter" in queries.columns else F.lit(None).cast("string")
        per = list(dict.fromkeys([*key, "tenant_id"]))
        q = queries.select(*per, mode.alias("_mode"), tokens(F.col("text")).alias("_tok"))
        q = q.select(*per, "_mode", F.size(F.array_distinct("_tok")).alias("_distinct"), F.explode("_tok").alias("term"))
        words = (q.groupBy(*per, "_mode", "_distinct", "term").agg(F.count(F.lit(1)).alias("qtf"))
                 .join(self.idf, ["tenant_id", "term"])
                 .groupBy(*per, "_mode", "_distinct")
                 .agg(F.array_sort(F.collect_list(F.struct("term", (F.col("qtf") * F.col("idf")).alias("factor")))).alias("_w")))
        asked = words.join(F.broadcast(floors), "tenant_id", "left").select(
            *per, "_mode", "_distinct", F.coalesce("coverage_floor", F.lit(0.3)).alias("_floor"),
            F.col("_w.term").alias("_words"), F.col("_w.factor").alias("_factors"))
        chosen = self.chunks.where(F.size("_tok") > 0)
        if doc_type is not None:
            chosen = chosen.where(F.col("doc_type") == doc_type)
        if doc_id is not None:
            chosen = chosen.where(F.col("doc_id") == doc_id)
        if failure_mode is not None:
            chosen = chosen.where(F.array_contains("failure_modes", failure_mode.upper()))
        chosen = chosen.select("tenant_id", "chunk_id", "failure_modes", "_tok").join(self.lengths, "tenant_id")
        ship_package(queries.sparkSession)
        types = dict(queries.dtypes)
        found = tiles(asked, key, chosen, query_rows, chunk_rows).applyInPandas(
            _best_chunks([c for c in per if c != "tenant_id"], k),
            ", ".join(f"{c} {types[c]}" for c in per) + ", chunk_id string, score double, coverage double")
        w = Window.partitionBy(*per).orderBy(F.col("score").desc(), F.col("chunk_id"))
        best = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        return best.join(self.chunks.select("tenant_id", "chunk_id", "doc_id"), ["tenant_id", "chunk_id"]).select(
            *per, "rank", "chunk_id", "doc_id", "score", "coverage")


def bm25_topk(questions: DataFrame, chunks: DataFrame, calibration: DataFrame, k: int = DEFAULT_K,
              doc_type: str | None = None, doc_id: str | None = None,
              failure_mode: str | None = None) -> DataFrame:
    index = LexicalIndex(chunks)
    floors = calibration.select("tenant_id", "coverage_floor")
    q = questions.select("question_id", "tenant_id", F.col("question").alias("text"))
    return index.search(q, ["question_id"], floors, k, doc_type, doc_id, failure_mode).select(
        "question_id", "tenant_id", "rank", "chunk_id", "doc_id", "score", "coverage")


def retrieval_evaluation(questions: DataFrame, chunks: DataFrame, calibration: DataFrame,
                         k: int = DEFAULT_K) -> DataFrame:
    cases = questions.where(F.col("expected_doc_id").isNotNull())
    hits = bm25_topk(cases, chunks, calibration, k).select("question_id", "rank", "doc_id")
    j = cases.select("question_id", "tenant_id", "expected_doc_id").join(hits, "question_id", "left")
    best = j.groupBy("question_id", "tenant_id", "expected_doc_id").agg(
        F.min(F.when(F.col("doc_id") == F.col("expected_doc_id"), F.col("rank"))).alias("rank"))
    return best.select("question_id", "tenant_id", "expected_doc_id", F.col("rank").cast("int").alias("rank"),
                       F.col("rank").isNotNull().alias("hit"), F.coalesce(F.col("rank") == 1, F.lit(False)).alias("strict"),
                       F.coalesce(1.0 / F.col("rank"), F.lit(0.0)).alias("reciprocal_rank"))


def retrieval_summary(evaluation: DataFrame) -> DataFrame:
    """Per tenant: cases, hit rate, strict rate and mean reciprocal rank."""
    return evaluation.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("cases"), F.avg(F.col("hit").cast("double")).alias("hit_rate"),
        F.avg(F.col("strict").cast("double")).alias("strict_rate"),
        F.avg("reciprocal_rank").alias("mrr"))


def evidence_retrieval(causes: DataFrame, index: LexicalIndex, calibration: DataFrame,
                       k: int = DEFAULT_K) -> DataFrame:
    """Passages for every machine's cause reasons, with one broader retry when nothing matches."""
    TM = ["tenant_id", "machine_id"]
    per = causes.groupBy(*TM).agg(
        F.array_sort(F.collect_list(F.struct("reason_rank", "reason"))).alias("_r"),
        F.array_distinct(F.flatten(F.collect_list("modes"))).alias("_modes"))
    reasons = F.array_join(F.transform("_r", lambda e: e["reason"]), " ")
    per = per.select(*TM, reasons.alias("reasons"), "_modes")
    floors = calibration.select("tenant_id", "coverage_floor")
    q1 = per.select(*TM, F.concat(F.col("machine_id"), F.lit(" "), F.col("reasons")).alias("text"))
    first = materialize(index.search(q1, ["machine_id"], floors, k))
    missed = per.join(first.select(*TM).distinct(), TM, "left_anti")
    q2 = missed.select(*TM, F.col("reasons").alias("text"),
                       F.when(F.size("_modes") == 1, F.col("_modes")[0]).alias("mode_filter"))
    second = index.search(q2, ["machine_id"], floors, k)
    cols = [*TM, "attempt", "rank", "chunk_id", "doc_id", "score"]
    return (first.withColumn("attempt", F.lit(1)).select(*cols)
            .unionByName(second.withColumn("attempt", F.lit(2)).select(*cols)))


# --- entry points over a folder of input tables -------------------------------------------

def bm25_topk_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bm25_topk(t.questions, Corpus(t.maint_docs).chunks,
                     tenant_calibration(t.tenant_settings, t.sensor_registry))


def retrieval_evaluation_at(spark, root: str) -> DataFrame:
    """The evaluation case by case; its summary per tenant is written beside it."""
    from fleetspark.plans.storage import run_dir, write_table
    t = Tables(spark, root)
    cases = materialize(retrieval_evaluation(t.questions, Corpus(t.maint_docs).chunks,
                                             tenant_calibration(t.tenant_settings, t.sensor_registry)))
    write_table(retrieval_summary(cases), run_dir(spark, "retrieval_summary"))
    return cases


def evidence_retrieval_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    ev = Evidence(t)
    return evidence_retrieval(ev.causes, LexicalIndex(Corpus(t.maint_docs).chunks), ev.calibration)
