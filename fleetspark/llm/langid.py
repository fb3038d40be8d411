"""Language identification: averaged hashed subword embeddings with a linear softmax.

Every character n-gram of a text is hashed to a row of an embedding table; the rows'
mean feeds a softmax over the languages.  Both layers are trained by stochastic
gradient descent in numpy on a bounded sample of labelled rows.  The rejection level
is calibrated on labelled rows that the training left out.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; an empty
table gives an empty result; without any labelled row every text is ``und``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.session import ship_package

BUCKETS = 1 << 15
UNKNOWN = "und"
_ORDERS = (1, 2, 3, 4)
_BLOCK = 1 << 18


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # per bucket, its embedding already multiplied into class scores
    bias: np.ndarray
    temperature: float
    reject_below: float


def subword_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram of the whole text occurs."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), dtype=np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(codes), _BLOCK):
        rolled = np.zeros(min(_BLOCK, len(codes) - start), dtype=np.uint32)
        for n in _ORDERS:
            piece = codes[start + n - 1:start + n - 1 + len(rolled)]
            rolled = rolled[:len(piece)] * np.uint32(0x01000193) ^ piece
            mixed = (rolled + np.uint32(n)) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)
    return counts


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: pd.DataFrame, dim: int = 16, epochs: int = 12, rate: float = 2.0,
        keep: float = 0.99, seed: int = 7) -> LanguageModel:
    """Train on columns ``text`` and ``lang``; a tenth of the rows calibrates the scores.

    ``keep`` is the share of rightly labelled calibration rows the rejection level keeps.
    """
    languages = sorted(rows["lang"].unique())
    rng = np.random.default_rng(seed)
    rows = rows.iloc[rng.permutation(len(rows))]
    target = np.searchsorted(languages, rows["lang"].to_numpy(dtype=str))
    sparse = []
    for text in rows["text"]:
        counts = subword_counts(text)
        ids = np.flatnonzero(counts)
        sparse.append((ids, (counts[ids] / counts.sum()).astype(np.float32)))
    emb = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    out = np.zeros((dim, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    held = len(rows) // 10
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(np.arange(held, len(rows))):
            ids, share = sparse[i]
            hidden = share @ emb[ids]
            grad = _softmax(hidden @ out + bias)
            grad[target[i]] -= 1
            back = out @ grad
            out -= step * np.outer(hidden, grad)
            bias -= 0.01 * step * grad
            emb[ids] -= step * share[:, None] * back
    table = emb @ out
    check = range(held) if held else range(len(rows))
    logits = np.array([share @ table[ids] + bias for ids, share in (sparse[i] for i in check)])
    truth = target[:len(check)]

    def loss(t: float) -> float:
        return -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    probs = _softmax(logits / temperature)
    right = probs.max(axis=1)[probs.argmax(axis=1) == truth]
    level = float(np.quantile(right, 1 - keep)) if len(right) else 0.0
    return LanguageModel(languages, table, bias, temperature, level)


def labelled_sample(labelled: DataFrame, max_rows: int = 20000, max_chars: int = 20000,
                    max_each: int = 1000) -> pd.DataFrame:
    """At most ``max_each`` distinct labelled texts of every language for fitting, chosen by a hash.

    With too many languages for ``max_rows``, each gives an even share.  Texts over
    ``max_chars`` characters are passed over for fitting only.
    """
    usable = (labelled.where("lang is not null and text rlike '\\\\p{L}'").where(F.length("text") <= max_chars)
              .select("text", "lang", F.xxhash64("text").alias("_order")))
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("_order").alias("_size"))
    # About twice the rows needed, so that little text is moved; the smallest hashes are always among them.
    share = F.col("_order") / F.lit(2.0 ** 64) + 0.5
    near = usable.join(F.broadcast(sizes), "lang").where(share * F.col("_size") <= 2 * max_each + 100)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_order", "text"))
    rows = (near.select("text", "lang", "_order").distinct().withColumn("_rank", rank).where(F.col("_rank") <= max_each)
            .orderBy("_rank", "lang").limit(max_rows).collect())
    return pd.DataFrame([(r.text, r.lang) for r in rows], columns=["text", "lang"])


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Each row as ``document``, with ``lang_pred``, ``score`` (0 to 1) and ``confident`` (score reaches the rejection level)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, confident boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in batches:
            rows = []
            for text in batch:
                if m is None or text is None or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                counts = subword_counts(text)
                p = _softmax((counts @ m.table / counts.sum() + m.bias) / m.temperature)
                best = int(p.argmax())
                rows.append((m.languages[best], float(min(p[best], 1.0)), bool(p[best] >= m.reject_below)))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "confident"])

    return (docs.select(F.struct("*").alias("document"), predict(F.col(text_col)).alias("found"))
            .select("document", "found.*"))


def document_languages_at(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    sample = labelled_sample(docs.where(~held).select("text", "lang"))
    model = fit(sample) if len(sample) else None
    return identify(docs.select("doc_id", held.alias("held_out"), "text"), model).select(
        "document.doc_id", "document.held_out", "lang_pred", "score", "confident")
