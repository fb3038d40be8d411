"""Text quality by the perplexity of an interpolated modified Kneser-Ney bigram model.

The model is counted on trusted text.  Its units are runs of up to three letters and runs
of other signs, so that words the trusted text lacks can be judged too.  Counts stay in
tables keyed by the hash of an n-gram; documents meet them in joins.  A document is rejected
when its perplexity lies beyond the range of trusted text in its language.

Defined cases: a text without units (null, empty, white space) has null perplexity and is
kept; so is all text in a language without trusted text, whose units the model can't know;
a null language, or one whose trusted texts were all counted, uses the range of all trusted
text; without any trusted text everything is kept; repeated rows get equal results.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.session import materialize

UNITS = r"\p{L}{1,3}|[^\p{L}\s]+"
START = "<s>"


def bigrams(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per unit of every text: the columns ``keep``, ``before`` and ``unit``."""
    units = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(UNITS), F.lit(0))
    rows = texts.select(*keep, units.alias("unit")).withColumn("before", F.concat(F.array(F.lit(START)), "unit"))
    return rows.select(*keep, F.inline(F.arrays_zip("before", "unit"))).where("unit is not null")


def _discounts(counts: DataFrame) -> list[float]:
    """The three discounts for counts of one, two, and three or more."""
    seen = counts.where("n <= 4").groupBy("n").count().collect()
    n = {r["n"]: r["count"] for r in seen}
    n1, n2, n3, n4 = (n.get(i, 0) for i in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.05), i - 0.05) for i, d in enumerate(raw, 1)]


def _cut(d: list[float]) -> Column:
    return F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])


def train(trusted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Log-probabilities of seen bigrams, log-weights of contexts and log-probabilities of units, keyed by hash.

    The last value is the log-probability of a new unit.  A unit's own probability rests on the
    number of different units it follows, discounted like the bigrams and mixed with an even share.
    """
    counts = materialize(bigrams(trusted).groupBy("before", "unit").agg(F.count("*").alias("n")))
    cut = _cut(_discounts(counts))
    contexts = counts.groupBy("before").agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("backoff"))
    follows = materialize(counts.groupBy("unit").agg(F.count("*").alias("n")))
    cut_unit = _cut(_discounts(follows))
    kinds, vocabulary, spare = follows.agg(F.sum("n"), F.count("*"), F.sum(cut_unit)).first()
    floor = spare / kinds / (vocabulary + 1) if kinds else 1.0
    units = follows.select("unit", ((F.col("n") - cut_unit) / F.lit(kinds or 1) + floor).alias("p_unit"))
    p = (F.col("n") - cut) / F.col("total") + F.col("backoff") * F.col("p_unit")
    seen = (counts.join(contexts, "before").join(units, "unit")
            .select(F.xxhash64("before", "unit").alias("pair"), F.log(p).alias("log_p")))
    return (materialize(seen),
            materialize(contexts.select(F.xxhash64("before").alias("context"), F.log("backoff").alias("log_backoff"))),
            materialize(units.select(F.xxhash64("unit").alias("single"), F.log("p_unit").alias("log_unit"))), math.log(floor))


def _small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Broadcast a table of at most ``rows`` rows; a larger one is joined shard by shard."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def perplexity(texts: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame, float]) -> DataFrame:
    """The ``perplexity`` of every distinct ``text_hash`` whose ``text`` has units."""
    seen, contexts, units, floor = model
    rows = bigrams(texts, "text_hash").select("text_hash", F.xxhash64("before", "unit").alias("pair"),
                                              F.xxhash64("before").alias("context"), F.xxhash64("unit").alias("single"))
    log_p = F.coalesce("log_p", F.coalesce("log_backoff", F.lit(0.0)) + F.coalesce("log_unit", F.lit(floor)))
    return (rows.join(_small(seen), "pair", "left").join(_small(contexts), "context", "left")
            .join(_small(units), "single", "left")
            .groupBy("text_hash").agg(F.exp(-F.avg(log_p)).alias("perplexity")))


def classify(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.98, margin: float = 2.0,
             keep: Sequence[str] = ("*",)) -> DataFrame:
    """Each row as ``document``, with ``perplexity`` and ``accepted``.

    Three quarters of the trusted texts are counted.  The others, new to the model, set the
    limit of each language: ``margin`` times the ``quantile`` of their perplexities.
    ``keep`` names the columns that ``document`` holds; ``lang`` must be among them.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = docs.select(F.struct(*keep).alias("document"), text_hash)
    trusted_ids = _small(materialize(trusted_ids.select("doc_id").distinct()))
    counted = F.pmod("text_hash", F.lit(4)) != 0
    trusted = docs.select("doc_id", "text", text_hash).where(counted).join(trusted_ids, "doc_id", "left_semi")
    scores = materialize(perplexity(docs.select(text_hash, "text"), train(trusted)))
    held_out = (docs.select("doc_id", "lang", text_hash).join(trusted_ids, "doc_id", "left_semi")
                .join(scores, "text_hash").withColumn("perplexity", F.when(~counted, F.col("perplexity"))))
    level = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10000)) * margin
    overall = F.lit(held_out.agg(level.alias("_any")).first()["_any"]).cast("double")
    limits = (held_out.where("lang is not null").groupBy(F.col("lang").alias("_lang"))
              .agg(F.coalesce(level, overall).alias("_limit")))
    limit = F.when(F.col("document.lang").isNull(), overall).otherwise(F.col("_limit"))
    return (rows.join(_small(scores), "text_hash", "left")
            .join(_small(materialize(limits)), F.col("document.lang") == F.col("_lang"), "left")
            .select("document", "perplexity", F.coalesce(F.col("perplexity") <= limit, F.lit(True)).alias("accepted")))


def document_quality_at(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang", "text")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    return classify(docs, labels.where("quality = 1"), keep=["doc_id", "lang"]).select(
        "document.*", "perplexity", "accepted")
