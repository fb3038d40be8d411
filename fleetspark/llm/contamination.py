"""Benchmark passages in training text, found through a positional inverted index.

The index lists where each term stands in each document.  For every benchmark window the
lists of its rarest terms are shifted by the terms' offsets and intersected; where they
agree, the whole window is compared.  Only terms that some window needs are indexed.

Defined cases: a null or empty text has no words and is clean; items without words match
nothing; repeated items all count; repeated documents each get their result; an empty
benchmark leaves every document clean.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.session import materialize

ANCHORS = 2  # rarest terms whose lists are intersected before the whole window is compared


def words(text: Column) -> Column:
    """Runs of digits, a-z and characters beyond ASCII, after lower-casing A-Z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of ``size`` words (shorter items whole) with the items that hold them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (items.where(F.size("w") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def phrase_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where the rarest terms of a window stand at its offsets, per ``doc_id`` and text hash."""
    counts = docs.select(F.explode("w").alias("term")).groupBy("term").count()
    rarest = Window.partitionBy("window").orderBy("count", "offset")
    anchors = materialize(
        windows.select("window", "items", F.posexplode("window").alias("offset", "term"))
        .join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
        .withColumn("_rank", F.row_number().over(rarest)).where(F.col("_rank") <= ANCHORS)
        .select("term", "offset", "window", F.xxhash64("window").alias("window_id"), "items",
                (F.min("count").over(Window.partitionBy("window")) > 0).alias("found")).where("found"))
    index = (docs.select("doc_id", "text_hash", F.posexplode("w").alias("position", "term"))
             .join(anchors.select("term", "offset", "window_id", F.size("window").alias("n")), "term"))
    places = (index.groupBy("doc_id", "text_hash", "window_id", "n",
                            (F.col("position") - F.col("offset")).alias("start"))
              .agg(F.count_distinct("offset").alias("agree"))
              .where((F.col("agree") == F.least("n", F.lit(ANCHORS))) & (F.col("start") >= 0)))
    return places.join(anchors.select("window_id", "window", "items").dropDuplicates(["window"]), "window_id")


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Each row as ``document``, with ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` and ``contaminated``.

    A document is contaminated when at least a twentieth of its words are hit.
    """
    key = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash")]
    read = materialize(docs.select(*key, words(F.col("text")).alias("w")))  # texts are cut into words once
    places = phrase_matches(read.select(F.col("_id").alias("doc_id"), F.col("_hash").alias("text_hash"), "w"),
                            benchmark_windows(benchmark, size))
    grouped = (places.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
               .agg(F.sort_array(F.collect_list(F.struct("start", "window", "items"))).alias("places"),
                    F.lit(None).cast("long").alias("n_words")))
    counted = read.select("_id", "_hash", F.lit(None).cast(grouped.schema["places"].dataType).alias("places"),
                          F.size("w").cast("long").alias("n_words"))
    about = materialize(counted.unionByName(grouped).groupBy("_id", "_hash").agg(
        F.max("n_words").alias("n_words"), F.first("places", ignorenulls=True).alias("places")))
    joined = (docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"))
              .join(about, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")), "left"))
    # Whole windows are compared only in texts with a candidate place, which are cut into words again.
    joined = joined.withColumn("w", F.when(F.col("places").isNotNull(), words(F.col("document.text"))))
    exact = F.filter("places", lambda p: F.slice("w", p.start + 1, F.size(p.window)) == p.window)
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))

    def cover(acc: Column, p: Column) -> Column:
        end = p.start + F.size(p.window)
        new = F.greatest(end - F.greatest(p.start, acc.end), F.lit(0))
        return F.struct((acc.hit + new).alias("hit"), F.greatest(end, acc.end).alias("end"))

    found = joined.withColumn("places", F.coalesce(exact, F.array()))
    hit = F.aggregate("places", start, cover, lambda acc: acc.hit.cast("long"))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("places", lambda p: p["items"]))))
    return (found.withColumn("n_hit", hit)
            .withColumn("items", items)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
            .select("document", "n_words", "n_hit", "items", "contaminated"))


def document_contamination_at(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text")
    benchmark = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    return find_contamination(docs, benchmark).select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
