"""From raw documents to packed training sequences, one filter or rewrite per stage.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the label and benchmark
tables.  Its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import contamination, packing, quality, secrets, similarity
from fleetspark.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity lies beyond that of trusted text."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return quality.classify(docs, labels.where("quality = 1")).where("accepted").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id, in groups where none has one, stay once per distinct text.
    """
    grouped = similarity.near_duplicates(docs).where("component_id is null or document.doc_id = component_id")
    once = F.when(F.col("component_id").isNull(), F.xxhash64("document.text"))
    return grouped.withColumn("_once", once).dropDuplicates(["component_id", "_once"]).select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    return contamination.find_contamination(docs, benchmark).where("not contaminated").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the text; every document stays."""
    masked = secrets.redact(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
