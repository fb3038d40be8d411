"""Document operators and cleaning jobs on small rows with results worked out by hand.

All documents and records are made up for these tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from fleetspark.operators.documents import chunk_stats, manifest_diff
from fleetspark.operators.vectors import vector_topk_approx
from fleetspark.plans.jobs import partition_layout
from fleetspark.sources import Tables


def test_manifest_diff(spark):
    now = [("a", "same", "h1", "1"), ("a", "new", "h2", "1"), ("a", "older", "h3", "v1.9"), ("b", "newer", "h4", "2.0"),
           ("b", "draft", "h5", "draft")]
    before = [("a", "same", "h1", "9"), ("a", "older", "h0", "1.10"), ("b", "newer", "h0", "1.10"),
              ("b", "gone", "h0", "1"), ("b", "draft", "h0", "3")]
    valid = spark.createDataFrame(now, "tenant_id string, doc_id string, content_hash string, version string")
    old = spark.createDataFrame(before, valid.schema)
    assert {(r.doc_id, r.status, r.blocked) for r in manifest_diff(valid, old).collect()} == {
        ("same", "unchanged", True), ("new", "new", True), ("older", "stale_version", True),
        ("newer", "updated", False), ("gone", "removed", False), ("draft", "updated", False)}


def test_chunk_stats(spark):
    lengths = {"a": [5, 1, 3, 3], "b": [7], "c": [2, 9, 4]}
    rows = [(t, f"d{i % 2}", "x" * n) for t, ns in lengths.items() for i, n in enumerate(ns)]
    chunks = spark.createDataFrame(rows, "tenant_id string, doc_id string, text string")
    assert {tuple(r) for r in chunk_stats(chunks).select(
        "tenant_id", "documents", "chunks", "min_chars", "median_chars", "max_chars").collect()} == {
        ("a", 2, 4, 1, 3, 5), ("b", 1, 1, 7, 7, 7), ("c", 2, 3, 2, 4, 9)}


def test_approximate_search_over_vectors_of_several_lengths(spark):
    rows = [(i, [1.0, 0.1 * (i % 3)] + [0.5] * (i % 2), 0) for i in range(40)]
    found = vector_topk_approx(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == 200 and all(r.query_id % 2 == r.vec_id % 2 for r in found)


def test_a_tenant_named_by_digits_stays_text(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    for name in ("sensor_readings", "sensor_registry"):
        one = getattr(t, name).where("tenant_id = 'brightwater-pumps'")
        setattr(t, name, one.withColumn("tenant_id", F.lit("007")))
    layout = partition_layout(spark, t, str(tmp_path))
    assert dict(layout.dtypes)["tenant_id"] == "string"
    assert {r.tenant_id for r in layout.collect()} == {"007"}
