"""Embedding batches, claim check and recursive chunking on small hand-built rows."""

import json
import re

import pytest
from pyspark.sql import functions as F

from fleetspark.operators.claims import claim_check, claim_check_at, figures
from fleetspark.operators.documents import Corpus, chunk_recursive, natural_pieces
from fleetspark.operators.embeddings import embed_texts, hashing_embedder
from fleetspark.sources import Tables


def test_hashing_embedder_is_deterministic_and_normalised():
    embed = hashing_embedder(16)
    a, b = embed(["Bearing temperature high", "Bearing temperature high"])
    assert a == b
    assert abs(sum(x * x for x in a) - 1.0) < 1e-9
    assert embed([""])[0] == [0.0] * 16


def test_embed_texts_rejects_count_mismatch(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, None)], "id long, text string")
    ok = embed_texts(df, "text", ["id"], hashing_embedder(8), batch_size=2).collect()
    assert sorted(r.id for r in ok) == [1, 2, 3] and all(len(r.embedding) == 8 for r in ok)

    def broken(texts):
        return [[0.0]] * (len(texts) - 1)

    with pytest.raises(Exception, match="vectors for"):
        embed_texts(df, "text", ["id"], broken, batch_size=2).collect()


def test_claim_check_flags_numbers_missing_from_evidence(spark):
    # made-up report and evidence rows for the test
    rows = [
        ("t", "m1", "Rate rose to 12.5% over 24 windows on 2026-02-01.", ["cause a"],
         '{"rate": 12.5, "windows": 24, "causes": ["a"]}'),
        ("t", "m2", "Score 17 and 3 alarms; ratio 0.75 today.", ["x", "y"], '{"score": 18, "causes": ["x"]}'),
    ]
    df = spark.createDataFrame(rows, "tenant_id string, machine_id string, report string, "
                                     "cause_texts array<string>, evidence string")
    got = {r.machine_id: r for r in claim_check(df).collect()}
    assert got["m1"].unsupported_numbers == [] and got["m1"].passed
    assert sorted(got["m1"].stated_numbers) == ["12.5", "24"]
    assert got["m2"].unsupported_numbers == ["0.75", "17"]
    assert not got["m2"].cause_count_ok and not got["m2"].passed


def test_figures_are_told_from_dates_times_ranges_and_ids(spark):
    # made-up sentences for the test
    texts = {"On 2026-02-06 at 08:00 it rose, 0-100 scale, see AB-C-00110.": [],
             "Roughly 3420/h, up 8 times; 16.70 (or 1794.00) mm.": ["3420", "16.7", "1794"],
             "Mittelwert: 52.655 – unverändert, 007 and 1,250 at 18.8%.": ["52.655", "7", "1250", "18.8"],
             "-12.5 C, +30K: 0.50. v1.2 3rd 1.2.3": ["12.5", "30", "0.5"], "": []}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in df.select("text", figures(F.col("text"))).collect()} == texts


def test_reports_of_the_table(spark, sf_dir):
    found = claim_check_at(spark, sf_dir).collect()
    reports = {r.report_id: r for r in Tables(spark, sf_dir).reports.collect()}
    assert len(found) == len(reports)
    for r in found:
        evidence = json.loads(reports[r.report_id].evidence)
        assert r.cause_count_ok == (len(evidence.get("root_causes") or []) == len(reports[r.report_id].causes))
        shown = {float(n) for n in re.findall(r"\d+(?:\.\d+)?", json.dumps(evidence, ensure_ascii=False))}
        assert not set(map(float, r.unsupported_numbers)) & shown
    assert any(r.passed for r in found) and any(r.unsupported_numbers for r in found)


def plain_pieces(text, size, overlap):
    start, found = 0, []
    while start < len(text):
        end = start + size
        if end < len(text):
            half = start + size // 2
            ends = (text.rfind(mark, start, end) + len(mark) for mark in ("\n\n", "\n", ". ", " "))
            end = next((e for e in ends if e > half), end)
        end = min(end, len(text))
        found.append(text[start:end])
        start = end if end == len(text) else end - overlap + text[end - overlap:end].find(" ") + 1
    return found


def test_chunks_end_where_the_text_does(spark, small_dir):
    corpus = Corpus(Tables(spark, small_dir).maint_docs)
    expected = []
    for s in corpus.sections.collect():
        expected += [(s.tenant_id, s.doc_id, p.strip()) for p in plain_pieces(s.text, 900, 150) if p.strip()]
    got = chunk_recursive(corpus.valid, corpus.sections).collect()
    assert sorted((r.tenant_id, r.doc_id, r.text) for r in got) == sorted(expected)
    assert all(r.chunk_id.startswith(r.doc_id + "--") and len(r.text) <= 900 for r in got)
    # made-up text without breaks, with every kind of break, and with characters beyond 16 bits
    texts = ["z" * 2000, "Check the spindle. " * 140, "line of text\n" * 220 + "\n\n" + "z" * 950, "🙂 ok" * 700, "", "a"]
    made_up = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in made_up.select("text", natural_pieces(F.col("text"), 900, 150).alias("cuts")).collect():
        assert [r.text[c.start:c.end] for c in r.cuts] == plain_pieces(r.text, 900, 150)
