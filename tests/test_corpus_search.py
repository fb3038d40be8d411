"""Documents, their statistics and lexical search against the same rules in plain Python."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest

from fleetspark.operators import documents, retrieval
from fleetspark.operators.documents import DOC_TYPES, REQUIRED_FIELDS, STOP_WORDS, Corpus
from fleetspark.operators.settings import tenant_calibration
from fleetspark.sources import Tables


def plain_parse(files):
    rows, declared = {}, Counter()
    for f in files:
        text = f.content.removeprefix("﻿").lstrip()
        row = dict.fromkeys([*REQUIRED_FIELDS, "equipment_class", "failure_modes", "body"]) | {"tenant_id": f.tenant_id}
        parts = text.split("---", 2)
        if not text.startswith("---"):
            problem = "no_front_matter"
        elif len(parts) < 3:
            problem = "unterminated_front_matter"
        else:
            fields = dict(map(str.strip, line.split(":", 1)) for line in parts[1].splitlines() if ":" in line)
            row |= {k: fields.get(k) for k in [*REQUIRED_FIELDS, "equipment_class"]} | {"body": parts[2].strip()}
            row["failure_modes"] = [m.strip().upper() for m in fields.get("failure_modes", "").split(",") if m.strip()]
            problem = ("missing_field" if not all(row[k] for k in REQUIRED_FIELDS)
                       else "bad_doc_type" if row["doc_type"] not in DOC_TYPES
                       else "empty_body" if not row["body"] else None)
        declared[row["tenant_id"], row["doc_id"]] += problem is None
        rows[f.path] = row | {"problem": problem}
    for row in rows.values():
        if row["problem"] is None and declared[row["tenant_id"], row["doc_id"]] > 1:
            row["problem"] = "duplicate_doc_id"
    return rows


def plain_sections(body):
    titles, fenced, sections = {}, False, [["Document", []]]
    for line in body.splitlines():
        heading = re.match(r"(#{1,3}) (.*)", line)
        if line.strip().startswith("```"):
            fenced = not fenced
        elif heading and not fenced:
            level = len(heading[1])
            titles = {k: t for k, t in titles.items() if k < level} | {level: heading[2].strip()}
            name = " > ".join(titles[k] for k in (2, 3) if k in titles) or titles.get(1, "Document")
            sections.append([name, []])
            continue
        sections[-1][1].append(line)
    return [(name, text) for name, lines in sections if (text := "\n".join(lines).strip())]


def plain_tokens(text):
    return [w for w in re.findall("[a-z0-9]+", text.lower()) if w not in STOP_WORDS]


@pytest.fixture(scope="module")
def corpus(spark, sf_dir):
    """(tables, valid documents by (tenant, id), chunks by tenant)."""
    t = Tables(spark, sf_dir)
    valid = {(r["tenant_id"], r["doc_id"]): r for r in plain_parse(t.maint_docs.collect()).values() if not r["problem"]}
    chunks = defaultdict(list)
    for (tenant, doc_id), d in valid.items():
        pieces = []
        for section, text in plain_sections(d["body"]):
            start = 0
            while True:
                pieces.append((section, text[start:start + 900].strip()))
                if start + 900 >= len(text):
                    break
                start += 750
        for i, (section, text) in enumerate(p for p in pieces if p[1]):
            synthetic = " (synthetic document)" if d["data_class"].upper() == "SYNTHETIC" else ""
            chunks[tenant].append({
                "tenant_id": tenant, "chunk_id": f"{doc_id}--{i:03}", "doc_id": doc_id, "chunk_index": i,
                "section": section, "text": text, "index_text": f"[{doc_id} | {d['title']} | {section}]\n{text}",
                "citation": f"{doc_id} § {section} — {d['title']}{synthetic}", "doc_type": d["doc_type"],
                "failure_modes": d["failure_modes"]})
    return t, valid, chunks


def test_document_parse(corpus):
    t = corpus[0]
    expected = plain_parse(t.maint_docs.collect())
    found = {r.path: r for r in documents.document_parse(t.maint_docs).collect()}
    assert set(found) == set(expected)
    for path, row in expected.items():
        assert {k: found[path][k] for k in row} == row, path


def test_sections_chunks_and_counts(corpus):
    t, valid, chunks = corpus
    c = Corpus(t.maint_docs)
    sections = {(r.tenant_id, r.doc_id, r.section_index): (r.section, r.text) for r in c.sections.collect()}
    assert sections == {(*k, i): s for k, d in valid.items() for i, s in enumerate(plain_sections(d["body"]))}
    found = {(r.tenant_id, r.chunk_id): r.asDict() for r in c.chunks.collect()}
    assert found == {(k, r["chunk_id"]): r for k, rows in chunks.items() for r in rows}
    by_type = Counter((k[0], d["doc_type"]) for k, d in valid.items())
    pieces = Counter((r["tenant_id"], r["doc_type"]) for rows in chunks.values() for r in rows)
    assert {tuple(r) for r in documents.docs_by_type(c.valid, c.chunks).collect()} == {
        (*k, n, pieces[k]) for k, n in by_type.items()}


def test_duplicate_documents(corpus):
    t, valid, _ = corpus
    same = defaultdict(list)
    for (tenant, doc_id), d in valid.items():
        same[tenant, hashlib.sha256(d["body"].encode()).hexdigest()[:16]].append(doc_id)
    found = documents.duplicate_documents(Corpus(t.maint_docs).valid).collect()
    assert {tuple(r) for r in found} == {(*k, min(ids), i) for k, ids in same.items() for i in ids if i != min(ids)}


def test_corpus_statistics_and_search(corpus):
    t, _, chunks = corpus
    counts = {k: [Counter(plain_tokens(r["index_text"])) for r in rows] for k, rows in chunks.items()}
    idf, average = {}, {}
    for tenant, rows in counts.items():
        df = Counter(w for c in rows for w in c)
        idf[tenant] = {w: math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
        average[tenant] = sum(map(Counter.total, rows)) / len(rows)
    built = Corpus(t.maint_docs).chunks
    stats = documents.corpus_stats(built).collect()
    assert len(stats) == sum(map(len, idf.values()))
    for r in stats:
        uses = [c[r.term] for c in counts[r.tenant_id] if r.term in c]
        assert (r.df, r.tf_total, r.n_chunks) == (len(uses), sum(uses), len(counts[r.tenant_id]))
        assert (r.idf, r.avg_len) == pytest.approx((idf[r.tenant_id][r.term], average[r.tenant_id]))

    calibration = tenant_calibration(t.tenant_settings, t.sensor_registry)
    floors = {r.tenant_id: r.coverage_floor for r in calibration.collect()}
    questions = t.questions.collect()
    for chosen in ({}, {"doc_type": "sop", "k": 3}, {"failure_mode": "twf"}):
        found = defaultdict(list)
        for r in retrieval.bm25_topk(t.questions, built, calibration, **chosen).orderBy("rank").collect():
            found[r.question_id].append(r)
        for q in questions:
            asked, scored = Counter(plain_tokens(q.question)), []
            for r, c in zip(chunks.get(q.tenant_id, []), counts.get(q.tenant_id, [])):
                norm = 1.5 * (0.25 + 0.75 * c.total() / average[q.tenant_id])
                score = sum(n * idf[q.tenant_id][w] * c[w] * 2.5 / (c[w] + norm) for w, n in asked.items() if w in c)
                if (score > 0 and len(asked.keys() & c.keys()) / len(asked) >= floors[q.tenant_id]
                        and chosen.get("doc_type") in (None, r["doc_type"])
                        and (not chosen.get("failure_mode") or "TWF" in r["failure_modes"])):
                    scored.append((-score, r["chunk_id"]))
            best = sorted(scored)[:chosen.get("k", 5)]
            mine = found[q.question_id]
            assert [-r.score for r in mine] == pytest.approx([s for s, _ in best])
            assert [r.rank for r in mine] == list(range(1, len(best) + 1))
            if len({round(s, 9) for s, _ in best}) == len(best):
                assert [r.chunk_id for r in mine[:-1]] == [c for _, c in best[:-1]]


def test_lexical_search_in_tiles_gives_the_same_ranks(spark):
    """Every query shares a word with every chunk, and small tiles find what one tile finds."""
    chunks = spark.createDataFrame([(t, f"D{i}--000", f"D{i}", "sop", ["TWF"] if i % 2 else None, f"pump w{i % 5} w{i % 7} " * (i % 3 + 1))
                                    for t in ("a", "b") for i in range(40)],
                                   "tenant_id string, chunk_id string, doc_id string, doc_type string, "
                                   "failure_modes array<string>, index_text string")
    queries = spark.createDataFrame([(i, t, f"Pump w{i % 7} w{i % 7} absent", "twf" if i % 4 == 0 else None)
                                     for t in ("a", "b") for i in range(12)],
                                    "query_id long, tenant_id string, text string, mode_filter string")
    floors = spark.createDataFrame([("a", 0.5)], "tenant_id string, coverage_floor double")
    index = retrieval.LexicalIndex(chunks)
    whole, tiled = ({tuple(r) for r in index.search(queries, ["query_id"], floors, 3, **rows).collect()}
                    for rows in ({}, {"query_rows": 5, "chunk_rows": 6}))
    assert whole == tiled and len(whole) == 2 * 12 * 3
    assert all(int(r[4][1:]) % 2 for r in whole if r[0] % 4 == 0)  # only chunks of the wanted failure mode


def test_retrieval_evaluation(corpus):
    t, _, _ = corpus
    calibration = tenant_calibration(t.tenant_settings, t.sensor_registry)
    built = Corpus(t.maint_docs).chunks
    hits = defaultdict(dict)
    for r in retrieval.bm25_topk(t.questions, built, calibration).collect():
        hits[r.question_id].setdefault(r.doc_id, []).append(r.rank)
    cases = t.questions.where("expected_doc_id is not null").collect()
    found = {r.question_id: r for r in retrieval.retrieval_evaluation(t.questions, built, calibration).collect()}
    assert len(found) == len(cases) > 0
    for q in cases:
        rank = min(hits[q.question_id].get(q.expected_doc_id, [None]), default=None)
        r = found[q.question_id]
        assert (r.rank, r.hit, r.strict, r.reciprocal_rank) == (rank, rank is not None, rank == 1, 1 / rank if rank else 0)
    assert sum(r.cases for r in retrieval.retrieval_summary(
        retrieval.retrieval_evaluation(t.questions, built, calibration)).collect()) == len(cases)
