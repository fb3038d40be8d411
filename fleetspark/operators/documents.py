"""Maintenance documents: front matter, sections, fixed-size chunks and lexical statistics.

Everything is column expressions over whole documents: front matter is cut with
``locate``/``substring``, lines come from ``posexplode(split(...))``, code-fence
parity and heading carry-down are window functions over a document's lines.
No document is handled by per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.sources import Tables

DOC_TYPES = ["sop", "manual", "safety", "troubleshooting", "incident_report"]
REQUIRED_FIELDS = ["doc_id", "title", "doc_type", "version", "effective_date", "data_class"]
OPTIONAL_FIELDS = ["equipment_class", "failure_modes"]

CHUNK_SIZE = 900
CHUNK_OVERLAP = 150
BREAKS = ["\n\n", "\n", ". ", " "]  # where a chunk may end, best first

# Stop words removed from lexical tokens.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "have", "in",
              "into", "is", "it", "its", "of", "on", "or", "that", "the", "their", "then", "there",
              "these", "this", "to", "was", "were", "what", "when", "which", "will", "with"]

# White space as Python's str.strip() understands it.
_WS = r"[\s\x{1c}-\x{1f}]"


def strip(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like Python's strip)."""
    return F.regexp_replace(text, rf"(?U)^{_WS}+|{_WS}+$", "")


def lstrip(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?U)^{_WS}+", "")


def content_hash(body: Column) -> Column:
    """First 16 hex characters of SHA-256 over the UTF-8 body."""
    return F.substring(F.sha2(body, 256), 1, 16)


def document_parse(docs: DataFrame) -> DataFrame:
    """One row per file: front-matter fields, body and the first problem found (null if valid)."""
    text = lstrip(F.regexp_replace(F.col("content"), "^﻿", ""))
    d = docs.select("path", "tenant_id", text.alias("_t"))
    starts = F.col("_t").startswith("---")
    second = F.locate("---", F.col("_t"), 4)
    d = d.select("path", "tenant_id", "_t", starts.alias("_starts"), second.alias("_second"))
    ok = F.col("_starts") & (F.col("_second") > 0)
    front = F.when(ok, F.expr("substring(_t, 4, _second - 4)"))
    body = F.when(ok, strip(F.expr("substring(_t, _second + 3)")))
    lines = F.split(front, r"\r\n|\n|\r")
    kv = F.transform(F.filter(lines, lambda l: l.contains(":")),
                     lambda l: F.struct(strip(F.substring_index(l, ":", 1)).alias("k"),
                                        strip(F.regexp_replace(l, "^[^:]*:", "")).alias("v")))
    d = d.select("path", "tenant_id", "_starts", "_second", body.alias("body"), kv.alias("_kv"))

    def field(name: str) -> Column:
        vals = F.transform(F.filter("_kv", lambda e: e["k"] == name), lambda e: strip(e["v"]))
        return F.try_element_at(vals, F.lit(-1))

    fields = {f: field(f) for f in REQUIRED_FIELDS + ["equipment_class"]}
    modes_raw = field("failure_modes")
    modes = F.filter(F.transform(F.split(modes_raw, ","), lambda m: F.upper(strip(m))),
                     lambda m: m != "")
    d = d.select("path", "tenant_id", "_starts", "_second", "body",
                 *[c.alias(n) for n, c in fields.items()],
                 F.when(F.col("_second") > 0, F.coalesce(modes, F.array().cast("array<string>")))
                 .alias("failure_modes"))
    missing = None
    for f in REQUIRED_FIELDS:
        c = F.col(f).isNull() | (F.col(f) == "")
        missing = c if missing is None else (missing | c)
    problem = (F.when(~F.col("_starts"), F.lit("no_front_matter"))
               .when(F.col("_second") == 0, F.lit("unterminated_front_matter"))
               .when(missing, F.lit("missing_field"))
               .when(~F.col("doc_type").isin(*DOC_TYPES), F.lit("bad_doc_type"))
               .when(F.col("body") == "", F.lit("empty_body")))
    d = d.withColumn("problem", problem)
    clean = F.col("problem").isNull()
    per_id = Window.partitionBy("tenant_id", "doc_id")
    dup = F.count(F.when(clean, F.lit(1))).over(per_id) > 1
    d = d.withColumn("problem", F.when(clean & dup, F.lit("duplicate_doc_id")).otherwise(F.col("problem")))
    return d.select("path", "tenant_id", "doc_id", "title", "doc_type", "version", "effective_date",
                    "data_class", "equipment_class", "failure_modes", "body", "problem")


def valid_documents(docs: DataFrame) -> DataFrame:
    """Valid parsed documents with their content hash."""
    return (document_parse(docs).where(F.col("problem").isNull())
            .withColumn("content_hash", content_hash(F.col("body"))))


def duplicate_documents(valid: DataFrame) -> DataFrame:
    w = Window.partitionBy("tenant_id", "content_hash")
    d = valid.select("tenant_id", "content_hash", "doc_id",
                     F.min("doc_id").over(w).alias("kept_doc_id"),
                     F.count(F.lit(1)).over(w).alias("_n"))
    return d.where((F.col("_n") > 1) & (F.col("doc_id") != F.col("kept_doc_id"))).select(
        "tenant_id", "content_hash", "kept_doc_id", F.col("doc_id").alias("duplicate_doc_id"))


def version_key(version: Column) -> Column:
    """All digit runs as integers, or null when there are none."""
    runs = F.regexp_extract_all(version, F.lit(r"(\d+)"), F.lit(1))
    return F.when(F.size(runs) > 0, F.transform(runs, lambda r: r.cast("decimal(38,0)")))


def manifest_diff(valid: DataFrame, manifest: DataFrame) -> DataFrame:
    cur = valid.select("tenant_id", "doc_id", F.col("content_hash").alias("current_hash"),
                       F.col("version").alias("current_version"))
    prev = (manifest.groupBy("tenant_id", "doc_id")
            .agg(F.max_by(F.struct("content_hash", "version"), "content_hash").alias("_p"))
            .select("tenant_id", "doc_id", F.col("_p.content_hash").alias("previous_hash"),
                    F.col("_p.version").alias("previous_version")))
    j = cur.join(prev, ["tenant_id", "doc_id"], "full_outer")
    cv, pv = version_key(F.col("current_version")), version_key(F.col("previous_version"))
    status = (F.when(F.col("previous_hash").isNull(), F.lit("new"))
              .when(F.col("current_hash").isNull(), F.lit("removed"))
              .when(F.col("current_hash") == F.col("previous_hash"), F.lit("unchanged"))
              .when(cv.isNotNull() & pv.isNotNull() & (cv < pv), F.lit("stale_version"))
              .otherwise(F.lit("updated")))
    j = j.withColumn("status", status)
    stale = j.where("status = 'stale_version'").select("tenant_id").distinct().withColumn("_stale", F.lit(True))
    return j.join(stale, "tenant_id", "left").select(
        "tenant_id", "doc_id", "status", "current_hash", "previous_hash", "current_version", "previous_version",
        F.coalesce("_stale", F.lit(False)).alias("blocked"))


def doc_sections(valid: DataFrame) -> DataFrame:
    """Heading sections of each valid body; headings inside code fences are text."""
    lines = valid.select("tenant_id", "doc_id",
                         F.posexplode(F.split("body", r"\r\n|\n|\r")).alias("ln", "line"))
    doc = Window.partitionBy("tenant_id", "doc_id").orderBy("ln")
    upto = doc.rowsBetween(Window.unboundedPreceding, 0)
    before = doc.rowsBetween(Window.unboundedPreceding, -1)
    fence = strip(F.col("line")).startswith("```")
    level = F.length(F.regexp_extract("line", r"^(#{1,3}) ", 1))
    lines = lines.select(
        "*", fence.alias("_fence"),
        F.coalesce(F.sum(fence.cast("int")).over(before), F.lit(0)).alias("_fences_before"))
    heading = (F.col("_fences_before") % 2 == 0) & (level > 0)
    lines = lines.select("*", F.when(heading, level).alias("_lvl"),
                         F.when(heading, strip(F.regexp_replace("line", r"^#{1,3} ", ""))).alias("_title"))
    pos = lambda lv: F.last(F.when(F.col("_lvl") == lv, F.col("ln")), ignorenulls=True).over(upto)
    title = lambda lv: F.last(F.when(F.col("_lvl") == lv, F.col("_title")), ignorenulls=True).over(upto)
    lines = lines.select(
        "tenant_id", "doc_id", "ln", "line", "_lvl",
        F.sum(F.col("_lvl").isNotNull().cast("int")).over(upto).alias("_sec"),
        pos(1).alias("_p1"), pos(2).alias("_p2"), pos(3).alias("_p3"),
        title(1).alias("_t1"), title(2).alias("_t2"), title(3).alias("_t3"))
    p1 = F.coalesce(F.col("_p1"), F.lit(-1))
    h2_on = F.col("_p2").isNotNull() & (F.col("_p2") > p1)
    h3_on = F.col("_p3").isNotNull() & (F.col("_p3") > F.greatest(p1, F.coalesce(F.col("_p2"), F.lit(-1))))
    h2 = F.when(h2_on, F.col("_t2"))
    h3 = F.when(h3_on, F.col("_t3"))
    path = (F.when(h2.isNotNull() & h3.isNotNull(), F.concat(h2, F.lit(" > "), h3))
            .when(h2.isNotNull(), h2).when(h3.isNotNull(), h3)
            .when(F.col("_p1").isNotNull(), F.col("_t1")).otherwise(F.lit("Document")))
    body_lines = lines.select("tenant_id", "doc_id", "_sec", "ln", "line", "_lvl", path.alias("section"))
    sections = (body_lines.groupBy("tenant_id", "doc_id", "_sec").agg(
        F.first(F.when(F.col("_lvl").isNotNull(), F.col("section")), ignorenulls=True).alias("_hs"),
        F.max_by("section", "ln").alias("_ls"),
        F.array_sort(F.collect_list(F.when(F.col("_lvl").isNull(), F.struct("ln", "line")))).alias("_lines")))
    text = strip(F.array_join(F.transform("_lines", lambda e: e["line"]), "\n"))
    sections = (sections.select("tenant_id", "doc_id", "_sec", F.coalesce("_hs", "_ls").alias("section"),
                                text.alias("text"))
                .where(F.col("text") != ""))
    w = Window.partitionBy("tenant_id", "doc_id").orderBy("_sec")
    return sections.select("tenant_id", "doc_id", (F.row_number().over(w) - 1).cast("int").alias("section_index"),
                           "section", "text")


def chunk_fixed(valid: DataFrame, sections: DataFrame, size: int = CHUNK_SIZE,
                overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Overlapping fixed-size chunks with stable ids, index text and citation."""
    step = size - overlap
    n = F.length("text")
    last = F.greatest(F.lit(0), F.ceil((n - size) / F.lit(step)).cast("int"))
    win = sections.select("tenant_id", "doc_id", "section_index", "section", "text",
                          F.explode(F.sequence(F.lit(0), last)).alias("_w"))
    piece = strip(F.expr(f"substring(text, 1 + _w * {step}, {size})"))
    win = win.select("tenant_id", "doc_id", "section_index", "section", "_w", piece.alias("chunk"))
    win = win.where(F.col("chunk") != "")
    w = Window.partitionBy("tenant_id", "doc_id").orderBy("section_index", "_w")
    win = win.withColumn("chunk_index", (F.row_number().over(w) - 1).cast("int"))
    meta = valid.select("tenant_id", "doc_id", "title", "doc_type", "data_class", "failure_modes")
    return _chunk_rows(win.join(meta, ["tenant_id", "doc_id"]))


def _chunk_rows(j: DataFrame) -> DataFrame:
    synthetic = F.when(F.upper("data_class") == "SYNTHETIC", F.lit(" (synthetic document)")).otherwise(F.lit(""))
    return j.select(
        "tenant_id",
        F.concat("doc_id", F.lit("--"), F.format_string("%03d", F.col("chunk_index"))).alias("chunk_id"),
        "doc_id", "chunk_index", "section", F.col("chunk").alias("text"),
        F.concat(F.lit("["), F.col("doc_id"), F.lit(" | "), F.col("title"), F.lit(" | "), F.col("section"),
                 F.lit("]\n"), F.col("chunk")).alias("index_text"),
        F.concat(F.col("doc_id"), F.lit(" § "), F.col("section"), F.lit(" — "), F.col("title"), synthetic)
        .alias("citation"),
        "doc_type", "failure_modes")


def natural_pieces(text: Column, size: int, overlap: int) -> Column:
    """Where to cut a text, as an array of (start, end) from 0, each piece at most ``size`` long.

    A piece ends at the last paragraph break of its second half, or else at the last line break,
    sentence end or space there, or else at full length.  The next one starts ``overlap``
    characters earlier, moved on to the next word.
    """
    length, least = F.length(text), size // 2

    def next_piece(found: Column, _: Column) -> Column:
        start = found["next"]
        window = text.substr(start + 1, F.lit(size))
        back = F.reverse(window)
        end = F.lit(size)
        for mark in reversed(BREAKS):
            # What follows the last mark in the window; marks in the first half don't count.
            after = F.instr(back, mark[::-1]) - 1
            end = F.when((after >= 0) & (after < size - least), size - after).otherwise(end)
        end = F.when(start + size >= length, length).otherwise(start + end)
        word = F.instr(text.substr(end - overlap + 1, F.lit(overlap)), " ")
        piece = F.struct(start.alias("start"), end.alias("end"))
        return F.when(start >= length, found).otherwise(F.struct(
            F.array_append(found["pieces"], piece).alias("pieces"),
            F.when(end >= length, length).otherwise(end - overlap + word).cast("int").alias("next")))

    most = F.ceil(length / (least - overlap)) + 1
    none = F.struct(F.array().cast("array<struct<start: int, end: int>>").alias("pieces"), F.lit(0).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), most), none, next_piece, lambda found: found["pieces"])


def chunk_recursive(valid: DataFrame, sections: DataFrame, size: int = CHUNK_SIZE,
                    overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Overlapping chunks that end where the text does: paragraph, line, sentence or word, in that order."""
    pieces = sections.select("tenant_id", "doc_id", "section_index", "section", "text",
                             F.explode(natural_pieces(F.col("text"), size, overlap)).alias("_piece"))
    start, end = F.col("_piece.start"), F.col("_piece.end")
    pieces = pieces.select("tenant_id", "doc_id", "section_index", "section", start.alias("_start"),
                           strip(F.col("text").substr(start + 1, end - start)).alias("chunk")).where("chunk != ''")
    w = Window.partitionBy("tenant_id", "doc_id").orderBy("section_index", "_start")
    pieces = pieces.withColumn("chunk_index", (F.row_number().over(w) - 1).cast("int"))
    meta = valid.select("tenant_id", "doc_id", "title", "doc_type", "data_class", "failure_modes")
    return _chunk_rows(pieces.join(meta, ["tenant_id", "doc_id"]))


def chunk_stats(chunks: DataFrame) -> DataFrame:
    """Documents, chunks and chunk lengths per tenant; the median is taken from the counts of each length."""
    documents = chunks.groupBy("tenant_id").agg(F.count_distinct("doc_id").alias("documents"))
    lengths = chunks.groupBy("tenant_id", F.length("text").alias("n")).agg(F.count("*").alias("c"))
    upto = Window.partitionBy("tenant_id").orderBy("n")
    lengths = lengths.withColumn("upto", F.sum("c").over(upto)).withColumn(
        "total", F.sum("c").over(Window.partitionBy("tenant_id")))
    upper_half = F.when(F.col("upto") > F.floor(F.col("total") / 2), F.col("n"))
    return documents.join(lengths.groupBy("tenant_id").agg(
        F.sum("c").alias("chunks"), F.min("n").cast("int").alias("min_chars"),
        F.min(upper_half).cast("int").alias("median_chars"), F.max("n").cast("int").alias("max_chars")), "tenant_id")


def docs_by_type(valid: DataFrame, chunks: DataFrame) -> DataFrame:
    per_doc = chunks.groupBy("tenant_id", "doc_id").agg(F.count(F.lit(1)).alias("_chunks"))
    j = valid.select("tenant_id", "doc_id", "doc_type").join(per_doc, ["tenant_id", "doc_id"], "left")
    return j.groupBy("tenant_id", "doc_type").agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("_chunks"), F.lit(0)).cast("bigint").alias("chunks"))


def tokens(text: Column) -> Column:
    """Lexical tokens: lower-cased maximal [a-z0-9] runs minus stop words."""
    raw = F.regexp_extract_all(F.lower(text), F.lit("([a-z0-9]+)"), F.lit(1))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(raw, lambda t: ~F.array_contains(stop, t))


def chunk_postings(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(postings, per-chunk lengths): postings are (tenant, chunk, term, tf)."""
    toks = chunks.select("tenant_id", "chunk_id", tokens(F.col("index_text")).alias("_tok"))
    lengths = toks.select("tenant_id", "chunk_id", F.size("_tok").alias("len"))
    postings = (toks.select("tenant_id", "chunk_id", F.explode("_tok").alias("term"))
                .groupBy("tenant_id", "chunk_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    return postings, lengths


def corpus_stats(chunks: DataFrame) -> DataFrame:
    postings, lengths = chunk_postings(chunks)
    tenant = lengths.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n_chunks"),
                                              F.avg("len").alias("avg_len"))
    terms = postings.groupBy("tenant_id", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("tf_total"))
    j = terms.join(tenant, "tenant_id")
    idf = F.log(F.lit(1.0) + (F.col("n_chunks") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return j.select("tenant_id", "term", "df", idf.alias("idf"), "tf_total", "n_chunks", "avg_len")


class Corpus:
    """Parsed documents, sections and chunks of one document table."""

    def __init__(self, docs: DataFrame):
        self.parsed = document_parse(docs)
        self.valid = valid_documents(docs)

    @property
    def sections(self) -> DataFrame:
        return doc_sections(self.valid)

    @property
    def chunks(self) -> DataFrame:
        return chunk_fixed(self.valid, self.sections)


# --- entry points over a folder of input tables -------------------------------------------

def document_parse_at(spark, root: str) -> DataFrame:
    return document_parse(Tables(spark, root).maint_docs)


def duplicate_documents_at(spark, root: str) -> DataFrame:
    return duplicate_documents(valid_documents(Tables(spark, root).maint_docs))


def manifest_diff_at(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return manifest_diff(valid_documents(t.maint_docs), t.doc_manifest)


def doc_sections_at(spark, root: str) -> DataFrame:
    return Corpus(Tables(spark, root).maint_docs).sections


def chunk_fixed_at(spark, root: str) -> DataFrame:
    return Corpus(Tables(spark, root).maint_docs).chunks


def chunk_stats_at(spark, root: str) -> DataFrame:
    return chunk_stats(Corpus(Tables(spark, root).maint_docs).chunks)


def docs_by_type_at(spark, root: str) -> DataFrame:
    c = Corpus(Tables(spark, root).maint_docs)
    return docs_by_type(c.valid, c.chunks)


def chunk_recursive_at(spark, root: str) -> DataFrame:
    c = Corpus(Tables(spark, root).maint_docs)
    return chunk_recursive(c.valid, c.sections)


def corpus_stats_at(spark, root: str) -> DataFrame:
    return corpus_stats(Corpus(Tables(spark, root).maint_docs).chunks)
