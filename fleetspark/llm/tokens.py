"""Alignment of two tokenizers' tokens over the same texts, and how often their tokens meet.

Both tokenizers cut the bytes of a text.  Wherever a token of each ends at the same byte the
text falls into groups, and the two tokens that end there are linked.  Per batch of texts all
of this runs on Arrow columns: token lists are flattened, byte lengths summed up to ends, the
ends of both sides hash-joined, and linked pairs counted per text.  Spark adds up the counts.

Defined cases: a null or empty text has no tokens, nor has one that either tokenizer doesn't
reproduce byte for byte (the second writes a space for U+2581); repeated rows each count;
an empty table gives an empty result; other columns stay as they are.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.session import materialize, ship_package

SLICE_BYTES = 1 << 21  # text whose tokens are held at a time; a longer text is held alone
BROADCAST_PAIRS = 1 << 20  # pair counts up to here are sent to every executor, more are joined by shuffle
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ALIGNED = ("n_a long, n_b long, n_groups long, groups string, "
            "links array<struct<a: int, b: int, n: long>>")
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])


def byte_level_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary, without its special tokens.

    Such files write printable Latin-1 bytes as themselves and number the others from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    code = {chr(b): b for b in plain}
    code |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(0x100)) - set(plain)))}
    parsed = json.loads(tokenizer_json)
    special = {t["content"] for t in parsed["added_tokens"]}
    return {bytes(code[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}


class Aligner:
    """Tokens of both vocabularies over slices of texts, as Arrow columns."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        ranks = byte_level_vocabulary(byte_bpe)  # ids follow the order of merges, so they serve as ranks
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(pieces)]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())
        self.n_ids = max(len(a_bytes), len(b_bytes))
        self.words = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.n_ids)], pa.string())

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """One row per text with the columns of ``_ALIGNED``."""
        plain = pc.fill_null(texts, "").to_pylist()
        spaced = [f" {t}" for t in plain]
        a = pa.array([self.a.encode_ordinary(s) if t else [] for s, t in zip(spaced, plain)], pa.list_(pa.int32()))
        b = pa.array(self.b.encode(plain, num_threads=1), pa.list_(pa.int32()))
        whole = pa.array([s.encode() for s in spaced], pa.binary())
        same = pc.and_(pc.equal(joined_bytes(a, self.a_bytes), whole), pc.equal(joined_bytes(b, self.b_bytes), whole))
        found = self.align(a.filter(same), b.filter(same))
        at = np.cumsum(same.to_numpy(zero_copy_only=False)) - 1
        none = pa.scalar(len(found), pa.int64())
        empty = pa.array([{"n_a": 0, "n_b": 0, "n_groups": 0, "groups": "", "links": []}], found.type)
        return pa.concat_arrays([found, empty]).take(pc.if_else(same, pa.array(at, pa.int64()), none))

    def align(self, a: pa.ListArray, b: pa.ListArray) -> pa.StructArray:
        """Groups and links of texts whose tokens have the same bytes on both sides."""
        a_ids, b_ids = pc.list_flatten(a), pc.list_flatten(b)
        a_text = pc.list_parent_indices(a).to_numpy()
        # Every text has as many bytes on both sides, so the running sum over the whole slice
        # is the same number exactly where text and byte offset are the same.
        ends = [pc.cumulative_sum(pc.binary_length(side.take(ids)).cast(pa.int64()))
                for side, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))]
        met = pa.table({"end": ends[0], "i": np.arange(len(a_ids))}).join(
            pa.table({"end": ends[1], "j": np.arange(len(b_ids))}), "end", join_type="inner", use_threads=False)
        i, j = np.sort(met["i"].to_numpy()), np.sort(met["j"].to_numpy())
        text = a_text[i]
        n_a, n_b = (pc.list_value_length(side).cast(pa.int64()) for side in (a, b))
        n_groups = pa.array(np.bincount(text, minlength=len(a)).astype(np.int64))

        # A group's first-side tokens, then its second-side tokens, each followed by its mark.
        a_group = np.repeat(np.arange(len(i)), np.diff(i, prepend=-1))
        b_group = np.repeat(np.arange(len(j)), np.diff(j, prepend=-1))
        a_mark, b_mark = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_mark[i], b_mark[j] = 1, 2
        b_mark[np.cumsum(n_b.to_numpy()) - 1] = 3
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        order[np.arange(len(a_ids)) + np.concatenate([[0], j + 1])[a_group]] = a_ids.to_numpy() + self.n_ids * a_mark
        order[np.arange(len(b_ids)) + (i + 1)[b_group]] = b_ids.to_numpy() + self.n_ids * b_mark
        starts = np.concatenate([[0], np.cumsum(n_a.to_numpy() + n_b.to_numpy())]).astype(np.int32)
        groups = pc.binary_join(pa.ListArray.from_arrays(starts, self.words.take(pa.array(order))), "")

        counts = (pa.table({"text": text, "a": a_ids.take(pa.array(i)), "b": b_ids.take(pa.array(j))})
                  .group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")])
                  .sort_by("text").combine_chunks())
        per_text = np.bincount(counts["text"].to_numpy(), minlength=len(a))
        link = pa.StructArray.from_arrays([column_of(counts, "a"), column_of(counts, "b"),
                                           column_of(counts, "count_all")], fields=list(_LINK))
        links = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32), link)
        return pa.StructArray.from_arrays([n_a, n_b, n_groups, groups, links],
                                          ["n_a", "n_b", "n_groups", "groups", "links"])


def joined_bytes(ids: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    """The bytes of each list's tokens, put together."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, vocabulary.take(ids.values)), b"")


def column_of(table: pa.Table, name: str) -> pa.Array:
    column = table[name]
    return column.chunk(0) if column.num_chunks else pa.array([], column.type)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of about ``SLICE_BYTES`` each."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(size) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


@functools.lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_bpe, piece_model)


def align_tokens(docs: DataFrame, byte_bpe: str, piece_model: bytes) -> DataFrame:
    """Each row as ``document``, with its token groups and links between the two vocabularies.

    ``byte_bpe`` is the content of a byte-level BPE tokenizer file (A), ``piece_model`` that of
    a sentence-piece model (B), which puts a space before each text; A gets the same space.
    ``groups`` reads ``a1,a2|b1;a3|b2``: ids of A, then of B, group by group.  ``links`` counts
    the pairs of ids that end together in this text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast((byte_bpe, piece_model))

    @F.arrow_udf(_ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(*files.value)
        for texts in batches:
            for part in slices(texts):
                yield aligner(part)

    return (docs.select(F.struct("*").alias("document"), aligned(F.col("text").cast("string")).alias("_found"))
            .select("document", "_found.*"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add how common each row's links are over all rows.

    ``n_links`` counts the links, ``count_sum`` adds up how often each link's pair occurs in
    the whole table, and ``n_best`` counts links whose pair is the most frequent one of its
    second-side token (ties included).
    """
    stored = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()))
    links = stored.select("_row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = materialize(counts.join(highest, "b").withColumn("best", F.col("count") == F.col("highest")))
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    totals = links.join(pairs, ["a", "b"]).groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return (stored.drop("links").join(totals, "_row", "left").drop("_row")
            .na.fill(0, ["n_links", "n_best", "count_sum"]))


def document_token_links_at(spark: SparkSession, root: str) -> DataFrame:
    """Alignment figures of every document, with a checksum in place of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_bpe = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text")
    aligned = align_tokens(docs, byte_bpe, piece_model).select(
        "document.doc_id", "n_a", "n_b", "n_groups", "links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                       "groups_sha256")
