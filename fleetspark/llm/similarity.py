"""Near-duplicate groups by an exact Jaccard join on word shingles.

A text's set holds its distinct shingles as 64-bit hashes; equal texts have one set.  Each
set's shingles are ordered from rare to common and a prefix is indexed: rare shingles one by
one, common ones in pairs within hashed classes.  A prefix that holds common shingles is
longer by one shingle per class, so two sets that are similar enough share a rare shingle or,
by the pigeonhole principle, a pair.  Keys that a single set holds are dropped at once.  Pairs
of sets that meet are compared by small sketches, and those that may be similar in full.

Sets that share an index key are first compared with one of them, the key's centre, twice
over: with the plainest set of the key, then with one drawn by hash, so that a set meets many
others of a large group under its keys.  It starts with the plainest of its centres and meets
the rest only where that leaves them apart.  Then all pairs that these links haven't joined are compared, so no link
between groups is lost.

Defined cases: a text without words has an empty set and is linked with nothing; a shorter
text than one shingle counts as one; repeated rows fall into one group; a group without
any ``doc_id`` has a null ``component_id``; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

from fleetspark.session import materialize, ship_package

SHINGLE = 5
STAR_ROUNDS = 2
SKETCH_WORDS = 16
SLOT_PAIRS = 500  # pairs of one set that are compared together
BROADCAST_IDS = 2_000_000  # more ids than that are joined by a shuffle
BUCKETS = 1 << 18  # width of the table that tells rare shingles from common ones
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles (A-Z lower-cased)."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = pd.util.hash_array(np.array(words, dtype=object), categorize=len(words) > 1000)
    n = min(SHINGLE, len(h))
    rolled = np.full(len(h) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        rolled = _mixed(rolled + h[i:len(h) - n + 1 + i])
    return np.unique(rolled)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the Jaccard similarity is at least 0.8, in whole numbers."""
    if 10 * min(len(a), len(b)) < 8 * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and 100 * shared >= 80 * (len(a) + len(b) - shared)


def size_edges(largest: int) -> list[int]:
    """Limits of size bands; similar sets lie in the same band or in neighbouring ones."""
    edges = [4]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 5 // 4 + 1)
    return edges


def _ranked(s: np.ndarray, counts: np.ndarray, common_from: float) -> tuple[np.ndarray, np.ndarray]:
    """The set from rare to common shingles, and which of them are common."""
    weight = counts[(s % np.uint64(BUCKETS)).astype(np.int64)]
    order = np.argsort(weight, kind="stable")
    return s[order], weight[order] >= common_from


def _prefix_keys(s: np.ndarray, common: np.ndarray, smaller: bool) -> np.ndarray:
    if len(s) < 4:
        return _mixed(s.sum(keepdims=True)).view(np.int64) if len(s) else np.zeros(0, dtype=np.int64)
    unshared = len(s) - ((8 * len(s) + 8) // 9 if smaller else (8 * len(s) + 9) // 10)
    if not common[:unshared + 1].any():  # the rarest shared shingle lies here and is rare in the other set too
        return np.sort(s[:unshared + 1].view(np.int64))
    edges, keys = size_edges(len(s)), []
    for band in (len(edges) - 2, len(edges) - 1):
        classes = max(1, edges[band] // 16)
        prefix = unshared + classes + 1
        head, many = s[:prefix], common[:prefix]
        keys.append(head[~many])
        often = head[many]
        kind = (often >> np.uint64(20)) % np.uint64(classes)
        by_kind = np.lexsort((often, kind))
        often, kind = often[by_kind], kind[by_kind]
        for gap in range(1, len(often)):
            together = kind[gap:] == kind[:-gap]
            if not together.any():
                break
            pair = _mixed(often[:-gap] + np.uint64(band)) + often[gap:]
            keys.append(_mixed(pair[together]))
    return np.unique(np.concatenate(keys)).view(np.int64)


def index_keys(s: np.ndarray, counts: np.ndarray, common_from: float, smaller: bool = False) -> np.ndarray:
    """Keys under which a set is indexed; sets of similarity 0.8 or more share one.

    The ``smaller`` set of such a pair has eight ninths of its shingles in the other, so
    the keys of a shorter prefix are enough on its side.
    Sets of fewer than four shingles are that similar only if they are equal.
    """
    return _prefix_keys(*_ranked(s, counts, common_from), smaller)


def parity_sketch(s: np.ndarray) -> np.ndarray:
    """Per class of hashes, whether an odd number of them is in the set, as bits of 64-bit words.

    Two sketches differ in no more bits than their sets have unshared shingles.
    """
    odd = np.bincount((s >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: zlib.compress((text or "").encode("utf-8", "replace"), 1))


@F.pandas_udf(BooleanType())
def texts_similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Whether two texts, as ``packed`` leaves them, are similar."""
    def unpacked(text: bytes) -> np.ndarray:
        return shingles(zlib.decompress(text).decode("utf-8"))

    last, known = None, None
    for left, right in batches:
        out = []
        for a, b in zip(left, right):
            if b != last:
                last, known = b, unpacked(b)
            out.append(similar(unpacked(a), known))
        yield pd.Series(out, dtype=bool)


def _new_sets(batch: pd.DataFrame, seen: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Id and shingles of every text that its task hasn't met before."""
    for set_id, text in zip(batch["set_id"].tolist(), batch["text"]):
        if set_id not in seen:
            seen.add(set_id)
            yield set_id, shingles(text)


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each bucket occur, over all texts; copies within a task count once."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = np.zeros(BUCKETS, dtype=np.int64), set()
        for batch in batches:
            for _, s in _new_sets(batch, seen):
                np.add.at(total, (s % np.uint64(BUCKETS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = texts.mapInPandas(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, found = np.zeros(BUCKETS, dtype=np.int64), rows.toPandas()
    table[found["bucket"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return table


def _described(texts: DataFrame) -> DataFrame:
    """Size, rare shingles, sketch and index keys of every set; the first ``n_short`` keys are those of the shorter prefix.

    A set occurs once for each task that met its text.
    """
    counts = _shingle_counts(texts)
    shared = texts.sparkSession.sparkContext.broadcast((counts, 4 * counts.mean() + 8))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for set_id, s in _new_sets(batch, seen):
                ranked, common = _ranked(s, *shared.value)
                keys, short = _prefix_keys(ranked, common, False), _prefix_keys(ranked, common, True)
                keys = np.concatenate([short, keys[~np.isin(keys, short)]])
                rows.append((set_id, len(s), int((~common).sum()), parity_sketch(s), len(short), keys))
            yield pd.DataFrame(rows, columns=["set_id", "n", "odd", "sketch", "n_short", "keys"])

    return materialize(texts.mapInPandas(
        run, "set_id long, n long, odd long, sketch array<long>, n_short int, keys array<long>"))


def _shared_keys(described: DataFrame) -> DataFrame:
    """Index rows (``key``, ``set_id``, ``n``, ``odd``, ``short``) of the keys that several sets hold, one by its shorter prefix.

    Most keys belong to one set, so rows are shuffled once, by key, and those keys are dropped where they arrive.
    """
    same = Window.partitionBy("key")
    return materialize(described.select("set_id", "n", "odd", "n_short", F.posexplode("keys").alias("at", "key"))
                       .select("key", "set_id", "n", "odd", (F.col("at") < F.col("n_short")).alias("short"))
                       .withColumn("low", F.min("set_id").over(same)).withColumn("high", F.max("set_id").over(same))
                       .withColumn("any_short", F.max("short").over(same))
                       .where("low <> high and any_short").drop("low", "high", "any_short").distinct())


def connected(links: DataFrame) -> DataFrame:
    """Component of each linked ``set_id``: the smallest id it reaches over ``a``-``b`` links."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("set_id")).agg(F.least(F.min("b"), F.col("set_id")).alias("c")))
    while True:
        near = both.join(labels.select(F.col("set_id").alias("b"), "c"), "b").groupBy("a").agg(F.min("c").alias("m"))
        step = (labels.join(near, labels["set_id"] == near["a"])
                .select("set_id", F.col("c").alias("old"), F.least("c", "m").alias("m")))
        jump = labels.select(F.col("set_id").alias("m"), F.col("c").alias("further"))
        new = materialize(step.join(jump, "m", "left")
                          .select("set_id", "old", F.least("m", F.coalesce("further", "m")).alias("c")))
        labels = new.select("set_id", "c")
        if new.where("c <> old").isEmpty():
            return labels


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar: first by their sketches, then in full."""
    left, right = (sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"),
                               F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    likely = materialize(pairs.distinct().join(left, "a").join(right, "b")
                         .where(_may_be_similar("n_a", "n_b", "sketch_a", "sketch_b")).select("a", "b"))
    needed = materialize(likely.select(F.col("a").alias("set_id")).union(likely.select("b")).distinct())
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    # Both sides read the texts, compressed, from one shuffle by set_id.  A set that meets many others does so in
    # several slots, so that no task compares all of them.
    found = (texts.join(needed, "set_id", "left_semi").select("set_id", packed("text").alias("text"))
             .groupBy("set_id").agg(F.min("text").alias("text")))
    slots = likely.groupBy("b").agg(F.ceil(F.count("*") / SLOT_PAIRS).alias("slots"))
    dealt = materialize(likely.join(slots, "b").select("a", "b", F.expr("pmod(xxhash64(a), slots)").alias("slot")))
    left = dealt.join(found.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
    right = (dealt.select("b", "slot").distinct()
             .join(found.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return materialize(left.join(right, ["b", "slot"]).where(texts_similar("text_a", "text_b")).select("a", "b"))


def _may_be_similar(n: str, m: str, sketch: str, other: str) -> Column:
    """Sets of similarity 0.8 have at most a ninth of their shingles unshared; most pairs fail that by their sketches."""
    unshared = sum(F.bit_count(F.get(sketch, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(SKETCH_WORDS))
    return 9 * unshared <= F.col(n) + F.col(m)


def _in_components(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose sets the links found so far leave in different components."""
    left, right = (labels.select(F.col("set_id").alias(side), F.col("c").alias(f"c_{side}")) for side in "ab")
    return (pairs.join(left, "a", "left").join(right, "b", "left")
            .where(F.coalesce("c_a", "a") != F.coalesce("c_b", "b")).select("a", "b"))


def mixed_keys(index: DataFrame) -> DataFrame:
    """Keys whose sets lie in several components ``c``; of keys with the same sets, one is enough to compare them all.

    Near copies share many shingles, so most of their keys hold the same sets.
    """
    members = F.bit_xor(F.xxhash64("set_id", "short"))
    groups = index.groupBy("key").agg(F.min("c").alias("c1"), F.max("c").alias("c2"), F.count("*").alias("size"),
                                      members.alias("members"))
    return groups.where("c1 <> c2").groupBy("size", "members").agg(F.min("key").alias("key")).select("key")


def set_components(described: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Components (``set_id``, ``c``) of all linked sets."""
    fits = "10 * least(n, m) >= 8 * greatest(n, m)"
    index = _shared_keys(described).withColumn("c", F.col("set_id"))
    links = None
    for turn in range(STAR_ROUNDS):
        # The first centre of a key is the set with the fewest rare shingles: of many edited copies, the plainest.
        # Edited copies may be unlike it and yet link with each other, so later centres differ from key to key.
        order = F.xxhash64("set_id", "key") if turn else F.col("odd")
        centre = F.min(F.struct(order.alias("order"), F.col("set_id").alias("b"), F.col("n").alias("m"),
                                F.col("c").alias("d"), "odd"))
        centres = (index.groupBy("key").agg(centre.alias("s"), F.min("c").alias("c1"), F.max("c").alias("c2"))
                   .where("c1 <> c2").select("key", "s.b", "s.m", "s.d", F.col("s.odd").alias("plain")))
        index = materialize(index.join(centres, "key"))
        pairs = materialize(index.where("c <> d").where(fits).select(F.col("set_id").alias("a"), "b", "plain").distinct())
        first = pairs.groupBy("a").agg(F.min(F.struct("plain", "b")).alias("s")).select("a", "s.b")
        found = _verified(first, sets, texts)
        links = found if links is None else links.union(found)
        others = _in_components(pairs.join(first, ["a", "b"], "left_anti"), connected(links))
        links = links.union(_verified(others, sets, texts))
        labels = connected(links)
        # A centre has met all sets of its key and is done there.
        index = (index.where("set_id <> b").select("key", "set_id", "n", "odd", "short").join(labels, "set_id", "left")
                 .withColumn("c", F.coalesce("c", "set_id")))
    # What the stars left apart: pairs under one key whose sets lie in different components.
    apart = materialize(index.join(mixed_keys(index), "key", "left_semi").join(sets.select("set_id", "sketch"), "set_id"))
    other = apart.select("key", F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("c").alias("d"),
                         F.col("sketch").alias("other_sketch"))
    rest = (apart.where("short").join(other, "key").where("(n < m or n = m and set_id < b) and c <> d").where(fits)
            .where(_may_be_similar("n", "m", "sketch", "other_sketch")))
    more = _verified(rest.select(F.greatest("set_id", "b").alias("a"), F.least("set_id", "b").alias("b")),
                     sets, texts)
    return labels if more.isEmpty() else connected(links.union(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each row as ``document``, with ``n_shingles`` and ``component_id``.

    The latter is the smallest ``doc_id`` of the near-duplicate group.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.xxhash64("text").alias("set_id"), "text")
    described = _described(texts)
    sets = materialize(described.select("set_id", "n", "sketch").dropDuplicates(["set_id"]))
    labels = set_components(described, sets, texts)
    first = docs.groupBy(F.xxhash64("text").alias("set_id")).agg(F.min("doc_id").alias("first_id"))
    placed = (first.join(sets.select("set_id", F.col("n").alias("n_shingles")), "set_id").join(labels, "set_id", "left")
              .withColumn("c", F.coalesce("c", "set_id")))
    smallest = placed.groupBy("c").agg(F.min("first_id").alias("component_id"))
    found = materialize(placed.join(smallest, "c").select("set_id", "n_shingles", "component_id"))
    group = F.when(F.col("n_shingles") == 0, F.col("document.doc_id")).otherwise(F.col("component_id"))
    return (docs.select(F.struct("*").alias("document"), F.xxhash64("text").alias("set_id"))
            .join(found, "set_id", "left").select("document", "n_shingles", group.alias("component_id")))


def document_groups_at(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text")
    return near_duplicates(docs).select("document.doc_id", "n_shingles", "component_id")
