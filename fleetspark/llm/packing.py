"""Packing documents into fixed token windows by best-fit decreasing.

Overlong documents are first cut into full windows.  The remainders are placed from the
longest to the shortest, each in the open window with the least room that still holds it;
a segment tree over the remaining capacity finds that window.

Defined cases: a null or empty text is the end token alone; repeated rows are packed
each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetspark.session import ship_package

PIECES_PER_ROUND = 1 << 18  # pieces held in memory at a time; full rounds waste next to nothing
TOKENS_PER_ROUND = 1 << 24  # and their tokens, four bytes each
ROWS_PER_BATCH = 1 << 11
KNOWN_WORDS = 1 << 18  # words whose ids are kept for reuse at a time
_BLANK = re.compile(r"[ \n\t]+")
WORD_END = "</w>"
# How a vocabulary of lower-case words cuts texts: runs of letters, single digits, runs of other signs.
LOWER_WORDS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
_NUMBERS = r"\xb2\xb3\xb9\xbc-\xbe"  # signs like superscript two, which Python counts as word characters
_PIECE = re.compile(rf"[^\W\d_{_NUMBERS}]+|'(?:s|t|re|ve|m|ll|d)|[\d{_NUMBERS}]|(?:[^\w\t-\r \x85\xa0]|_)+")
# Outside these Latin, Cyrillic, Japanese and Chinese characters and signs, composing and lower-casing need the tokenizer.
_OTHER = re.compile("[^\x00-\u024f\u0400-\u0481\u048a-\u04ff\u2010-\u2027\u2030-\u205e\u20a0-\u20bf"
                    "\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5]")
_COLUMNS = ("doc_id long, start long, length long, ids array<int>, doc_tokens long, "
            "sequence_id long, offset long")


class RoomTree:
    """Counts of open windows by remaining capacity, as a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def tightest(self, need: int) -> int | None:
        """The least capacity of at least ``need`` that an open window has."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window number and offset of each piece, and the number of windows used."""
    tree, open_windows = RoomTree(capacity), [[] for _ in range(capacity + 1)]
    window, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        room = tree.tightest(need)
        if room is None:
            room, w, used = capacity, used, used + 1
        else:
            w = open_windows[room].pop()
            tree.add(room, -1)
        window[i], offset[i] = w, capacity - room
        if room > need:
            open_windows[room - need].append(w)
            tree.add(room - need, 1)
    return window, offset, used


class WordEncoder:
    """Token ids of whole texts, with the ids of words between blanks kept for reuse.

    Right for tokenizers that drop white space and never look across it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, list[int]] = {}

    def __call__(self, text: str) -> list[int]:
        words = _BLANK.split(text)
        new = list({w for w in words if w not in self.known})
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, list(set(words))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False) if new else []
        self.known.update((w, e.ids) for w, e in zip(new, found))
        return list(chain.from_iterable(map(self.known.__getitem__, words)))


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Token ids by bytes, a space standing for the end of a word; None if ids alone don't say how words are merged.

    Merging the neighbours whose joint token has the lowest id gives the tokenizer's own result if ids rise along
    the list of merges and every token is what its characters merge to.
    """
    found = json.loads(tokenizer_json)
    model = found["model"]
    if (any(found[part] != rule for part, rule in LOWER_WORDS.items()) or model["type"] != "BPE"
            or model["end_of_word_suffix"] != WORD_END or model["dropout"] or model["ignore_merges"]
            or any(token["normalized"] for token in found["added_tokens"])):
        return None
    signs = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in such files
    others = [b for b in range(256) if b not in signs]
    byte = {chr(b): b for b in signs} | {chr(256 + i): b for i, b in enumerate(others)}
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = {pair: i for i, pair in enumerate(merges)}
    vocab, last = model["vocab"], -1
    for start in (*byte, *(c + WORD_END for c in byte)):
        if start not in vocab:
            return None
        last = max(last, vocab[start])
    for i, pair in enumerate(merges):
        token = "".join(pair)
        parts = [*token.removesuffix(WORD_END)]
        if token.endswith(WORD_END):
            parts[-1] += WORD_END
        while len(parts) > 1:
            first, at = min((order.get(two, len(merges)), k) for k, two in enumerate(zip(parts, parts[1:])))
            if first > i:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if vocab[token] <= last:
            return None
        last = vocab[token]
    added = {token["content"] for token in found["added_tokens"]}
    return {bytes(byte[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END): i
            for token, i in vocab.items() if token not in added}


class LowerWordEncoder:
    """Token ids of whole texts by ``merge_ranks``; texts with unusual characters go to the tokenizer itself."""

    def __init__(self, tokenizer: Tokenizer, ranks: dict[bytes, int]):
        self.by_word = WordEncoder(tokenizer)
        # Looking for one special token, which the joined words never hold, is much faster than looking for none.
        self.merging = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks,
                                         special_tokens={"\n": max(ranks.values()) + 1})
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, text: str) -> np.ndarray | list[int]:
        if not text.isascii() and _OTHER.search(text) or any(token in text for token in self.added):
            return self.by_word(text)
        return self.merging.encode_to_numpy(" ".join(_PIECE.findall(text.lower())) + " ", disallowed_special=())


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1,
         by_word: bool = False) -> DataFrame:
    """One row per piece of a document: its token ids, where it starts, its window and its offset there.

    ``tokenizer_json`` is the content of a tokenizer file; ``by_word`` says that it drops
    white space and never looks across it, which makes encoding much cheaper.  Each
    partition packs its own documents, so nothing is shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((tokenizer_json, merge_ranks(tokenizer_json) if by_word else None))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        content, ranks = shared.value
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        words = LowerWordEncoder(tokenizer, ranks) if ranks else WordEncoder(tokenizer)
        first = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        held = 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal first, pieces, held
            out = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            window, offset, used = best_fit_decreasing(out["length"].to_numpy(np.int64), capacity)
            out["doc_id"] = out["doc_id"].astype("Int64")
            out["sequence_id"], out["offset"] = window + first, offset
            first, pieces, held = first + used, [], 0
            for at in range(0, len(out), ROWS_PER_BATCH):
                yield out.iloc[at:at + ROWS_PER_BATCH]

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                ids = words(text) if by_word else tokenizer.encode(text, add_special_tokens=False).ids
                ids = np.append(np.asarray(ids, dtype=np.int32), np.int32(end_id))
                for start in range(0, len(ids), capacity):
                    part = ids[start:start + capacity]
                    pieces.append((None if doc_id is None else int(doc_id), start, len(part), part, len(ids)))
                held += len(ids)
                if len(pieces) >= PIECES_PER_ROUND or held >= TOKENS_PER_ROUND:
                    yield from flush()
        if pieces:
            yield from flush()

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, _COLUMNS)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack with the word-level BPE vocabulary found in the folder TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return pack(docs, f.read(), by_word=True)


def packed_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, with a checksum in place of each piece's ids."""
    ship_package(spark)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(piece, dtype="<u4").tobytes()) for piece in ids], dtype="int64")

    pieces = pack_documents(spark.read.parquet(os.path.join(root, "documents.parquet")))
    return pieces.withColumn("ids", checksum("ids")).withColumnRenamed("ids", "ids_crc32")
