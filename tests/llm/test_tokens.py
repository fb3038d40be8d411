"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetspark.llm import tokens

# Made-up texts with awkward characters.
TEXTS = [None, "", " ", "a", "a  b\n\n\tc", "Grüße, naïve café — 12345 things!", "<|endoftext|> and <s> <0x41>", "a▁b",
         "日本語 текст 🙂🙂", "the cat sat on the mat", "the cat sat on the mat", "x" * 5000, "word " * 3000, " ​ é",
         "don't we'll \r\n end  "]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walk(text, a, b, a_bytes):
    """Groups of one text: lists of ids on both sides up to each common end."""
    if not text:
        return []
    left = [(i, len(a_bytes[i])) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        right.append((i, bytes([int(piece[3:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(p for _, p in right) != (" " + text).encode():
        return []
    groups, x, y, at, bt = [], [], [], 0, 0
    left, right = left[::-1], [(i, len(p)) for i, p in right][::-1]
    while left or right:
        if at <= bt:
            i, n = left.pop()
            x.append(i)
            at += n
        else:
            i, n = right.pop()
            y.append(i)
            bt += n
        if at == bt:
            groups.append((x, y))
            x, y = [], []
    return groups


def test_alignment_matches_a_plain_walk(spark, files, monkeypatch):
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    with open(files[0], encoding="utf-8") as f:
        byte_bpe = f.read()
    with open(files[1], "rb") as f:
        model = f.read()
    a_bytes = {i: t for t, i in tokens.byte_level_vocabulary(byte_bpe).items()}
    expected = {i: walk(t, a, b, a_bytes) for i, t in enumerate(TEXTS)}
    counts = Counter((x[-1], y[-1]) for groups in expected.values() for x, y in groups)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))

    rows = [(i, t, "kept", 7) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n long").repartition(3)
    for most in (tokens.BROADCAST_PAIRS, 0):  # both ways to join the counts
        monkeypatch.setattr(tokens, "BROADCAST_PAIRS", most)
        found = tokens.score_links(tokens.align_tokens(docs, byte_bpe, model)).collect()
        assert len(found) == len(TEXTS)
        for r in found:
            groups = expected[r.document.doc_id]
            linked = [(x[-1], y[-1]) for x, y in groups]
            assert r.document.groups == "kept"
            assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
            assert (r.n_a, r.n_b) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups))
            assert (r.n_groups, r.n_links) == (len(groups), len(groups))
            assert r.count_sum == sum(counts[p] for p in linked)
            assert r.n_best == sum(counts[p] == highest[p[1]] for p in linked)


def test_empty_table(spark, files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        empty = tokens.align_tokens(spark.createDataFrame([], "doc_id long, text string"), f.read(), g.read())
    assert tokens.score_links(empty).count() == 0
