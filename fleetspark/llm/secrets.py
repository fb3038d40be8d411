"""Secret scan: fixed patterns plus a linear-chain conditional random field.

Three patterns find assignments, access keys and long hexadecimal runs.  The random field
tags tokens as secret begin, inside or outside by their shape, the word before them and
how common such tokens are in the text; Viterbi decoding picks the tags.  It learns from
tokens the patterns marked in a bounded sample and finds secrets of like shape elsewhere.

Only tokens of 12 or more characters with a letter and a digit can be secrets, so a chain
may be cut at any other word without changing the best tags.

Defined cases: a null text is empty; a text without secrets has no spans; repeated rows
are scanned each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.session import ship_package

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_OUT, _BEGIN, _IN = 0, 1, 2

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans the fixed patterns find, by start, then kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def chains(text: str) -> list[list[tuple[int, int]]]:
    """Candidate tokens; those with nothing but punctuation or a space between form one chain."""
    out: list[list[tuple[int, int]]] = []
    for m in _TOKEN.finditer(text):
        token = m[0]
        if not (any(c.isdigit() for c in token) and any(c.isalpha() for c in token)):
            continue
        if out and m.start() - out[-1][-1][1] <= 2:
            out[-1].append(m.span())
        else:
            out.append([m.span()])
    return out


def features(text: str, span: tuple[int, int], share: float) -> list[str]:
    start, end = span
    token = text[start:end]
    classes = "".join(n for n, p in (("a", r"[a-z]"), ("A", r"[A-Z]"), ("0", r"\d"), ("-", r"[+/_=-]"))
                      if re.search(p, token))
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
    before = re.findall(r"[A-Za-z]+", text[max(0, start - 30):start])
    return ["bias", f"classes={classes}", f"length={min(len(token) // 8, 8)}",
            f"turns={min(8 * turns // len(token), 4)}", f"before={before[-1].lower() if before else ''}",
            f"dense={share > 0.01}"]


class TokenField:
    """Weights of the conditional random field: per feature and tag, and per pair of tags."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {"bias": np.array([1.0, 0.0, 0.0])}
        self.moves = np.zeros((3, 3))
        self.first = np.array([0.0, 0.0, -1e9])  # nothing can be inside before a begin
        self.moves[_OUT, _IN] = -1e9

    def scores(self, chain: list[list[str]]) -> np.ndarray:
        return np.array([sum((self.weights[f] for f in fs if f in self.weights), np.zeros(3)) for fs in chain])

    def learn(self, chain: list[list[str]], tags: list[int], rate: float) -> None:
        """One gradient step on the log-likelihood, by the forward-backward sums."""
        s = self.scores(chain)
        ahead, back = np.zeros_like(s), np.zeros_like(s)
        ahead[0] = s[0] + self.first
        for i in range(1, len(s)):
            ahead[i] = s[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.moves, axis=0)
        for i in range(len(s) - 2, -1, -1):
            back[i] = np.logaddexp.reduce(self.moves + s[i + 1] + back[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        for i, fs in enumerate(chain):
            step = -np.exp(ahead[i] + back[i] - total)
            step[tags[i]] += 1
            for f in fs:
                self.weights[f] = self.weights.get(f, np.zeros(3)) + rate * step
            if i:
                pair = -np.exp(ahead[i - 1][:, None] + self.moves + s[i] + back[i] - total)
                pair[tags[i - 1], tags[i]] += 1
                self.moves += rate * pair

    def decode(self, chain: list[list[str]]) -> list[int]:
        """The best tags, by Viterbi; ties go to outside."""
        s = self.scores(chain)
        best, came = s[0] + self.first, []
        for row in s[1:]:
            paths = best[:, None] + self.moves
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(came):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def _described(text: str) -> list[tuple[list[tuple[int, int]], list[list[str]]]]:
    found = chains(text)
    share = sum(e - s for c in found for s, e in c) / max(len(text), 1)
    return [(c, [features(text, span, share) for span in c]) for c in found]


def fit(texts: list[str], epochs: int = 5, rate: float = 0.1) -> TokenField:
    """Learn from tokens that the patterns mark (begin or inside) or pass over (outside)."""
    field, examples = TokenField(), []
    for text in texts:
        marked = pattern_spans(text)
        for spans, described in _described(text):
            tags, last = [], None
            for start, end in spans:
                hit = next((m for m in marked if m[1] < end and start < m[2]), None)
                tags.append(_OUT if hit is None else _IN if hit == last else _BEGIN)
                last = hit
            examples.append((described, tags))
    for _ in range(epochs):
        for described, tags in examples:
            field.learn(described, tags, rate)
    return field


def secret_spans(text: str, field: TokenField) -> list[Span]:
    """Pattern spans, and the model's spans that don't overlap one of them."""
    base = pattern_spans(text)
    extra: list[Span] = []
    for spans, described in _described(text):
        for (start, end), tag in zip(spans, field.decode(described)):
            if tag == _IN and extra and extra[-1][2] >= start - 2:
                extra[-1] = ("model", extra[-1][1], end)
            elif tag != _OUT:
                extra.append(("model", start, end))
    extra = [e for e in extra if not any(b[1] < e[2] and e[1] < b[2] for b in base)]
    return sorted(base + extra, key=lambda s: (s[1], KINDS.index(s[0])))


def training_texts(docs: DataFrame, max_rows: int = 2000, max_chars: int = 20000) -> list[str]:
    """At most ``max_rows`` texts with candidate tokens, chosen by a hash of the text, for fitting only."""
    rows = (docs.select("text").where(F.length("text") <= max_chars)
            .where(F.col("text").rlike("[A-Za-z0-9+/_=-]{12}") & F.col("text").rlike("[0-9]"))
            .orderBy(F.xxhash64("text"), "text").limit(max_rows).collect())
    return [r.text for r in rows]


def spans_of(docs: DataFrame, field: TokenField, text: Column) -> Column:
    """Array of (kind, start, end) per text; positions count code points, ends are exclusive."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t or "", shared.value)]
                             for t in batch], dtype=object)

    return scan(text)


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; all rows and columns stay."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(fit(training_texts(docs)))

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for text in batch:
                parts, at = [], 0
                for _, start, end in secret_spans(text or "", shared.value):
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                out.append("".join([*parts, text[at:]]) if parts else text)
            yield pd.Series(out, dtype=object)

    return docs.withColumn("text", clean("text"))


def document_secrets_at(spark: SparkSession, root: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text")
    found = docs.select("doc_id", spans_of(docs, fit(training_texts(docs)), F.col("text")).alias("s"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("s", lambda s: s.kind != "model")), 256).alias("base_sha256"),
                        joined(F.col("s")).alias("spans"))
