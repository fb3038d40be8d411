"""Repair of conversations: blank, repeated, cut-off and wrongly attributed turns.

A sound conversation is an optional system turn followed by pairs of user and assistant turns.
The turns are aligned with that pattern at every feasible length by weighted edits: keep a turn,
give it another role, delete it, insert an empty one.  Only cells within the best cost found so
far are worked out, and the cheapest alignment is traced back into an audit, one letter per edit
(K, R, D, I); of equally cheap ones the audit that sorts first is taken.

Long conversations are aligned block by block.  A block gives the best audit for each place in
the pattern at which it may begin and end, and these are chained, so time grows with the number
of turns and not with its square.

Defined cases: turns are ordered by number, nulls first, then by role and text; a null text is
blank and a null role fits nowhere; repeated rows are duplicates; an empty table gives an empty
result; rows without ``conv_id`` form one conversation.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import ship_package

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLOCK_TURNS = 16
WHITE_SPACE = " \t\n\x0b\f\r"
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"  # places in the pattern: the letter before them
_NO_WAY = 1 << 60


# ---- alignment of one conversation, written as a letter per turn ----
# A turn is the initial of its role (? if it is none of s, u, a), upper case (!) if it is cut off, x if it must go.

def pattern(place: str, length: int) -> list[str]:
    """The strings of this length that may follow a place in the pattern."""
    pairs = "au" if place == USER else "ua"
    found = [(pairs * (length // 2 + 1))[:length]]
    if place == START and length:
        found.append((SYSTEM + pairs * (length // 2 + 1))[:length])
    return found


def edits(turn: str, letter: str) -> tuple[int, str]:
    """The cheaper of keeping a turn as this letter of the pattern and giving it that role."""
    if turn.lower() == letter:
        return 0, "K"
    return (_NO_WAY, "") if letter == SYSTEM else (REROLE, "R")


def align(turns: str, target: str, limit: int, last: bool) -> tuple[int, str] | None:
    """Least cost and first audit of turning ``turns`` into ``target``, or None beyond ``limit``.

    Costs leave out what each cut-off turn costs in any case.  Inserted turns stand at the end only in a last block.
    """
    n, m = len(turns), len(target)
    cut_off = sum(map(is_cut_off, turns))

    def least(shift: int) -> int:
        """What it costs at least to be so many turns ahead of the target."""
        cheap = min(shift, cut_off)
        return -shift * INSERT if shift < 0 else cheap * (DELETE - CUT_OFF) + (shift - cheap) * DELETE

    band = [d for d in range(-m, n + 1) if least(d) + least(n - m - d) <= limit]
    if not band:
        return None
    low, high = band[0], band[-1]
    rest = [[_NO_WAY] * (m + 2) for _ in range(n + 2)]  # rest[i][j]: from turn i and letter j to both ends
    for i in range(n, -1, -1):
        here, below = rest[i], rest[i + 1]
        drop = 0 if i == n else DELETE - CUT_OFF * is_cut_off(turns[i])
        for j in range(min(m, i - low), max(0, i - high) - 1, -1):
            if i == n:
                here[j] = 0 if j == m else here[j + 1] + INSERT if last else _NO_WAY
                continue
            best = below[j] + drop
            if j < m:
                insert = INSERT if target[j] != SYSTEM else _NO_WAY
                best = min(best, here[j + 1] + insert, below[j + 1] + edits(turns[i], target[j])[0])
            here[j] = best
    if rest[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):
        left = rest[i][j]
        if i < n and left == rest[i + 1][j] + DELETE - CUT_OFF * is_cut_off(turns[i]):
            audit.append("D")
            i += 1
        elif j < m and target[j] != SYSTEM and left == rest[i][j + 1] + INSERT:
            audit.append("I")
            j += 1
        else:
            audit.append(edits(turns[i], target[j])[1])
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)


def is_cut_off(turn: str) -> bool:
    return turn < "a" and turn != "?"


@functools.lru_cache(maxsize=1 << 14)
def align_block(turns: str, place: str, end: str, last: bool) -> tuple[int, str] | None:
    """The best way from one place in the pattern to another over these turns, of every feasible length."""
    n, limit = len(turns), 8
    most = DELETE * n + 3 * INSERT  # deleting every turn and inserting what leads to the end
    while True:
        best = None
        for length in sorted(range(n + limit // INSERT + 2), key=lambda length: abs(n - length)):
            for target in pattern(place, length):
                if (target[-1:] or place) == end:
                    found = align(turns, target, best[0] if best else limit, last)
                    best = min(filter(None, (best, found)), default=None)
        if best or limit >= most:
            return best
        limit *= 2


@functools.lru_cache(maxsize=1 << 14)
def repair(turns: str) -> tuple[int, str]:
    """Cost and audit of a whole conversation."""
    stay = turns.replace("x", "")
    blocks = [stay[i:i + BLOCK_TURNS] for i in range(0, len(stay), BLOCK_TURNS)]
    rest = [{START: 0, ASSISTANT: 0}]  # a conversation ends empty or after an assistant's turn
    for k, block in enumerate(reversed(blocks)):
        ways = {}
        for place in (START, SYSTEM, USER, ASSISTANT):
            found = [align_block(block, place, end, k == 0) for end in rest[-1]]
            costs = [way[0] + rest[-1][end] for way, end in zip(found, rest[-1]) if way]
            if costs:
                ways[place] = min(costs)
        rest.append(ways)
    audit, place = [], START
    for k, block in enumerate(blocks):
        after = rest[len(blocks) - k - 1]
        options = []
        for end, cost in after.items():
            way = align_block(block, place, end, k == len(blocks) - 1)
            if way and way[0] + cost == rest[len(blocks) - k][place]:
                options.append((way[1], end))
        letters, place = min(options)
        audit.append(letters)
    # Turns that must go are deleted as early as the order of turns allows, which sorts first.
    edits_left, full = "".join(audit), []
    at = 0
    for turn in turns:
        if turn == "x":
            full.append("D")
            continue
        while edits_left[at] == "I":
            full.append("I")
            at += 1
        full.append(edits_left[at])
        at += 1
    cost = rest[-1][START] + CUT_OFF * sum(map(is_cut_off, stay)) + DELETE * turns.count("x")
    return cost, "".join(full) + edits_left[at:]


# ---- tables of conversations ----

def in_order(*first: str) -> list[Column]:
    """Order of turns: by number, then role, then text, of which a digest is enough beyond its first characters."""
    return [*(F.col(c) for c in first), F.col("turn").asc_nulls_first(), F.col("role"),
            F.substring("text", 1, 32), F.md5("text")]


def judge(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of (conv_id, turn, role, text) rows: faults, repair cost and audit.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns count under their first
    fault; ``illegal`` counts neighbours that the pattern doesn't allow.
    """
    ship_package(turns.sparkSession)

    @F.arrow_udf("cost long, audit string")
    def repaired(found: pa.Array) -> pa.Array:
        ways = [repair(t) for t in found.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([c for c, _ in ways], pa.int64()),
                                           pa.array([a for _, a in ways], pa.string())], ["cost", "audit"])

    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    last = F.substring(bare, -1, 1)
    rows = turns.select(
        "conv_id", "turn", "role", F.substring("text", 1, 32).alias("head"), F.md5("text").alias("digest"),
        F.when(F.coalesce(bare, F.lit("")) == "", "blank")
        .when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
        F.coalesce(F.substring("role", 1, 1), F.lit("?")).alias("initial"))
    order = [F.col("turn").asc_nulls_first(), "role", "head", "digest"]
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(*order)
    line = Window.partitionBy("conv_id").orderBy(*order)
    repeated = (F.row_number().over(seen) > 1) & (F.coalesce("fault", F.lit("")) != "blank")
    rows = (rows.withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
            .withColumn("at", F.row_number().over(line))
            .withColumn("pair", F.concat(F.lag("initial").over(line), "initial")))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
              .when(F.col("fault") == "truncated", F.translate(known, "sua?", "SUA!")).otherwise(known))
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    letters = F.array_sort(F.collect_list(F.struct("at", letter.alias("letter"))))
    return (rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *counts, F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(letters, lambda s: s["letter"]), "").alias("letters"))
        .withColumn("_way", repaired("letters")).select("*", "_way.*").drop("letters", "_way"))


def repaired_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns that ``judge`` leaves: (conv_id, position, edit, role, text), each conversation in order in one partition.

    Inserted turns have an empty text.  A task reads a conversation's turns one after the other and keeps only its audit.
    """
    kind = turns.schema["conv_id"].dataType
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), "role", "text")
    audits = judged.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                           F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = None
        for batch in batches:
            found: list[tuple] = []
            for key, part, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "part", "role", "text"))):
                if part == 0:
                    steps = Steps(key, text)
                    found += steps.inserted()
                else:
                    found += steps.turn(role, text)
            columns = list(zip(*found)) or [[]] * 5
            types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["key", "position", "edit", "role", "text"])

    return (rows.unionByName(audits).repartition("conv_id").sortWithinPartitions(*in_order("conv_id", "part"))
            .select(F.col("conv_id").cast("string").alias("key"), "part", "role", "text")
            .mapInArrow(run, "key string, position long, edit string, role string, text string")
            .select(F.col("key").cast(kind).alias("conv_id"), "position", "edit", "role", "text"))


class Steps:
    """Applies one conversation's audit to its turns as they come."""

    def __init__(self, key: str | None, audit: str):
        self.key, self.audit, self.at, self.position, self.before = key, audit, 0, 0, START

    def keep(self, edit: str, role: str, text: str) -> tuple:
        self.before = role[0]
        self.position += 1
        return self.key, self.position, edit, role, text

    def next_role(self) -> str:
        return "assistant" if self.before == USER else "user"

    def inserted(self) -> Iterator[tuple]:
        """Turns that the audit inserts before the next one."""
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            yield self.keep("I", self.next_role(), "")

    def turn(self, role: str | None, text: str | None) -> Iterator[tuple]:
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            yield self.keep(edit, role if edit == "K" else self.next_role(), text)
        yield from self.inserted()
