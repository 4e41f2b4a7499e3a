"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system message followed by turns of a user and an
assistant.  Every message is kept, given another role or deleted, and empty messages may be inserted, each
at a cost; the cheapest edits are found from the end of the conversation to its start.

What remains to be paid depends on the role expected next, so it is a vector of four costs.  Without their
common part only a few such vectors exist.  Tables built once hold, for each vector and each
possible block of ``BLOCK`` messages, the vector before the block and the cost added, so a block takes one lookup.
The edits are then read off from the first block to the last, expanding each block, as only the costs of
the rest tell which of several equally cheap edits may come first.

Spark sorts a conversation's messages twice over: short marks (one byte is kept of each), from which the edits
follow, and then the texts, which pass through one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4  # messages
KEEP_CUT_OFF, REROLE, INSERT, DELETE = 1, 2, 2, 3  # costs; keeping a whole message is free

# A message's mark: one that must go, else its role and whether it is cut off; the last mark fills up the first block.
GONE, FILLER = 0, 9
_ROLES = "uas"  # 1, 2, 3 and 4 for any other role; 4 more if cut off
MARKS = 10

# What a conversation's role initials may be so far: nothing, s, ..u, ..a; and what each may go on with.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_AFTER = {"u": _USER, "a": _ASSISTANT}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_AT_END = (0, 2 * INSERT, INSERT, 0)


def _kept(state: int, mark: int) -> int | None:
    """The state after a message that is kept, if its role fits."""
    role = (mark - 1) % 4
    if mark in (GONE, FILLER) or role == 3:
        return None
    if _ROLES[role] == "s":
        return _SYSTEM if state == _START else None
    return _NEXT[state] if _AFTER[_ROLES[role]] == _NEXT[state] else None


def _choices(state: int, mark: int, after: tuple[int, ...]) -> list[tuple[str, int, int | None]]:
    """Edits of a message other than insertions before it, in the order of their letters: letter, cost with all that follows, next state."""
    late = KEEP_CUT_OFF if mark > 4 else 0
    out = [("D", DELETE + after[state], state)]
    if (to := _kept(state, mark)) is not None:
        out.append(("K", late + after[to], to))
    if mark != GONE:
        out.append(("R", REROLE + late + after[_NEXT[state]], _NEXT[state]))
    return out


def _before(mark: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from before a message on, given those from after it."""
    if mark == FILLER:
        return after
    costs = [min(c for _, c, _ in _choices(q, mark, after)) for q in range(4)]
    for _ in range(3):  # an insertion may follow another
        costs = [min(c, INSERT + costs[_NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


@cache
def tables() -> tuple[dict[tuple[int, ...], int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The vectors' numbers, and for single marks and for whole blocks: the vector before and the cost added."""
    known, order = {_AT_END: 0}, [_AT_END]
    single, paid = [], []
    for after in order:  # grows as new vectors are met
        single.append([])
        paid.append([])
        for mark in range(MARKS):
            costs = _before(mark, after)
            least = min(costs)
            vector = tuple(c - least for c in costs)
            if vector not in known:
                known[vector] = len(order)
                order.append(vector)
            single[-1].append(known[vector])
            paid[-1].append(least)
    one, cost = np.array(single), np.array(paid)
    blocks = np.arange(MARKS**BLOCK)
    vector, total = np.repeat(np.arange(len(order))[:, None], len(blocks), 1), np.zeros((len(order), len(blocks)), np.int64)
    for i in range(BLOCK):  # the last message is the lowest digit
        mark = blocks // MARKS**i % MARKS
        total += cost[vector, mark]
        vector = one[vector, mark]
    return known, one, cost, vector, total


@cache
def _traced(vector: int, mark: int, state: int) -> tuple[str, int]:
    """The edits of one message and those inserted before it, letters as small as can be, and the state after it."""
    after = list(tables()[0])[vector]
    costs, letters = _before(mark, after), ""
    while mark != FILLER:
        options = _choices(state, mark, after) + [("I", INSERT + costs[_NEXT[state]], None)]
        letter, _, to = min(o for o in options if o[1] == costs[state])
        letters += letter
        if letter != "I":
            return letters, to
        state = _NEXT[state]
    return letters, state


def cheapest_edits(marks: bytes | bytearray) -> tuple[int, list[str], str]:
    """The cost of the cheapest edits, each message's letters (insertions before it, then its own), and those at the end.

    Letters: ``K`` keep, ``R`` give another role, ``D`` delete, ``I`` insert.  Of equally cheap edits, those
    whose letters come first in ASCII order.
    """
    known, one, _, blocks, paid = tables()
    filler = -len(marks) % BLOCK
    digits = np.frombuffer(bytes([FILLER]) * filler + marks, np.uint8).reshape(-1, BLOCK).astype(np.int64)
    names = (digits @ MARKS ** np.arange(BLOCK - 1, -1, -1)).tolist()
    after, vector, cost = [0] * len(names), 0, 0
    for i in range(len(names) - 1, -1, -1):
        after[i] = vector
        cost += int(paid[vector, names[i]])
        vector = int(blocks[vector, names[i]])
    cost += list(known)[vector][_START]
    edits, state = [], _START
    for vector, block in zip(after, digits.tolist(), strict=True):
        vectors = [vector]
        for mark in block[:0:-1]:
            vectors.append(int(one[vectors[-1], mark]))
        for mark, v in zip(block, reversed(vectors), strict=True):
            letters, state = _traced(v, mark, state)
            edits.append(letters)
    return cost, edits[filler:], "I" * (_AT_END[state] // INSERT)


def _apply(state: int, letters: str, role: str, text: str) -> tuple[int, list[tuple[str, str, str]]]:
    """The messages that come of one: ``(edit, role, text)``; deleted ones too."""
    out = []
    for letter in letters:
        if letter == "D":
            out.append((letter, role, text))
            continue
        state = _SYSTEM if letter == "K" and role[:1] == "s" else _NEXT[state]
        out.append((letter, role if letter == "K" else _NAMES[state], "" if letter == "I" else text))
    return state, out


class _Conversation:
    """One conversation as its sorted rows pass by: first all marks, then all texts."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.marks = bytearray()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.turns, self.first_turn = 0, 0, None
        self.last_turn = self.last_row = self.last_role = None
        self.edits: list[str] | None = None
        self.state, self.at = _START, 0

    def mark(self, turn: int | None, role: str, digest: bytes, fault: str | None) -> None:
        row = (turn, role, digest)
        if fault != "blank" and row == self.last_row:
            fault = "duplicate"
        if fault:
            self.faults[fault] += 1
        if self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        self.last_row, self.last_role = row, role
        kind = (_ROLES.find(role[:1]) if role else -1) % 4
        self.marks.append(GONE if fault in ("blank", "duplicate") else 1 + kind + 4 * (fault == "truncated"))

    def pass_on(self, role: str, text: str) -> list[tuple[str, str, str]]:
        if self.edits is None:
            self.cost, self.edits, self.rest = cheapest_edits(self.marks)
        self.state, out = _apply(self.state, self.edits[self.at], role, text)
        self.at += 1
        if self.at == len(self.edits):
            out += _apply(self.state, self.rest, "", "")[1]
        return out

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def _sorted_twice(messages: DataFrame) -> DataFrame:
    """Each conversation's marks in order (``text`` is null), then its texts in the same order."""
    rows = messages.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # The text's start puts rows of one turn in order; the digest tells any two texts apart.
    rows = rows.withColumn("head", F.substring("text", 1, 50)).withColumn("digest", F.unhex(F.md5("text")))
    # Nulls come first: a repeated text counts as new in the earliest turn only.
    turn = F.struct(F.col("turn").isNotNull(), "turn")
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(turn)["turn"].alias("first_turn"), F.lit(True).alias("met"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    found = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    marks = rows.withColumn("fault", found).drop("text")
    a, b = marks.alias("a"), first.alias("b")
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.role") == F.col("b.role")) & (F.col("a.digest") == F.col("b.digest"))
    repeated = ~F.col("a.turn").eqNullSafe(F.col("b.first_turn")) & ~F.col("a.fault").eqNullSafe(F.lit("blank"))
    marks = a.join(b, same).select("a.conv_id", "a.turn", "a.role", "head", "a.digest", F.when(repeated, "duplicate").otherwise(F.col("fault")).alias("fault"))
    both = marks.withColumn("text", F.lit(None).cast("string")).unionByName(rows.withColumn("fault", F.lit(None).cast("string")))
    order = [F.col("conv_id"), F.col("text").isNotNull(), F.col("turn").asc_nulls_first(), "role", "head", "digest"]
    return both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "role", "digest", "fault", "text")


def _passed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, int | None, list[tuple[str, str, str]]]]:
    """Each text's conversation, turn and edited messages."""
    now = None
    for rows in batches:
        for conv_id, turn, role, digest, fault, text in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            if now is None or now.conv_id != conv_id:
                now = _Conversation(conv_id)
            if text is None:
                now.mark(turn, role, digest, fault)
            else:
                yield now, turn, now.pass_on(role, text)


def repaired_messages(messages: DataFrame) -> DataFrame:
    """Every message of the repaired conversations: ``(conv_id, place, turn, edit, role, text)``, and the deleted ones.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't matter.  Messages go by ``turn``, nulls
    first, then by role and text.  Blank messages and repetitions of an earlier message (same role and text) are always
    deleted.  ``edit`` is ``K`` (kept), ``R`` (has another role now), ``I`` (inserted, with an empty text) or ``D`` (deleted);
    ``place`` counts a conversation's rows here from 0.  Null roles and texts count as empty; rows without a
    ``conv_id`` are one conversation.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, conversation, place = [], 0, None, 0
        for now, turn, edited in _passed(batches):
            conversation, place = now, place if now is conversation else 0
            for letter, role, text in edited:
                out.append({"conv_id": now.conv_id, "place": place, "turn": None if letter == "I" else turn, "edit": letter, "role": role, "text": text})
                place, size = place + 1, size + len(text)
            if size >= 4 << 20 or len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, kinds)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, kinds)

    kinds = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return _sorted_twice(messages).mapInArrow(edit, "conv_id long, place long, turn long, edit string, role string, text string")


def repair_report(messages: DataFrame) -> DataFrame:
    """For each conversation, its faults, the edits of :func:`repaired_messages` and a SHA-256 of what they give.

    ``gaps``: turn numbers missing between the first and the last.  ``blank``, ``duplicate``, ``truncated``: messages
    by their first fault.  ``illegal``: neighbours whose roles don't begin with su, ua or au.  ``cost`` and ``audit``: the
    cheapest edits' cost and letters.  ``repaired_sha256`` is over the lines ``role:text``.
    """
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, conversation, sha, letters, lines = [], None, None, [], 0
        for now, _, edited in _passed(batches):
            if now is not conversation:
                conversation, sha, letters, lines = now, hashlib.sha256(), [], 0
            for letter, role, text in edited:
                letters.append(letter)
                if letter != "D":
                    sha.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            if now.at == len(now.marks):
                counts = (now.gaps, *now.faults.values(), now.illegal, now.cost)
                out.append({"conv_id": now.conv_id, **dict(zip(names, counts, strict=True)), "audit": "".join(letters), "repaired_sha256": sha.hexdigest()})
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist(out, kinds)
                out = []
        yield pa.RecordBatch.from_pylist(out, kinds)

    kinds = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in names], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    schema = f"conv_id long, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"
    return _sorted_twice(messages).mapInArrow(report, schema)
