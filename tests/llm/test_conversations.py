"""Conversation repair against a search through all edits; the conversations are made up for these tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from feedlens.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, head string, fault int"


def _cheapest(rows):
    """By a search over (messages done, role initials so far) for the least (cost, letters); rows are (initial, must go, cut off)."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, i, last = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, letters
        steps = [("I", 2, i, r) for r in "ua"]
        if i < len(rows):
            role, gone, cut = rows[i]
            steps.append(("D", 3, i + 1, last))
            if not gone:
                steps += [("K", cut, i + 1, role), *[("R", 2 + cut, i + 1, r) for r in "ua"]]
        for letter, price, j, role in steps:
            if letter == "D" or last + role in ("s", "u", "su", "ua", "au"):
                heapq.heappush(queue, (cost + price, letters + letter, j, role))
    return None


def _mark(row):
    role, gone, cut = row
    return C.GONE if gone else 1 + "uas".find(role) % 4 + 4 * cut


KINDS = [("u", True, 0), *itertools.product("uasx", [False], [0, 1])]


def test_edits_are_the_cheapest():
    chance = random.Random(1)
    cases = [list(c) for n in range(4) for c in itertools.product(KINDS, repeat=n)]
    cases += [chance.choices(KINDS, k=chance.randint(4, 12)) for _ in range(2000)]
    for rows in cases:
        cost, edits, rest = C.cheapest_edits(bytes(map(_mark, rows)))
        assert (cost, "".join(edits) + rest) == _cheapest(rows), rows


def _expected(messages):
    rows, seen = [], set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    messages = sorted(((t, r or "", x or "") for t, r, x in messages), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    for _, role, text in messages:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        rows.append((role[:1] or "-", fault in ("blank", "duplicate"), int(fault == "truncated")))
    cost, audit = _cheapest(rows)
    rest, lines = iter(messages), []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)[1:]
        if letter in "RI":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
    turns = {t for t, *_ in messages if t is not None}
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def made():
    chance = random.Random(2)
    texts = ["Yes.", "No", "Why?", " \n\t", "", None, "é!", "x" * 200 + ".", "x" * 200 + "?", "End. \n", "a\nb."]
    roles = ["user", "assistant"] * 4 + ["system", None, "", "tool", "User"]
    turns = [None, *range(-2, 9)]
    talks = {i: [(chance.choice(turns), chance.choice(roles), chance.choice(texts)) for _ in range(chance.randint(1, 12))] for i in range(200)}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hi.")]
    talks[-5] = [(i // 2, ["user", "assistant", "user"][i % 3], f"Message {i % 70}.") for i in range(3000)]
    return talks


@pytest.fixture(scope="module")
def messages(spark, made):
    return spark.createDataFrame([(c, *m, "clash", 1) for c, ms in made.items() for m in ms], SCHEMA).repartition(6)


def test_report_matches_plain_repair(messages, made):
    found = {r["conv_id"]: tuple(r)[1:] for r in C.repair_report(messages).collect()}
    assert found.keys() == made.keys()
    for c, ms in made.items():
        assert found[c] == _expected(ms), (c, ms[:15])
    assert C.repair_report(messages.where("false")).count() == 0


def test_repaired_messages_are_sound(messages, made):
    rows = C.repaired_messages(messages).toPandas().sort_values("place")
    for _, talk in rows.groupby("conv_id", dropna=False):
        assert talk["place"].tolist() == list(range(len(talk)))
        kept = talk[talk["edit"] != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in kept["role"]))
    assert (rows["edit"] != "I").sum() == sum(map(len, made.values()))
